"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries never modify their input directory. Those that persist results write to a new store in the
session's shared directory, so they can be run at any time without affecting a production store.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_HELPER_MODULES = ("common", "sql")


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _HELPER_MODULES
    )
    modules = (importlib.import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
