"""Helpers for inspecting Spark query plans."""

import contextlib
import io

from pyspark.sql import DataFrame


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. Once the DataFrame has been collected, this is the final AQE plan."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
