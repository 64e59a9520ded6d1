"""Reference implementations of the queries in plain DuckDB SQL over the input tables.

Tests compare each query's result with that of its SQL statement. Every file is one SELECT, named for
what it computes. A first line `-- uses: a, b` declares the other files that it reads as tables. The
placeholder `{a}` inlines the whole statement `a`, which resolves table names in the enclosing scope.
"""

import re
from importlib.resources import files

_USES_PREFIX = "-- uses: "


def names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """Return the named SELECT as a self-contained statement, with a CTE for each dependency."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files(__name__).joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_PREFIX).split(", ")
            ):
                add_cte(dependency)
        ctes.setdefault(
            cte_name, re.sub(r"\{([a-z_]+)\}", lambda match: statement(match[1]), sql)
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
