"""Helpers for order-insensitive comparison of results with each other and with DuckDB."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from invoice_chaser.queries import sql
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import Table

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def to_multiset(rows: DataFrame | Iterable, *columns: str) -> Counter:
    """Return the rows, or the selected columns of a DataFrame, as a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def dump_store(store: Store, *excluded_tables: str) -> dict[str, list[str]]:
    """Return each table's rows as sorted strings, keyed by table name, for comparison."""
    tables = {
        name: table
        for name, table in vars(store).items()
        if isinstance(table, Table) and name not in excluded_tables
    }
    return {
        name: sorted(map(repr, table.read().collect()))
        for name, table in tables.items()
    }


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats within a tolerance."""

    def separate_floats(row: tuple) -> tuple[str, list[float]]:
        exact = tuple("float" if isinstance(value, float) else value for value in row)
        return repr(exact), [value for value in row if isinstance(value, float)]

    actual_rows = sorted(map(separate_floats, actual))
    expected_rows = sorted(map(separate_floats, expected))
    actual_counts = Counter(key for key, _ in actual_rows)
    expected_counts = Counter(key for key, _ in expected_rows)
    unexpected = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    if unexpected or missing:
        pytest.fail(
            f"{unexpected.total()} rows too many, such as {list(unexpected)[:3]}; "
            f"{missing.total()} missing, such as {list(missing)[:3]}"
        )
    for (key, actual_floats), (_, expected_floats) in zip(
        actual_rows, expected_rows, strict=True
    ):
        assert not actual_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-9, abs=1e-12
        ), key


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_reference_query(data_dir: str, name: str) -> list[tuple]:
    """Run the library's named SQL statement in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql.statement(name)).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the DataFrame matches the statement's column names, types and rows, and is not empty."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert result_df.dtypes == list(
            zip(expected.columns, expected_types, strict=True)
        )
        expected_rows = expected.fetchall()
        assert expected_rows, "two empty results prove nothing"
        assert_same_rows(map(tuple, result_df.collect()), expected_rows)
