"""Conform raw rows to the declared column names and types, trimming keys and lowercasing codes.

All other operators expect cleaned rows, so whitespace and case are normalized only once.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, struct, when

from invoice_chaser import schemas
from invoice_chaser.functions.dates import (
    GRID_DATE_FORMAT,
    local_time_literal,
    parse_date,
)
from invoice_chaser.functions.text import clean, clean_code, clean_order_ref
from invoice_chaser.params import RunParams

CODE_COLUMNS = (
    *schemas.STATUSES,
    "payment_form",
    "invoice_uid",
    "address",
    "outcome",
    "action",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""


def require_columns(actual_cols: Iterable[str], required_cols: Iterable[str]) -> None:
    """Raise `MissingColumnsError` if a required column is missing. Names are case-insensitive, as in Spark."""
    present = {name.lower() for name in actual_cols}
    missing = [name for name in required_cols if name.lower() not in present]
    if missing:
        raise MissingColumnsError(
            f"the input lacks these columns: {', '.join(missing)}"
        )


def _clean_value(name: str) -> Column:
    if name == "order_ref":
        return clean_order_ref(name)
    return clean_code(name) if name in CODE_COLUMNS else clean(name)


def clean_rows(df: DataFrame) -> DataFrame:
    """Clean each string column using the rule for its name. This operation is idempotent."""
    return df.select(
        *(
            _clean_value(name).alias(name) if dtype == "string" else name
            for name, dtype in df.dtypes
        )
    )


def conform(
    raw: DataFrame, headers: Mapping[str, str], *extra_cols: Column
) -> DataFrame:
    """Select and rename the columns mapped in `headers`, add `extra_cols`, and clean the result."""
    require_columns(raw.columns, headers)
    return clean_rows(
        raw.select(
            *(col(old).cast("string").alias(new) for old, new in headers.items()),
            *extra_cols,
        )
    )


def _conform_dated_grid(
    grid: DataFrame,
    headers: Mapping[str, str],
    raw_cols: Iterable[str],
    date_col: str,
    date_format: str,
) -> DataFrame:
    """Conform the grid and parse `date_col` as a date. If parsing fails, `rejected` holds the raw row."""
    raw_row = struct(*(col(name).cast("string").alias(name) for name in raw_cols))
    conformed = conform(grid, headers, raw_row.alias("rejected"))
    # Exploding a single-element array stops Spark from re-parsing the string in every filter on the date.
    parsed = conformed.withColumn(
        date_col, explode(array(parse_date(date_col, date_format)))
    )
    return parsed.withColumn("rejected", when(col(date_col).isNull(), col("rejected")))


def clean_snapshots(raw: DataFrame) -> DataFrame:
    """Clean snapshot rows and add their load date as `run_date`."""
    return clean_rows(raw).withColumn("run_date", col("inserted_at").cast("date"))


def _conform_export(export: DataFrame, date_format: str) -> DataFrame:
    return _conform_dated_grid(
        export,
        schemas.EXPORT_HEADERS,
        schemas.EXPORT_HEADERS,
        "document_date",
        date_format,
    )


def clean_export(export: DataFrame, date_format: str = GRID_DATE_FORMAT) -> DataFrame:
    """Conform all invoice grid rows to the snapshot column names. An unparseable `document_date` becomes null."""
    return _conform_export(export, date_format).drop("rejected")


def validate_export(export: DataFrame, params: RunParams) -> DataFrame:
    """Return snapshot rows for invoices in the run's window, plus rows with an unparseable date as `rejected`."""
    timestamped = _conform_export(export, params.date_format).withColumn(
        "inserted_at", local_time_literal(params.run_ts)
    )
    in_window = params.invoice_window.covers("document_date", params.run_date)
    return timestamped.filter(in_window | col("document_date").isNull())


def clean_orders(
    grid: DataFrame, date_format: str = GRID_DATE_FORMAT, keep: Iterable[str] = ()
) -> DataFrame:
    """Conform the order grid's four lookup columns and the string columns in `keep`. Unparseable dates become null."""
    headers = schemas.ORDER_LOOKUP_HEADERS | {name: name for name in keep}
    return _conform_dated_grid(grid, headers, (), "order_date", date_format).drop(
        "rejected"
    )


def validate_orders(grid: DataFrame, date_format: str = GRID_DATE_FORMAT) -> DataFrame:
    """Like `clean_orders`, but require all order columns and capture rows with an unparseable date in `rejected`."""
    require_columns(grid.columns, schemas.ORDER_HEADERS)
    return _conform_dated_grid(
        grid,
        schemas.ORDER_LOOKUP_HEADERS,
        schemas.ORDER_HEADERS,
        "order_date",
        date_format,
    )


def clean_warehouses(sheet: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Conform all rows of the warehouse sheet, adding `loaded_at` as `inserted_at` if provided."""
    warehouses = conform(sheet, schemas.WAREHOUSE_HEADERS)
    return (
        warehouses.withColumn("inserted_at", local_time_literal(loaded_at))
        if loaded_at
        else warehouses
    )


def clean_exception_suppliers(sheet: DataFrame) -> DataFrame:
    """Conform all rows of the exception sheet, which lists suppliers with a dedicated contact."""
    return conform(sheet, schemas.EXCEPTION_HEADERS)
