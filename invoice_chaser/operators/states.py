"""Deduplicate repeated and conflicting snapshot rows into one state per invoice and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from invoice_chaser.functions.aggregates import (
    unpack_struct,
    first_row_by,
    descending_time_key,
)
from invoice_chaser.functions.statuses import stage
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.schemas import STATUSES

# State columns in tie-break order: among rows with the same load time, the one that sorts first is kept.
STATE_COLUMNS = (
    "supplier_id",
    *STATUSES,
    "payment_form",
    "order_ref",
    "document_date",
    "due_date",
    "buyer_city",
)


def get_required_state_columns(*extra_columns: str) -> Sequence[str]:
    """Return the state columns needed to resolve the statuses and `extra_columns` correctly.

    A column only breaks ties left by earlier columns, so those after the last requested one
    can't affect the result and are pruned from the scan and the shuffle.
    """
    return STATE_COLUMNS[
        : 1 + max(map(STATE_COLUMNS.index, (*STATUSES, *extra_columns)))
    ]


def drop_null_documents(df: DataFrame) -> DataFrame:
    return df.filter(col("document").isNotNull())


def _get_first_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    extra_columns: Sequence[str],
) -> DataFrame:
    """Return the first row per group, ordered by `order_by`, then newest first, then the state columns.

    Spark applies the group limit within each partition before the shuffle, so large groups are safe.
    """
    columns = get_required_state_columns(*extra_columns)
    window = Window.partitionBy(*group_by).orderBy(
        *order_by, desc("inserted_at"), *map(asc_nulls_last, columns)
    )
    first_rows = df.withColumn("_place", row_number().over(window)).filter(
        col("_place") == 1
    )
    return first_rows.select("document", "run_date", *columns, stage().alias("stage"))


def get_daily_states(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the supplier, statuses, `stage` and `extra_columns` per `document` and `run_date`."""
    return _get_first_per_group(
        drop_null_documents(snapshots), ["document", "run_date"], [], extra_columns
    )


def get_first_states(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the earliest daily state of each invoice."""
    return _get_first_per_group(
        drop_null_documents(snapshots), ["document"], ["run_date"], extra_columns
    )


def get_latest_states(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest daily state of each invoice."""
    return _get_first_per_group(
        drop_null_documents(snapshots), ["document"], [], extra_columns
    )


def summarize_states(
    snapshots: DataFrame,
    group_by: Sequence[str],
    extra_columns: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Return each group's latest state with `aggregates` over all its rows. Uses an aggregation, so it supports streaming."""
    columns = get_required_state_columns(*extra_columns)
    state = first_row_by(descending_time_key("inserted_at"), *columns).alias("state")
    summaries = aggregate_per_key(
        drop_null_documents(snapshots), group_by, state, *aggregates
    )
    return (
        summaries.select("*", *unpack_struct("state", *columns))
        .drop("state")
        .withColumn("stage", stage())
    )


def invoice_timeline_window() -> WindowSpec:
    """Return a window over an invoice's states by date. Partitions stay small, with at most one state per day."""
    return Window.partitionBy("document").orderBy("run_date")
