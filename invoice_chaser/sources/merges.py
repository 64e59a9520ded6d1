"""Idempotent merge operations for date-partitioned tables."""

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.operators.ledger import filter_by_documents
from invoice_chaser.operators.skew import (
    sum_skewed_copies,
    aggregate_per_key,
    explode_copies,
    explode_unskewed_copies,
    explode_skewed_copies,
)
from invoice_chaser.scratch import Scratch
from invoice_chaser.sources.tables import (
    DatePartitionedTable,
    ManifestMetadata,
    merge_day_folders,
)


def replace_counted(
    table: DatePartitionedTable,
    days: Sequence[date],
    counts_df: DataFrame,
    *metrics: Column,
) -> dict[str, Any]:
    """Overwrite `days` with each row repeated `copies` times, and return the named `metrics` over `counts_df`.

    Metrics and skewed copy counts are observed during the write. A second job runs only if there is skew.
    """
    observation = Observation()
    loads = [
        table.stage(
            explode_unskewed_copies(
                counts_df.observe(
                    observation, sum_skewed_copies().alias("_flood"), *metrics
                )
            ),
            days,
        )
    ]
    metric_values = observation.get
    if skewed_copies := metric_values.pop("_flood"):
        loads.append(table.stage(explode_skewed_copies(counts_df, skewed_copies), days))
    table.commit(drop=days, add=merge_day_folders(*loads))
    return metric_values


def replace_invoices(
    table: DatePartitionedTable,
    days: Sequence[date],
    documents_df: DataFrame,
    counts_df: DataFrame,
) -> None:
    """Within `days`, replace all rows for the documents in `documents_df` with the expanded rows of `counts_df`.

    Partitions with only inserts are appended to. Only partitions with deletes are rewritten.
    """
    columns = [table.day_column, *table.columns]
    day_col = col(table.day_column)
    existing_df = filter_by_documents(table.read(days), documents_df).select(
        *columns, lit(0), lit(-1)
    )
    combined_df = counts_df.select(
        *columns, "copies", col("copies").alias("gain")
    ).union(existing_df)
    diff_df = aggregate_per_key(
        combined_df,
        columns,
        F.sum("copies").alias("copies"),
        F.sum("gain").alias("gain"),
    )
    count_delta = col("gain")
    observation = Observation()
    metrics = collect_set(when(count_delta < 0, day_col)).alias("losing"), count_if(
        count_delta != 0
    ).alias("differing")
    with Scratch(table.spark) as scratch:
        diff_df = scratch.keep(
            diff_df.observe(observation, *metrics, sum_skewed_copies().alias("flood"))
        )
        rewrite_days, changed_count, skewed_copies = observation.get.values()
        if changed_count:
            write_counts_df = diff_df.withColumn(
                "copies",
                when(day_col.isin(rewrite_days), col("copies")).otherwise(count_delta),
            )
            inserts_df = explode_copies(
                write_counts_df.filter(col("copies") > 0).drop("gain"),
                flood=skewed_copies,
            )
            retained_df = filter_by_documents(
                table.read(rewrite_days), documents_df, "left_anti"
            )
            table.append_staged(
                table.stage(retained_df.unionByName(table.balanced(inserts_df))),
                emptying=rewrite_days,
            )


def filter_new_rows(
    table: DatePartitionedTable, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose `keys`, which must be non-null, are not yet in their date partition.

    Reads only the partitions that occur in `df`, and evaluates `df` twice.
    """
    if not table.days():
        return df
    existing_df = table.read(collect_distinct_days(df, table.day_column))
    return df.join(existing_df, [table.day_column, *keys], "left_anti")


def append_new(table: DatePartitionedTable, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows that are not yet in the table. `keys` must be unique within a date partition."""
    if not table.days():
        table.append(df)
        return
    with Scratch(table.spark) as scratch:
        table.append(filter_new_rows(table, scratch.keep(df), keys))


def upsert(
    table: DatePartitionedTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    never_later: bool = False,
    replaced: DataFrame | None = None,
    notes: ManifestMetadata | None = None,
) -> None:
    """Upsert `updates_df` by `keys` across all partitions. If given, `replaced` supplies the keys to delete instead.

    Only partitions with inserts or deletes are rewritten; the others are scanned for keys only. Set
    `never_later` if a key's rows can never move to a later date, to prune the partitions before the
    earliest date in `updates_df`.
    """
    if not table.days():
        table.append(updates_df, notes)
        return
    with Scratch(table.spark) as scratch:
        updates_df = scratch.keep(updates_df.select(table.day_column, *table.columns))
        insert_days = collect_distinct_days(updates_df, table.day_column)
        changed_keys_df = aggregate_per_key(
            updates_df if replaced is None else replaced, keys
        )
        start_day = min(insert_days, default=date.max) if never_later else date.min
        candidates_df = table.read(day for day in table.days() if day >= start_day)
        delete_days = collect_distinct_days(
            candidates_df.join(changed_keys_df, list(keys), "left_semi"),
            table.day_column,
        )
        affected_days = sorted({*insert_days, *delete_days})
        retained_df = table.read(affected_days).join(
            changed_keys_df, list(keys), "left_anti"
        )
        if affected_days or notes:
            table.replace_days(
                affected_days,
                table.balanced(retained_df.unionByName(updates_df)),
                notes,
            )
