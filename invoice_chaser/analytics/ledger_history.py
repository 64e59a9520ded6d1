"""Analyses of the stored ledger's history: daily changes and the effects of retractions."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit, when

from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.functions.dates import day_literal
from invoice_chaser.functions.text import null_if_empty
from invoice_chaser.operators.ledger import CHANGE_KEY, REMINDER_COUNTERS
from invoice_chaser.operators.routing import INVOICE_DAY_KEY
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import drop_null_documents


def summarize_daily_changes(changes: DataFrame, start: date) -> DataFrame:
    """Summarize the ledger's stored `changes` per changed invoice for each day after `start`.

    Each day reflects its latest revision. The counters and `updated_at` are the maximums over the resulting rows.
    """
    max_columns = [*REMINDER_COUNTERS, "updated_at"]
    revision_stats = changes.groupBy(*CHANGE_KEY).agg(
        count("sealed").alias("rows_after"),
        count_if("closed").alias("closed_rows"),
        *(F.max(name).alias(name) for name in max_columns),
    )
    revision_window = Window.partitionBy("document").orderBy("changed_on", "revision")
    is_last_revision = (
        ~lead("changed_on").over(revision_window).eqNullSafe(col("changed_on"))
    )
    daily_changes = (
        revision_stats.withColumn("ends_day", is_last_revision)
        .filter("ends_day")
        .select(
            col("changed_on").alias("run_date"),
            null_if_empty("document").alias("document"),
            lag("rows_after", default=0).over(revision_window).alias("rows_before"),
            "rows_after",
            (
                col("closed_rows") - lag("closed_rows", default=0).over(revision_window)
            ).alias("newly_closed"),
            *max_columns,
        )
    )
    return daily_changes.filter(col("run_date") > day_literal(start))


def find_resumed_invoices(
    worklists_before: DataFrame, worklists_after: DataFrame
) -> DataFrame:
    """Return invoices that a replay added to a worklist, with the earliest such run day as `resumed_on`."""
    before, after = (
        aggregate_per_key(df, INVOICE_DAY_KEY)
        for df in (worklists_before, worklists_after)
    )
    return (
        after.join(before, INVOICE_DAY_KEY, "left_anti")
        .groupBy("document")
        .agg(F.min("run_date").alias("resumed_on"))
    )


def compute_retraction_effects(
    before: DataFrame, after: DataFrame, retracted: DataFrame, resumed: DataFrame
) -> DataFrame:
    """Compare the ledger before and after a retraction, for each invoice in either version.

    Returns the retracted item count, the reminder counters and closed flag in both versions, and `resumed_on`.
    """
    is_after = col("is_after")
    side_filters = {"before": ~is_after, "after": is_after}
    combined = before.withColumn("is_after", lit(False)).union(
        after.withColumn("is_after", lit(True))
    )
    for df in (retracted.select("document", "item_id"), resumed):
        combined = combined.unionByName(df, allowMissingColumns=True)
    effects = (
        drop_null_documents(combined)
        .groupBy("document")
        .agg(
            count("item_id").alias("retracted_items"),
            *(
                coalesce(F.max(when(condition, col(counter))), lit(0)).alias(
                    f"{name}_{side}"
                )
                for name, counter in zip(
                    ("receipts", "decisions"), REMINDER_COUNTERS, strict=True
                )
                for side, condition in side_filters.items()
            ),
            *(
                any_row(condition & col("closed")).alias(f"closed_{side}")
                for side, condition in side_filters.items()
            ),
            F.min("resumed_on").alias("resumed_on"),
            count(is_after).alias("ledger_rows"),
        )
    )
    return effects.filter(col("ledger_rows") > 0).drop("ledger_rows")
