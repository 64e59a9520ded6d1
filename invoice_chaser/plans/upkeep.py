"""Jobs that maintain the stored ledger and status history between runs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, trunc

from invoice_chaser.analytics.history import (
    remove_days_from_periods,
    build_status_periods,
)
from invoice_chaser.operators.days import (
    date_array,
    collect_distinct_days,
    filter_by_days,
)
from invoice_chaser.operators.ledger import compact_ledger
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.params import RunParams
from invoice_chaser.plans.revisions import COMPACTION_JOB, create_closing_job, revise
from invoice_chaser.sources.merges import upsert
from invoice_chaser.sources.store import Store


def close_stored_ledger(
    store: Store, snapshots: DataFrame, params: RunParams
) -> DataFrame:
    """Apply only the run date's closing step, as a persistent revision of the latest ledger version."""
    revise(store, create_closing_job(store, snapshots, params))
    return store.ledger.read()


def compact_stored_ledger(store: Store) -> DataFrame:
    """Compact the latest ledger version to one row per invoice, and return the rows with a `source_rows` column."""
    compacted_df = compact_ledger(store.ledger.read())
    revise(store, COMPACTION_JOB)
    return compacted_df


def update_status_history(store: Store, snapshots: DataFrame) -> DataFrame:
    """Merge all days in `snapshots` into the stored status history and return the updated history."""
    merge_into_history(store, snapshots, collect_distinct_days(snapshots))
    return store.status_history.read().drop(store.status_history.day_column, "seen")


def merge_into_history(
    store: Store, snapshots: DataFrame, days: Sequence[date]
) -> None:
    """Upsert the `days` that are missing from the history or whose stored snapshot has changed since the last merge.

    Only the affected invoices are recomputed, and only their monthly partitions are rewritten.
    """
    table = store.status_history
    snapshot_versions = store.snapshots.changes()
    merged_versions = table.notes()
    days = [
        day
        for day in days
        if merged_versions.get(str(day)) != snapshot_versions.get(day, 0)
    ]
    if not days:
        return
    updates_df = filter_by_days(snapshots, days)
    history_df = table.read()
    stale_df = history_df.filter(
        (col("last_seen") >= min(days)) & arrays_overlap("seen", date_array(days))
    )
    affected_documents = aggregate_per_key(
        updates_df.select("document").union(stale_df.select("document")), ["document"]
    )
    existing_periods = (
        remove_days_from_periods(
            history_df.join(affected_documents, "document", "left_semi"), days
        )
        if table.days()
        else None
    )
    periods = build_status_periods(updates_df, existing_periods).withColumn(
        table.day_column, trunc("valid_from", "month")
    )
    metadata = {
        **merged_versions,
        **{str(day): snapshot_versions.get(day, 0) for day in days},
    }
    upsert(table, periods, ["document"], replaced=affected_documents, notes=metadata)
