"""Jobs that process the work items other teams submit through the notice queue.

Their notices are written to the store's journal, then merged into the same ledger that the runs use.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_date, trunc

from invoice_chaser import schemas
from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.operators.ledger import (
    LEDGER_COLUMNS,
    to_ledger_entries,
    merge_notices,
)
from invoice_chaser.operators.notices import (
    build_audit_rows,
    deduplicate_queue,
    render_messages,
    filter_notifiable_items,
)
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.params import RunParams
from invoice_chaser.plans.backlog import apply_journal, load_stored_inputs
from invoice_chaser.scratch import Scratch
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.journal import Journal
from invoice_chaser.sources.merges import append_new, upsert
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import DatePartitionedTable


def write_outbox(store: Store, queue: DataFrame, params: RunParams) -> DataFrame:
    """Overwrite the queue messages for each day in the cleaned queue with one message per notifiable item.

    Messages generated by those days' runs are preserved.
    """
    return _replace_messages(
        store,
        filter_notifiable_items(deduplicate_queue(queue)),
        collect_queued_days(queue),
        params,
    )


def write_audit(store: Store, queue: DataFrame) -> DataFrame:
    """Overwrite the queue audit rows for each day in the cleaned queue with one row per item."""
    audit_df = build_audit_rows(deduplicate_queue(queue))
    if store.audit.days():
        audit_df = _union_run_rows(store.audit, audit_df, collect_queued_days(queue))
    return store.audit.replace_days_of(audit_df)


def ingest_queue(store: Store, queue: DataFrame, params: RunParams) -> None:
    """Journal the cleaned queue's notices and write their messages to the outbox. The next run updates the ledger."""
    store.journal.add(queue)
    days = collect_queued_days(queue)
    _replace_messages(store, store.journal.notices(days), days, params)


def record_queue(
    store: Store, queue: DataFrame, params: RunParams | None = None
) -> DataFrame:
    """Journal the cleaned queue's notices, merge them into the ledger by day, and return the latest version.

    Items are deduplicated by ID, so batches may overlap, repeat and span any dates. A late item triggers a replay
    of the runs it missed, for its invoice only: immediately if `params` is given, otherwise during the next run.
    """
    store.journal.add(queue)
    if params:
        apply_journal(store, params, load_stored_inputs(store))
    else:
        apply_journal(store, RunParams(datetime.min, replay_horizon_days=None))
    return store.ledger.read()


def collect_queued_days(queue: DataFrame) -> list[date]:
    return collect_distinct_days(queue.select(to_date("queued_at").alias("run_date")))


def _replace_messages(
    store: Store, notices: DataFrame, days: list[date], params: RunParams
) -> DataFrame:
    return store.outbox.replace_days(
        days, _union_run_rows(store.outbox, render_messages(notices, params), days)
    )


def _union_run_rows(
    table: DatePartitionedTable, df: DataFrame, days: list[date]
) -> DataFrame:
    """Union `df` with the stored rows for `days` that came from a run rather than the queue."""
    return df.select(table.day_column, *table.columns).union(
        table.read(days).filter(col("item_id").isNull())
    )


def _with_updated_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("updated_month", trunc(to_date("updated_at"), "month"))


class AppendOnlyLedger:
    """A ledger that appends one row per notice and never updates existing rows.

    Each appended row stores its item ID, so redelivered items can be deduplicated.
    """

    def __init__(self, spark: SparkSession, path: str, initial_df: DataFrame):
        """Open the ledger at `path`, seeding it with the cleaned rows in `initial_df` if it is new."""
        self._table = DatePartitionedTable(
            spark, path, f"{schemas.LEDGER}, item_id bigint", "updated_month"
        )
        if not self._table.days():
            self._table.append(
                _with_updated_month(initial_df).withColumn(
                    "item_id", lit(None).cast("bigint")
                )
            )

    def read(self) -> DataFrame:
        return self._table.read().select(*LEDGER_COLUMNS)

    def record(self, queue: DataFrame) -> None:
        """Append a row for each notifiable item in the cleaned queue that has not been recorded yet."""
        append_new(
            self._table,
            _with_updated_month(
                to_ledger_entries(filter_notifiable_items(deduplicate_queue(queue)))
            ),
            ["item_id"],
        )


class LiveLedger:
    """A merge-on-read ledger that tolerates out-of-order and duplicate items, however they are batched.

    A late item can supersede a reminder that was already counted, so counters can't simply be incremented.
    Each batch only appends its notices to a journal, at a cost independent of ledger size. On read,
    invoices with new notices are recomputed from their initial rows and journal entries. Every
    `batches_per_fold` batches, the results are upserted into the base table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        initial_df: DataFrame,
        batches_per_fold: int = 100,
    ):
        """Open the ledger at `path`. The cleaned rows in `initial_df` must be the same every time it is opened."""
        self._opening = initial_df
        self._batches_per_fold = batches_per_fold
        self._journal = Journal(spark, f"{path}/journal")
        self._table = DatePartitionedTable(
            spark, f"{path}/rows", schemas.LEDGER, "updated_month"
        )
        if not self._table.last_change():
            self._table.append(_with_updated_month(initial_df), {"folded": 0})

    def read(self) -> DataFrame:
        """Return the current ledger, backed by scratch tables that persist until `scratch.release_scratch` is called."""
        affected_documents, recomputed_df = self._unfolded(Scratch(self._table.spark))
        return (
            self._table.read()
            .join(affected_documents, "document", "left_anti")
            .select(*LEDGER_COLUMNS)
            .unionByName(recomputed_df)
        )

    def record(self, queue: DataFrame) -> None:
        """Apply a batch of cleaned queue rows to the ledger."""
        self._journal.add(queue)
        if (
            self._journal.last_change() - self._table.notes()["folded"]
            >= self._batches_per_fold
        ):
            with Scratch(self._table.spark) as scratch:
                _, recomputed_df = self._unfolded(scratch)
                upsert(
                    self._table,
                    _with_updated_month(recomputed_df),
                    ["document"],
                    notes={"folded": self._journal.last_change()},
                )

    def _unfolded(self, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return the documents with new notices since the last upsert, and all their recomputed ledger rows.

        The inputs are materialized because the merge reads them several times. As lazy joins, they would be
        sorted again on each read and, being co-partitioned, a single task would hold all those sorts at once.
        """
        affected_documents = aggregate_per_key(
            self._journal.entries_beyond(self._table.notes()["folded"]), ["document"]
        )
        initial_df = self._opening.join(affected_documents, "document", "left_semi")
        journal_df = self._journal.read().join(
            affected_documents, "document", "left_semi"
        )
        materialized_dfs = run_concurrently(
            self._table.spark,
            lambda: scratch.keep(initial_df),
            lambda: scratch.keep(journal_df),
        )
        return affected_documents, merge_notices(*materialized_dfs)
