"""Structured Streaming jobs that run invoice follow-up on incoming snapshots and work items."""

from collections.abc import Callable
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from invoice_chaser import schemas
from invoice_chaser.functions.dates import day_literal
from invoice_chaser.operators.notices import render_distinct_messages
from invoice_chaser.params import RunParams
from invoice_chaser.plans.backlog import process_backlog
from invoice_chaser.plans.intake import Batch, WriteMode, ingest_snapshots
from invoice_chaser.plans.loading import expire_snapshots
from invoice_chaser.plans.passes import RunInputs, PassRunner
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.plans.queue import LiveLedger
from invoice_chaser.plans.worklist_plan import ContactDirectory
from invoice_chaser.sources.merges import append_new
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import DatePartitionedTable
from invoice_chaser.streaming.arrivals import StreamRun


def start_daily_run_stream(
    snapshots: DataFrame,
    store: Store,
    load_directory: Callable[[], ContactDirectory],
    params: RunParams,
    runner: StreamRun,
    stored_days: WriteMode = "add",
) -> StreamingQuery:
    """Ingest and process each snapshot date from `params.run_date` onward, at the configured run hour.

    A date may span multiple micro-batches and arrive out of order; each batch is written once. By default,
    rows are appended to their date partition, regardless of which writer populated it. If that date was
    already processed, only the affected invoices are replayed. With `stored_days='replace'`, the stream
    overwrites rows from other writers and the whole date is reprocessed. Use this mode for a feed of
    corrected snapshots, or when starting a new checkpoint on previously ingested files.

    Rows that arrive too late to process are written to `store.late_quarantine` without stopping the
    stream. `load_directory` is called for each batch to pick up the current orders and contacts.
    """
    if stored_days not in get_args(WriteMode):
        raise ValueError(
            f"stored_days must be one of {get_args(WriteMode)}, not {stored_days!r}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        additions = ingest_snapshots(
            store, batch_df, Batch(runner.name, batch_id), stored_days
        )
        inputs = RunInputs(
            store.snapshots.read(), store.snapshots.days(), load_directory()
        )
        process_backlog(PassRunner(store, params, inputs), additions)
        if run_dates := LedgerProgress(store).runs:
            expire_snapshots(store, params.on(max(run_dates)))

    run_date = col("run_date")
    return runner.start(
        snapshots.filter(
            run_date.isNull() | (run_date >= day_literal(params.run_date))
        ),
        process_batch,
    )


def start_ledger_stream(
    queue: DataFrame, ledger: LiveLedger, runner: StreamRun
) -> StreamingQuery:
    """Record each work item in the ledger once, even if it arrives late or is redelivered."""
    return runner.start(queue, lambda batch_df, _: ledger.record(batch_df))


def get_message_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the outbox table that `start_outbox_stream` appends to."""
    return DatePartitionedTable(spark, path, schemas.MESSAGES)


def start_outbox_stream(
    queue: DataFrame, outbox: DatePartitionedTable, params: RunParams, runner: StreamRun
) -> StreamingQuery:
    """Append one message per date, invoice, kind and recipient as work items arrive.

    Messages are deduplicated against the outbox table. Each batch is checked only against the keys in
    its own date partitions, so streaming state does not grow over time.
    """
    return runner.start(
        queue,
        lambda batch_df, _: append_new(
            outbox, render_distinct_messages(batch_df, params), ["message_key"]
        ),
    )
