"""Streaming jobs. Each runs until all input files are processed and returns its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics.follow_up import summarize_intake_outcomes, count_notices
from invoice_chaser.params import RunParams
from invoice_chaser.plans.backlog import catch_up
from invoice_chaser.plans.loading import ingest_export
from invoice_chaser.plans.queue import LiveLedger
from invoice_chaser.queries.common import (
    EVENING_RUN,
    MORNING_RUN,
    directory,
    open_inputs,
    create_store_with_ledger,
)
from invoice_chaser.scratch import new_scratch_path
from invoice_chaser.streaming import runs
from invoice_chaser.streaming.arrivals import (
    StreamRun,
    read_item_stream,
    read_order_stream,
    read_snapshot_stream,
)
from invoice_chaser.streaming.invoices import (
    CurrentInvoices,
    OverdueAlerts,
    StageCounts,
)
from invoice_chaser.streaming.order_matches import OrderMatches


def _create_stream_run(spark: SparkSession) -> StreamRun:
    return StreamRun(checkpoint=new_scratch_path(spark, "progress"))


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshot_stream(
        spark, open_inputs(spark, data_dir).pattern("invoice_snapshots")
    )


def _read_item_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_item_stream(spark, open_inputs(spark, data_dir).pattern("notice_queue"))


def stream_daily_runs(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Process streamed snapshots from the run date onward and count notices by day, route and kind."""
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    snapshots = _read_snapshot_stream(spark, data_dir)
    runs.start_daily_run_stream(
        snapshots, store, lambda: directory(inputs), params, _create_stream_run(spark)
    ).awaitTermination()
    return count_notices(store.audit.read())


def stream_late_snapshots(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = MORNING_RUN,
    load_params: RunParams = EVENING_RUN,
) -> DataFrame:
    """Stream the full history as late data and count each day's notices by kind and quarantined rows by reason.

    The export is ingested and processed first. Streamed rows for the same day are added to it, rows for
    later days trigger their own runs, and rows that predate the first ledger version are rejected as too late.
    """
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    catch_up(
        store,
        ingest_export(store, inputs.export, load_params),
        directory(inputs),
        params,
    )
    snapshots = _read_snapshot_stream(spark, data_dir)
    backfill_params = params.on(date.min)
    runs.start_daily_run_stream(
        snapshots,
        store,
        lambda: directory(inputs),
        backfill_params,
        _create_stream_run(spark),
    ).awaitTermination()
    return summarize_intake_outcomes(store.outbox.read(), store.late_quarantine.read())


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed work items into the ledger exactly once, despite retries and late arrivals."""
    ledger = LiveLedger(
        spark, new_scratch_path(spark, "ledger"), open_inputs(spark, data_dir).ledger
    )
    runs.start_ledger_stream(
        _read_item_stream(spark, data_dir), ledger, _create_stream_run(spark)
    ).awaitTermination()
    return ledger.read()


def stream_outbox(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Build the outbox from streamed work items, with one message per day, invoice, kind and recipient."""
    outbox = runs.get_message_table(spark, new_scratch_path(spark, "outbox"))
    runs.start_outbox_stream(
        _read_item_stream(spark, data_dir), outbox, params, _create_stream_run(spark)
    ).awaitTermination()
    return outbox.read()


def stream_current_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest row for each invoice from the snapshot stream."""
    table = CurrentInvoices(spark, new_scratch_path(spark, "current-invoices"))
    table.follow(
        _read_snapshot_stream(spark, data_dir), _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of credit invoices by day, city and stage."""
    table = StageCounts(spark, new_scratch_path(spark, "stage-counts"))
    table.follow(
        _read_snapshot_stream(spark, data_dir), _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_overdue_alerts(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Return invoices that awaited a receipt for seven runs or a decision for three, and when they settled."""
    table = OverdueAlerts(spark, new_scratch_path(spark, "overdue-alerts"))
    table.follow(
        _read_snapshot_stream(spark, data_dir), params, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()


def stream_order_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed invoices to streamed orders, regardless of which arrives first."""
    orders = read_order_stream(
        spark, open_inputs(spark, data_dir).pattern("purchase_orders")
    )
    table = OrderMatches(spark, new_scratch_path(spark, "order-matches"))
    table.follow(
        _read_snapshot_stream(spark, data_dir), orders, _create_stream_run(spark)
    ).awaitTermination()
    return table.read()
