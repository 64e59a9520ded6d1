"""End-to-end runs of the follow-up pipeline for one or more days."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from invoice_chaser.analytics.follow_up import (
    diff_notice_counts,
    reconcile_messages_with_ledger,
)
from invoice_chaser.analytics.ledger_history import (
    summarize_daily_changes,
    find_resumed_invoices,
    compute_retraction_effects,
)
from invoice_chaser.operators import notices
from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.operators.worklist import limit_per_route
from invoice_chaser.params import RunParams
from invoice_chaser.plans import backlog, daily, loading, queue, trail, upkeep
from invoice_chaser.plans.deliveries import reconcile_deliveries
from invoice_chaser.plans.passes import RunInputs
from invoice_chaser.queries.common import (
    EVENING_RUN,
    MORNING_RUN,
    build_day_plan,
    directory,
    open_inputs,
    create_store_with_ledger,
)
from invoice_chaser.sources.inputs import InputFolder
from invoice_chaser.sources.store import Store


def daily_run(
    spark: SparkSession, data_dir: str, params: RunParams = EVENING_RUN
) -> DataFrame:
    """Run the full daily pipeline from the raw export and sheets, and return the day's report.

    The store is seeded with the snapshot history and the ledger. The run refreshes the lookup tables,
    overwrites the day's snapshot, expires old ones, then routes, notifies, records and reports.
    """
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    loading.import_snapshots(store, inputs.snapshots)
    raw_directory = loading.RawLists(
        inputs.order_grid, inputs.warehouse_sheet, inputs.exception_sheet
    )
    return daily.run_day(store, inputs.export, raw_directory, params)


def advance_ledger(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Process the run date's stored snapshot (close, route, notify, record) and return the new ledger version."""
    inputs = open_inputs(spark, data_dir)
    return daily.advance_ledger(
        create_store_with_ledger(inputs, params),
        inputs.snapshots,
        directory(inputs),
        params,
    )


def resume_stopped_run(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Simulate a failure and restart, then reconcile stored messages with ledger rows per notified invoice.

    The first attempt stops at the worst-case point, with the messages in the outbox and the next ledger
    version written but not published. The second attempt is a normal run.
    """
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    daily.send_notices(store, inputs.snapshots, directory(inputs), params)
    daily.advance_ledger(store, inputs.snapshots, directory(inputs), params)
    return reconcile_messages_with_ledger(
        store.outbox.read([params.run_date]), store.ledger.read(params.run_date)
    )


def catch_up_runs(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Process every snapshot from the run date onward in date order, and return the resulting ledger."""
    inputs = open_inputs(spark, data_dir)
    return backlog.catch_up(
        create_store_with_ledger(inputs, params),
        inputs.snapshots,
        directory(inputs),
        params,
    )


def shared_ledger_runs(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Process the daily runs and other teams' queued notices together in date order, and return the ledger.

    Every notice counts toward the reminder caps regardless of sender, and can stop follow-up in later runs.
    """
    return _build_shared_run_store(open_inputs(spark, data_dir), params).ledger.read()


def ledger_changes(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Summarize each invoice's daily changes in `shared_ledger_runs` from the ledger, which stores only deltas."""
    ledger = _build_shared_run_store(
        open_inputs(spark, data_dir), replace(params, replay_horizon_days=None)
    ).ledger
    return summarize_daily_changes(ledger.versions().changes(), start=ledger.days()[0])


def retract_late_bounces(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Compare each invoice before and after retracting bounced reminders that earlier runs already counted.

    The delivery log arrives after the days of `shared_ledger_runs` and a final ledger close are stored. Only
    invoices with a bounce are replayed. `resumed_on` is the first run that resumes a previously stopped follow-up.
    """
    inputs = open_inputs(spark, data_dir)
    params = replace(params, replay_horizon_days=None)
    store = _build_shared_run_store(inputs, params)
    days = collect_distinct_days(inputs.snapshots)
    ledger_before = upkeep.close_stored_ledger(
        store, inputs.snapshots, params.on(max(days, default=params.run_date))
    )
    worklists_before = store.worklist.read()
    reconcile_deliveries(
        store,
        inputs.delivery_log,
        params,
        RunInputs(inputs.snapshots, days, directory(inputs)),
    )
    resumed = find_resumed_invoices(worklists_before, store.worklist.read())
    return compute_retraction_effects(
        ledger_before, store.ledger.read(), store.journal.retracted(), resumed
    )


def _build_shared_run_store(inputs: InputFolder, params: RunParams) -> Store:
    first_day = min(
        {params.run_date, *queue.collect_queued_days(inputs.queue)} - {date.min}
    )
    store = create_store_with_ledger(inputs, params.on(first_day))
    queue.ingest_queue(store, inputs.queue, params)
    backlog.catch_up(
        store,
        inputs.snapshots.filter(col("run_date") >= params.run_date),
        directory(inputs),
        params,
    )
    return store


def invoice_trail(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Trace why each invoice that needed action did or didn't reach a run's worklist, using stored step outputs."""
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    backlog.catch_up(store, inputs.snapshots, directory(inputs), params)
    return trail.build_invoice_trail(store)


def replay_corrected_day(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = MORNING_RUN,
    correction: RunParams = EVENING_RUN,
) -> DataFrame:
    """Return the notices that change when the export overwrites a processed day and later days are replayed."""
    inputs = open_inputs(spark, data_dir)
    params = replace(params, replay_horizon_days=None)
    store = create_store_with_ledger(inputs, params)
    unprocessed = loading.import_snapshots(
        store, inputs.snapshots.filter(col("run_date") >= params.run_date)
    )
    backlog.catch_up(store, unprocessed, directory(inputs), params)
    outbox_before = store.outbox.read()
    backlog.correct_day(
        store, inputs.export, directory(inputs), load=correction, runs=params
    )
    return diff_notice_counts(outbox_before, after=store.outbox.read())


def trial_run(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = MORNING_RUN,
    items_per_route: int = 2,
    redirect_to: str = "trial@example.com",
) -> DataFrame:
    """Dry-run the first items of each route, redirecting all email to one address and storing nothing."""
    params = replace(params, redirect_to=redirect_to)
    trial_items = limit_per_route(
        build_day_plan(open_inputs(spark, data_dir), params).worklist, items_per_route
    )
    addressed = trial_items.withColumns(
        {"kind": notices.kind_or_skipped(), "recipient": notices.recipient(params)}
    )
    return addressed.select(
        "route",
        "place",
        "document",
        "order_ref",
        "warehouse",
        "email",
        "kind",
        "recipient",
    )
