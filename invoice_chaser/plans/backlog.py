"""Bring the ledger up to date: backfill missed days, apply late notices and replay after corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.params import RunParams
from invoice_chaser.plans.loading import ingest_export, stored_directory
from invoice_chaser.plans.passes import (
    DAYS_PER_PASS,
    RunInputs,
    PassRunner,
    build_run_inputs,
)
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.plans.replay import SnapshotAdditions, replay_ledger
from invoice_chaser.plans.upkeep import merge_into_history
from invoice_chaser.plans.worklist_plan import ContactDirectory
from invoice_chaser.sources.store import Store


def catch_up(
    store: Store,
    snapshots: DataFrame,
    directory: ContactDirectory,
    params: RunParams,
    days_per_pass: int = DAYS_PER_PASS,
) -> DataFrame:
    """Process all pending snapshot days from `params.run_date` onward and the whole journal; return the ledger.

    Each run uses the time of day in `params`. Call again to resume after an interruption. Late snapshots
    dated before the latest version are also processed, and subsequent days are rerun. If that is no
    longer possible, or an earlier snapshot is unprocessed, the job fails before making any changes.
    """
    snapshot_days = collect_distinct_days(
        snapshots.filter(col("run_date") > LedgerProgress(store).imported_on)
    )
    process_backlog(
        PassRunner(
            store,
            params,
            build_run_inputs(store, snapshots, snapshot_days, directory),
            days_per_pass=days_per_pass,
        )
    )
    return store.ledger.read()


def process_backlog(
    runner: PassRunner, additions: SnapshotAdditions | None = None
) -> None:
    """Backfill as in `catch_up`, replaying the days in `additions` only for the affected invoices."""
    progress = LedgerProgress(runner.store)
    snapshot_days = runner.inputs.days
    start_date = runner.params.run_date
    outdated_days = set(progress.outdated_runs(snapshot_days)).difference(
        additions.days if additions else ()
    )
    pending_days = sorted(day for day in outdated_days if day >= start_date)
    progress.require_worked_before(start_date, snapshot_days)
    progress.require_worked_before(
        max(pending_days, default=start_date),
        set(runner.store.snapshots.days()).difference(snapshot_days),
    )
    ledger, run_days = progress.ledger, []
    if pending_days:
        progress.require_replayable(pending_days[0], snapshot_days)
        ledger = ledger.before(pending_days[0])
        run_days = [day for day in snapshot_days if day >= pending_days[0]]
    ledger = replay_ledger(runner, ledger, additions)
    if not pending_days:
        runner.publish(ledger)
    for draft in runner.passes(ledger, runner.new_runs(run_days)):
        runner.publish(draft)


def load_stored_inputs(store: Store) -> RunInputs | None:
    """Return the stored snapshots and directory, or None if the store's runs used an external directory."""
    if not store.orders.last_change():
        return None
    return RunInputs(
        store.snapshots.read(), store.snapshots.days(), stored_directory(store)
    )


def apply_journal(
    store: Store, params: RunParams, inputs: RunInputs | None = None
) -> None:
    """Apply all journal entries to the ledger in a single commit, without starting a new run.

    Runs affected by late entries are replayed from `inputs`. If that is not possible, a late notice is applied on
    the first day after those runs and a retraction is deferred; a later job with their snapshots corrects both.
    """
    runner = PassRunner(store, params, inputs)
    ledger = replay_ledger(runner, store.ledger.versions())
    *_, ledger = ledger, *runner.passes(ledger, {})
    runner.publish(ledger)


def correct_day(
    store: Store,
    export: DataFrame,
    directory: ContactDirectory,
    load: RunParams,
    runs: RunParams,
) -> DataFrame:
    """Overwrite a past day's snapshot, rerun that day and all later ones, and return the final ledger.

    `load` specifies the export's date; `runs` provides the settings and time of day for the reruns.
    The status history is also updated if it covers the day. The correction is rejected before making any
    changes if the day is past the replay horizon or the snapshot of a later run has expired.
    """
    day = load.run_date
    progress = LedgerProgress(store)
    progress.require_replayable(day, store.snapshots.days())
    progress.require_worked_before(day, store.snapshots.days())
    corrected = ingest_export(store, export, load)
    if str(day) in store.status_history.notes():
        merge_into_history(store, corrected, [day])
    return catch_up(store, store.snapshots.read(), directory, runs.on(day))
