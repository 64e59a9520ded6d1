"""The daily follow-up job.

A run starts from the latest ledger version before its date, after replaying any invoices whose
earlier notices arrived late or were retracted. Its own version is published last; see `passes`.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from invoice_chaser.operators.days import collect_distinct_days
from invoice_chaser.params import RunParams
from invoice_chaser.plans import loading
from invoice_chaser.plans.passes import RunInputs, PassRunner, build_run_inputs
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.plans.replay import replay_ledger
from invoice_chaser.plans.reporting import read_report
from invoice_chaser.plans.worklist_plan import ContactDirectory
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.ledger import LedgerVersions
from invoice_chaser.sources.store import Store


def run_day(
    store: Store, export: DataFrame, raw_directory: loading.RawLists, params: RunParams
) -> DataFrame:
    """Load the day's raw inputs, follow up every open invoice, and return the day's report."""
    _require_ready(store, params.run_date, store.snapshots.days())
    _, directory = run_concurrently(
        store.spark,
        lambda: loading.ingest_export(store, export, params),
        lambda: loading.load_directory(store, raw_directory, params),
    )
    runner = PassRunner(
        store,
        params,
        RunInputs(store.snapshots.read(), store.snapshots.days(), directory),
    )
    opening_ledger = _opening(runner)
    run_concurrently(
        store.spark,
        lambda: runner.publish(_draft_with_run(runner, opening_ledger, reported=True)),
        lambda: loading.expire_snapshots(store, params),
    )
    return read_report(store, params.run_date)


def advance_ledger(
    store: Store, snapshots: DataFrame, directory: ContactDirectory, params: RunParams
) -> DataFrame:
    """Send and record the notices for an already loaded snapshot, and return the updated ledger."""
    PassRunner(store, params).publish(send_notices(store, snapshots, directory, params))
    return store.ledger.read(params.run_date)


def send_notices(
    store: Store, snapshots: DataFrame, directory: ContactDirectory, params: RunParams
) -> LedgerVersions:
    """Send notices as in `advance_ledger`, but return the updated ledger as an unpublished draft."""
    days_since_import = collect_distinct_days(
        snapshots.filter(col("run_date") > LedgerProgress(store).imported_on)
    )
    _require_ready(
        store, params.run_date, {*days_since_import, *store.snapshots.days()}
    )
    runner = PassRunner(
        store,
        params,
        build_run_inputs(
            store, snapshots, {*days_since_import, params.run_date}, directory
        ),
    )
    return _draft_with_run(runner, _opening(runner), reported=False)


def _require_ready(
    store: Store, run_day: date, snapshot_days: Collection[date]
) -> None:
    progress = LedgerProgress(store)
    progress.require_replayable(run_day, snapshot_days)
    progress.require_worked_before(run_day, snapshot_days)


def _opening(runner: PassRunner) -> LedgerVersions:
    return replay_ledger(
        runner, runner.store.ledger.versions().before(runner.params.run_date)
    )


def _draft_with_run(
    runner: PassRunner, opening_ledger: LedgerVersions, reported: bool
) -> LedgerVersions:
    day = runner.params.run_date
    *_, draft = runner.passes(
        opening_ledger, runner.new_runs([day], reported), until=day
    )
    return draft
