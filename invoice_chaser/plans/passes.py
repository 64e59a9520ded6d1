"""Process the runs, queued notices and revisions of a date range, one batch of days per pass.

Each pass starts from a draft ledger, overwrites its date partitions in the run output tables, and returns
an extended draft for the caller to publish. A day is complete only once its ledger version is published.
Passes are idempotent: an interrupted pass can be rerun and produces the same tables and message keys.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from invoice_chaser.functions.dates import day_literal
from invoice_chaser.operators import notices
from invoice_chaser.operators.ledger import filter_by_documents
from invoice_chaser.operators.timeline import Timeline, drop_rows_after_closure
from invoice_chaser.params import RunParams
from invoice_chaser.plans.progress import VersionLineage, LedgerProgress, Run
from invoice_chaser.plans.reporting import publish_reports
from invoice_chaser.plans.revisions import find_cap_candidates, reapply_revisions
from invoice_chaser.plans.steps import send_messages, store_steps
from invoice_chaser.plans.worklist_plan import ContactDirectory, WorklistPlan
from invoice_chaser.scratch import Scratch
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.ledger import LedgerVersions
from invoice_chaser.sources.store import Store

# Larger batches need fewer scans of the ledger and orders; smaller ones lose less work on failure.
DAYS_PER_PASS = 10

# Maps each day, in chronological order, to its run, or to None if it has no run.
Schedule = dict[date, Run | None]


class RunInputs(NamedTuple):
    """Input data for runs: cleaned snapshot rows, the `days` they cover, and the contact directory."""

    snapshots: DataFrame
    days: Collection[date]
    directory: ContactDirectory


def build_run_inputs(
    store: Store,
    snapshots: DataFrame,
    days: Collection[date],
    directory: ContactDirectory,
) -> RunInputs:
    """Combine the given snapshots for `days` with the stored snapshots of all other days that have been run."""
    other_run_days = (
        LedgerProgress(store).runs.keys() & store.snapshots.days()
    ).difference(days)
    if other_run_days:
        snapshots = snapshots.unionByName(
            store.snapshots.read(other_run_days), allowMissingColumns=True
        )
    return RunInputs(snapshots, sorted({*days, *other_run_days}), directory)


@dataclass(frozen=True)
class PassRunner:
    """Runs a series of passes on a store, optionally restricted to the distinct documents in `only`.

    Without `inputs`, it can only process days that have no run.
    """

    store: Store
    params: RunParams
    inputs: RunInputs | None = None
    only: DataFrame | None = None
    days_per_pass: int = DAYS_PER_PASS

    def new_runs(
        self, days: Collection[date], reported: bool = True
    ) -> dict[date, Run]:
        """Create a `Run` for each day, using the time of day in `params` and the current snapshot version."""
        run_time = self.params.run_ts.time().isoformat()
        snapshot_versions = self.store.snapshots.changes()
        return {
            day: Run(run_time, snapshot_versions.get(day, 0), reported) for day in days
        }

    def passes(
        self, ledger: LedgerVersions, runs: Schedule, until: date = date.max
    ) -> Iterator[LedgerVersions]:
        """Yield the draft after each pass over the days in `runs` and those with notices or revisions, up to `until`."""
        start = ledger.newest()
        queue_days = self.store.journal.days_beyond(
            LedgerProgress(self.store, ledger).journal_seen[start], start
        )
        days = sorted(
            day
            for day in {*runs, *queue_days, *ledger.revisions}
            if start < day <= until
        )
        if not days and start < until and min(queue_days, default=until) <= start:
            # Late notices for days that can't be replayed are applied on the first day that can be processed.
            days = [start + timedelta(days=1)]
        for batch in self._stretches(
            {day: runs.get(day) for day in days}, ledger.revisions
        ):
            draft = (
                self._run(ledger, batch)
                if any(batch.values())
                else self._record(ledger, batch)
            )
            ledger = reapply_revisions(self.store, draft, self.only)
            yield ledger

    def publish(self, ledger: LedgerVersions) -> None:
        """Publish a draft ledger, then expire the versions older than the replay horizon."""
        store = self.store
        horizon_days = self.params.replay_horizon_days
        store.ledger.publish(ledger)
        progress = LedgerProgress(store)
        if horizon_days is not None and progress.runs:
            ledger = progress.ledger.replayable_from(
                max(progress.runs) - timedelta(days=horizon_days)
            )
            store.ledger.publish(ledger)
            store.settlements.drop_days(
                [day for day in store.settlements.days() if day < ledger.oldest]
            )

    def _stretches(
        self, schedule: Schedule, revised_days: Collection[date]
    ) -> Iterator[Schedule]:
        """Split the schedule into batches whose runs share `hour` and `reported`. A revised day always ends its batch."""
        batch: Schedule = {}
        for day, run in schedule.items():
            runs = [batch_run for batch_run in batch.values() if batch_run]
            settings_differ = (
                run
                and runs
                and (run.hour, run.reported) != (runs[0].hour, runs[0].reported)
            )
            if (
                settings_differ
                or (run and len(runs) == self.days_per_pass)
                or (batch and max(batch) in revised_days)
            ):
                yield batch
                batch = {}
            batch[day] = run
        if batch:
            yield batch

    def _record(self, ledger: LedgerVersions, batch: Schedule) -> LedgerVersions:
        """Build draft ledger versions for a batch of days with no runs."""
        queued_df = self._queued(ledger, max(batch))
        lineage = self._bases(batch)
        if queued_df is None:
            return replace(ledger, bases={**ledger.bases, **lineage})
        with Scratch(self.store.spark) as scratch:
            timeline = Timeline(
                scratch.keep(ledger.rows_of(queued_df)), list(batch), [], self.params
            )
            changes_df = timeline.changes(
                queued_df, scratch.keep(timeline.courses(queued_df))
            )
            return ledger.with_changes(changes_df, lineage)

    def _run(self, ledger: LedgerVersions, batch: Schedule) -> LedgerVersions:
        """Write the runs' step outputs, messages, audit rows and reports, and build a draft version for each day."""
        store = self.store
        lineage = self._bases(batch)
        queued_df = self._queued(ledger, max(batch))
        run_days = [day for day, run in batch.items() if run]
        run = batch[run_days[0]]
        params = replace(
            self.params,
            run_ts=datetime.combine(run_days[0], time.fromisoformat(run.hour)),
        )

        def read_initial_rows(observations_df: DataFrame) -> DataFrame:
            affected_documents = observations_df.select("document").union(
                filter_by_documents(find_cap_candidates(ledger, params), self.only)
            )
            return ledger.rows_of(
                affected_documents
                if queued_df is None
                else affected_documents.union(queued_df.select("document"))
            )

        def build_candidate_notices(worklist: DataFrame) -> DataFrame:
            run_notices_df = notices.filter_notifiable_items(
                notices.worklist_to_items(worklist, params)
            )
            return (
                run_notices_df
                if queued_df is None
                else run_notices_df.unionByName(queued_df, allowMissingColumns=True)
            )

        def write_changes_and_reports() -> LedgerVersions:
            changes_df = plan.scratch.keep(
                timeline.changes(
                    build_candidate_notices(plan.work_items), get_lifecycles()
                )
            )
            handled_df = changes_df.filter(to_date("updated_at") == col("changed_on"))
            return run_concurrently(
                store.spark,
                lambda: ledger.with_changes(changes_df.filter("changed"), lineage),
                lambda: run.reported
                and publish_reports(
                    store, plan.snapshots, handled_df, run_days, params, self.only
                ),
            )[0]

        @cache
        def get_lifecycles() -> DataFrame:
            return plan.scratch.keep(timeline.courses(candidates_df, plan.sightings))

        plan = WorklistPlan(
            self.inputs.snapshots,
            read_initial_rows,
            self.inputs.directory,
            params,
            run_days,
            self.only,
        )
        with plan.scratch:
            candidates_df = build_candidate_notices(plan.worklist)
            timeline = Timeline(plan.opening, list(batch), run_days, params)
            # So far, the plan only excludes invoices that the initial ledger rows close on the first day.
            if len(run_days) > 1 or queued_df is not None:
                plan.narrow(lambda df: drop_rows_after_closure(df, get_lifecycles()))
            else:
                plan.keep_worklist()
            jobs = (
                write_changes_and_reports,
                lambda: store_steps(store, plan),
                lambda: send_messages(store, plan),
            )
            return run_concurrently(store.spark, *jobs)[0]

    def _queued(self, ledger: LedgerVersions, until: date) -> DataFrame | None:
        """Return the queued notices up to `until` not yet applied to the draft, or None if the journal has none."""
        journal = self.store.journal
        journal_offsets = LedgerProgress(self.store, ledger).journal_seen
        start = ledger.newest()
        if not any(
            day <= until for day in journal.days_beyond(journal_offsets[start], start)
        ):
            return None
        return filter_by_documents(
            journal.uncounted(journal_offsets).filter(
                col("run_date") <= day_literal(until)
            ),
            self.only,
        )

    def _bases(self, batch: Schedule) -> dict[date, VersionLineage]:
        journal_offset = self.store.journal.last_change()
        return {day: VersionLineage(journal_offset, run) for day, run in batch.items()}
