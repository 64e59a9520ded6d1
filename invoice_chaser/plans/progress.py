"""Track which snapshots and journal entries each ledger version includes, and which days can be replayed.

Every version records its lineage. This module uses only metadata and never scans table rows.
"""

from collections.abc import Collection
from datetime import date
from typing import Any, NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import when

from invoice_chaser.codes import RejectionReason
from invoice_chaser.functions.dates import day_literal
from invoice_chaser.sources.ledger import LedgerVersions
from invoice_chaser.sources.store import Store


class UnfinishedDayError(RuntimeError):
    """Raised when an earlier day's snapshot has not been applied to the ledger."""


class Run(NamedTuple):
    """Metadata for a day's run. `snapshot` is the stored snapshot version it read, or 0 for an external snapshot."""

    hour: str
    snapshot: int
    reported: bool


class VersionLineage(NamedTuple):
    """The inputs of a ledger version: its journal offset (last change number included) and the day's run, if any."""

    journal: int = 0
    run: Run | None = None

    @classmethod
    def from_note(cls, metadata: Any) -> Self:
        journal_offset, run = metadata or cls()
        return cls(journal_offset, run and Run(*run))


class LedgerProgress:
    """The processing state of a store's ledger, or of a draft, as of this object's creation."""

    def __init__(self, store: Store, ledger: LedgerVersions | None = None):
        self._store = store
        self.ledger = ledger or store.ledger.versions()
        self.bases = {
            day: VersionLineage.from_note(metadata)
            for day, metadata in self.ledger.bases.items()
        }
        self.runs = {
            day: lineage.run for day, lineage in self.bases.items() if lineage.run
        }
        self.journal_seen = {
            day: lineage.journal for day, lineage in self.bases.items()
        }
        self.imported_on = min(self.bases, default=date.min)

    def outdated_runs(self, snapshot_days: Collection[date]) -> list[date]:
        """Return the days after the ledger import that have no run, or whose stored snapshot changed after their run."""
        snapshot_versions = self._store.snapshots.changes()
        eligible_days = (day for day in snapshot_days if day > self.imported_on)
        return sorted(
            day
            for day in eligible_days
            if day not in self.runs
            or snapshot_versions.get(day, 0) > self.runs[day].snapshot
        )

    def behind_journal(self) -> list[date]:
        """Return the days whose ledger version is missing a journal entry dated on or before that day."""
        latest_offsets = self._store.journal.changes()
        return [
            day
            for day in self.ledger.days()
            if any(
                entry_day <= day and offset > self.bases[day].journal
                for entry_day, offset in latest_offsets.items()
            )
        ]

    def replayable_days(self, snapshot_days: Collection[date]) -> list[date]:
        """Return the days that can be rebuilt: those after the oldest version and after every run with a missing snapshot."""
        replay_cutoff = max({self.ledger.oldest, *self._lost_runs(snapshot_days)})
        return [day for day in self.ledger.days() if day > replay_cutoff]

    def obstacle(self, day: Column, snapshot_days: Collection[date]) -> Column:
        """Return the `RejectionReason` for an additional snapshot row dated `day`, or null if it can be processed."""
        missing_days = sorted(self._lost_runs(snapshot_days))
        return (
            when(day.isNull(), RejectionReason.UNDATED)
            .when(
                day <= day_literal(self.ledger.oldest),
                RejectionReason.NO_EARLIER_LEDGER,
            )
            .when(
                day.isin(*map(day_literal, missing_days)), RejectionReason.SNAPSHOT_GONE
            )
            .when(
                day < day_literal(max(missing_days, default=date.min)),
                RejectionReason.LATER_SNAPSHOT_GONE,
            )
        )

    def require_worked_before(self, day: date, snapshot_days: Collection[date]) -> None:
        """Raise if an earlier snapshot is unprocessed, since skipping it would omit its notices from the ledger."""
        skipped_days = [
            snapshot_day
            for snapshot_day in snapshot_days
            if self.imported_on < snapshot_day < day and snapshot_day not in self.runs
        ]
        if skipped_days:
            raise UnfinishedDayError(
                f"the snapshot of {min(skipped_days)} has not been worked; catch up from there"
            )

    def require_replayable(self, day: date, snapshot_days: Collection[date]) -> None:
        """Raise unless `day` and every later run can be replayed, since processing a day invalidates all later versions."""
        self.ledger.before(day)
        missing_days = [
            run_day for run_day in self._lost_runs(snapshot_days) if run_day > day
        ]
        if missing_days:
            raise LookupError(
                f"{day} can't be worked again: the snapshot of the run of {min(missing_days)} is gone"
            )

    def _lost_runs(self, snapshot_days: Collection[date]) -> set[date]:
        return self.runs.keys() - set(snapshot_days)
