"""Versioned ledger storage: a base snapshot plus daily deltas that contain only the changed invoices.

A *change* holds all of an invoice's rows after a day's notices (revision 0), or after a job that
revised that day's version (revision 1 and up). A version is each invoice's latest change as of its date.

All directories are bucketed by invoice, so finding the latest changes or looking up a day's invoices
does not shuffle the ledger. Only skewed invoices with very many rows are stored unbucketed, where adaptive
query execution can split them; their bucket holds a marker row with `crowded` set instead.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import chain
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, date_diff, lit, struct

from invoice_chaser import schemas
from invoice_chaser.functions.dates import day_literal
from invoice_chaser.operators.ledger import (
    CHANGE_KEY,
    to_keyed_ledger,
    from_keyed_ledger,
)
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.sources.buckets import BucketSpec
from invoice_chaser.sources.tables import (
    FoldersByDay,
    Table,
    new_load_id,
    merge_day_folders,
)

CHANGES_SCHEMA = f"{schemas.LEDGER}, sealed boolean, changed_on date, revision int"

ROWS_PER_BUCKET = 5_000_000
MAX_INVOICE_ROWS_IN_BUCKET = 10_000

# Compact changes older than the replay horizon into a new base snapshot once this many days accumulate.
DAYS_PER_FOLD = 30

_SKEWED_PREFIX = "crowded-"
_DAY_KEYED_FIELDS = ("bases", "revisions")


@dataclass(frozen=True)
class LedgerVersions:
    """The published or draft versions of a ledger. Drafts are not visible to other readers.

    Rows are returned in keyed form (see `operators.ledger.to_keyed_ledger`).

    Attributes:
        bases: For each processed day, the inputs its version was built from; None for an imported version.
        revisions: For each day, the jobs that revised its version, in order. Unlike the other fields,
            these are retained when a version is rolled back, so they can be replayed on reprocessing.
        oldest: The date of the earliest version still within the replay horizon.
    """

    table: Table
    folders: FoldersByDay = field(default_factory=dict)
    bases: Mapping[date, Any] = field(default_factory=dict)
    revisions: Mapping[date, list[Any]] = field(default_factory=dict)
    oldest: date = date.min
    buckets: int = 0

    def days(self) -> list[date]:
        """Return the dates of all readable versions in ascending order."""
        return sorted(day for day in self.bases if day >= self.oldest)

    def newest(self) -> date:
        if not self.bases:
            raise LookupError(f"{self.table.path} has no version yet")
        return max(self.bases)

    def before(self, day: date) -> Self:
        """Return the versions that a run on `day` starts from, rolling back those on or after that day."""
        if not any(version_day < day for version_day in self.days()):
            raise LookupError(f"{self.table.path} has no version before {day}")
        return replace(
            self,
            folders=_filter_before_day(self.folders, day),
            bases=_filter_before_day(self.bases, day),
        )

    def read(self, day: date | None = None, revision: int | None = None) -> DataFrame:
        """Read the version for `day` at `revision`. Both default to the latest."""
        day = day or self.newest()
        if day not in self.days() or (revision or 0) > len(self.revisions.get(day, [])):
            raise LookupError(f"{self.table.path} has no such version of {day}")
        bucketed, skewed = self._scans(date.min, day)
        return _get_latest_changes(
            (
                bucketed
                if revision is None
                else bucketed.filter(~_is_after_revision(day, revision))
            ),
            skewed,
        )

    def rows_of(self, invoices: DataFrame) -> DataFrame:
        """Return the latest ledger rows for each `document` in `invoices`. Only those join keys are shuffled."""
        bucketed, skewed = self._scans(date.min, date.max)
        return _get_latest_changes(
            bucketed.join(
                invoices.select("document").distinct(), "document", "left_semi"
            ),
            skewed,
        )

    def changes(self, since: date = date.min) -> DataFrame:
        """Return changes on or after `since`. Deleting all of an invoice's rows leaves a tombstone row of nulls."""
        bucketed, skewed = self._scans(since, date.max)
        rows = bucketed.filter(col("crowded").isNull()).drop("crowded")
        return rows if skewed is None else rows.unionByName(skewed)

    def with_changes(
        self, changes: DataFrame, bases: Mapping[date, Any] | None = None
    ) -> Self:
        """Stage `changes` and return a draft with them and the new days in `bases`. Evaluates `changes` twice."""
        changes = changes.select(*self.table.columns)
        row_count = col("rows")
        key_counts = changes.groupBy(*CHANGE_KEY).agg(count("*").alias("rows"))
        total_rows, max_rows, days = key_counts.agg(
            F.sum(row_count), F.max(row_count), collect_set("changed_on")
        ).first()
        parallelism = self.table.spark.sparkContext.defaultParallelism
        num_buckets = self.buckets or max(
            math.ceil((total_rows or 0) / ROWS_PER_BUCKET), parallelism
        )

        loads = []
        changes = changes.withColumn("crowded", lit(None).cast("boolean"))
        if (max_rows or 0) > MAX_INVOICE_ROWS_IN_BUCKET:
            skewed_keys = aggregate_per_key(
                changes,
                CHANGE_KEY,
                (count("*") > MAX_INVOICE_ROWS_IN_BUCKET).alias("crowded"),
            )
            skewed_keys = skewed_keys.filter("crowded")
            skewed_rows = changes.join(skewed_keys, CHANGE_KEY, "left_semi").withColumn(
                "run_date", col("changed_on")
            )
            loads.append(self.table.stage(skewed_rows, days, _SKEWED_PREFIX))
            changes = changes.join(skewed_keys, CHANGE_KEY, "left_anti").unionByName(
                skewed_keys, allowMissingColumns=True
            )
        if total_rows:
            loads.append(
                self._stage_in_buckets(
                    changes, days, BucketSpec("document", num_buckets)
                )
            )
        all_bases = {**self.bases, **(bases or {})}
        return replace(
            self,
            folders=merge_day_folders(self.folders, *loads),
            bases=all_bases,
            buckets=num_buckets,
        )

    def with_revision(self, job: Any) -> Self:
        """Return a draft that records `job` as the next revision of the latest version."""
        day = self.newest()
        return replace(
            self, revisions={**self.revisions, day: [*self.revisions.get(day, []), job]}
        )

    def replayable_from(self, day: date) -> Self:
        """Expire versions that are not needed to replay from `day` onward. The latest is always retained."""
        oldest = max(
            [version_day for version_day in self.days() if version_day < day],
            default=self.oldest,
        )
        revisions = {
            version_day: jobs
            for version_day, jobs in self.revisions.items()
            if version_day >= oldest
        }
        retained = replace(self, oldest=oldest, revisions=revisions)
        if len(_filter_before_day(self.folders, oldest)) < DAYS_PER_FOLD:
            return retained
        compacted = _to_change_rows(self.read(oldest, 0), oldest).unionByName(
            self.changes(oldest).filter(_is_after_revision(oldest, 0))
        )
        return replace(retained, folders={}, buckets=0).with_changes(compacted)

    def _stage_in_buckets(
        self, changes: DataFrame, days: list[date], buckets: BucketSpec
    ) -> FoldersByDay:
        load_id = new_load_id()
        if len(days) == 1:
            buckets.write(changes, f"{self.table.path}/{load_id}/run_date={days[0]}")
        else:
            dated_changes = changes.withColumn("run_date", col("changed_on"))
            buckets.write(dated_changes, f"{self.table.path}/{load_id}", ["run_date"])
        return self.table.staged(load_id)

    def _scans(self, first: date, last: date) -> tuple[DataFrame, DataFrame | None]:
        """Return the bucketed rows and the skewed invoices' rows (or None) for an inclusive date range."""
        folders = list(
            chain(
                *(names for day, names in self.folders.items() if first <= day <= last)
            )
        )
        skewed_folders = [
            folder for folder in folders if folder.startswith(f"load={_SKEWED_PREFIX}")
        ]
        bucketed_folders = [
            folder for folder in folders if folder not in skewed_folders
        ]
        table = self.table
        buckets = BucketSpec("document", self.buckets)
        bucketed = buckets.read(
            table.spark,
            table.path,
            bucketed_folders,
            f"{CHANGES_SCHEMA}, crowded boolean",
        )
        return bucketed, (
            table.scan(skewed_folders).drop("run_date") if skewed_folders else None
        )


class Ledger(Table):
    """The published `LedgerVersions`. Rows are returned in the twelve-column ledger schema, not in keyed form."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, CHANGES_SCHEMA)

    def versions(self) -> LedgerVersions:
        folders, _, metadata = self._manifest()
        if not metadata:
            return LedgerVersions(self)
        bases, revisions = (
            {date.fromisoformat(day): value for day, value in metadata[key].items()}
            for key in _DAY_KEYED_FIELDS
        )
        return LedgerVersions(
            self,
            folders,
            bases,
            revisions,
            date.fromisoformat(metadata["oldest"]),
            metadata["buckets"],
        )

    def publish(self, draft: LedgerVersions) -> None:
        """Commit all days of the draft atomically. Does nothing if the draft is unchanged."""
        if draft != self.versions():
            metadata = {
                key: {str(day): value for day, value in getattr(draft, key).items()}
                for key in _DAY_KEYED_FIELDS
            }
            metadata |= {"oldest": str(draft.oldest), "buckets": draft.buckets}
            self.commit(drop=super().days(), add=draft.folders, notes=metadata)

    def start(self, day: date, rows: DataFrame) -> None:
        """Reset the ledger, using the cleaned ledger `rows` as the version for `day`."""
        self.publish(
            LedgerVersions(self, oldest=day).with_changes(
                _to_change_rows(to_keyed_ledger(rows), day), {day: None}
            )
        )

    def days(self) -> list[date]:
        return self.versions().days()

    def read(self, day: date | None = None, revision: int | None = None) -> DataFrame:
        """Read the full ledger as of `day` and `revision`. Both default to the latest."""
        return from_keyed_ledger(self.versions().read(day, revision))

    def newest_before(self, day: date) -> DataFrame:
        """Read the latest version before `day`, which is the starting state for that day's run."""
        return from_keyed_ledger(self.versions().before(day).read())


def _filter_before_day(by_day: Mapping[date, Any], day: date) -> dict[date, Any]:
    return {
        version_day: value for version_day, value in by_day.items() if version_day < day
    }


def _to_change_rows(rows: DataFrame, day: date) -> DataFrame:
    return rows.withColumns({"changed_on": day_literal(day), "revision": lit(0)})


def _is_after_revision(day: date, revision: int) -> Column:
    days_later = date_diff("changed_on", day_literal(day))
    return (days_later > 0) | ((days_later == 0) & (col("revision") > revision))


def _get_latest_changes(bucketed: DataFrame, skewed: DataFrame | None) -> DataFrame:
    """Return the rows of each invoice's latest change. The window needs no shuffle and has no skewed partitions."""
    version_key = struct("changed_on", "revision")
    latest = bucketed.withColumn(
        "is_last",
        version_key == F.max(version_key).over(Window.partitionBy("document")),
    ).filter("is_last")
    rows = latest.filter(col("sealed").isNotNull()).drop("crowded", "is_last")
    if skewed is not None:
        rows = rows.unionByName(
            skewed.join(latest.filter("crowded"), CHANGE_KEY, "left_semi")
        )
    return rows.drop("changed_on", "revision")
