"""Ingest numbered batches of snapshot rows, which may cover any days and arrive at any time."""

from collections.abc import Collection
from datetime import date
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.plans.replay import SnapshotAdditions
from invoice_chaser.sources.quarantine import stage_days_apart
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import DatePartitionedTable, ManifestMetadata

# How a sender writes to a date partition that already contains rows from another writer.
WriteMode = Literal["add", "replace"]


class Batch(NamedTuple):
    """A batch identified by its sender and an increasing number. Each table records the last one committed."""

    sender: str
    number: int

    def is_in(self, table: DatePartitionedTable) -> bool:
        return self.number <= table.notes().get(self.sender, {}).get("batch", -1)

    def days_begun(self, table: DatePartitionedTable) -> set[date]:
        """Return the days that the sender's earlier batches have written to."""
        return set(
            map(date.fromisoformat, table.notes().get(self.sender, {}).get("days", []))
        )

    def noted(
        self, table: DatePartitionedTable, days: Collection[date] = ()
    ) -> ManifestMetadata:
        """Return the table's metadata, updated to record this batch and the `days` it writes to."""
        written_days = self.days_begun(table).intersection(table.days()).union(days)
        return {
            **table.notes(),
            self.sender: {"batch": self.number, "days": sorted(map(str, written_days))},
        }


def ingest_snapshots(
    store: Store, batch_df: DataFrame, batch: Batch, write_mode: WriteMode = "add"
) -> SnapshotAdditions | None:
    """Write a batch of cleaned snapshot rows to their date partitions, unless it is already committed.

    With 'add', rows are appended to their partition. With 'replace', the sender's first batch for a day overwrites
    the partition and its later batches append. Rows too late for any run to process are only written to the late
    quarantine, partitioned under the latest run date, with their `RejectionReason` as `reason`.

    `batch_df` is read only once, because every action on a streaming micro-batch rereads and cleans it in full.

    Returns the rows that were only appended to already processed days, since those don't need a full rerun.
    """
    if batch.is_in(store.snapshots):
        return None
    progress = LedgerProgress(store)
    snapshots = store.snapshots
    quarantine = store.late_quarantine
    classified_df = batch_df.withColumn(
        "reason", progress.obstacle(col("run_date"), snapshots.days())
    )
    if batch.is_in(quarantine):
        classified_df = classified_df.filter(col("reason").isNull())
    accepted, rejected = stage_days_apart(
        snapshots,
        quarantine,
        max([progress.imported_on, *progress.runs]),
        classified_df,
    )

    if rejected:
        quarantine.append_staged(rejected, batch.noted(quarantine))
    if not accepted:
        return None

    replaced_days = (
        set(accepted) - batch.days_begun(snapshots)
        if write_mode == "replace"
        else set()
    )
    processed_days = sorted(
        set(accepted).difference(replaced_days, progress.outdated_runs(accepted))
    )
    snapshots.append_staged(
        accepted, batch.noted(snapshots, accepted), emptying=replaced_days
    )
    return (
        SnapshotAdditions(
            processed_days, snapshots.scan(chain(*map(accepted.get, processed_days)))
        )
        if processed_days
        else None
    )
