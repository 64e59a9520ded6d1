"""Journal of the notices that other teams submit through the queue.

The journal is append-only. A notice that should no longer count gets a retraction entry, and
another entry if it is later reinstated. The ledger applies all three entry types incrementally,
by reading the entries appended since a version was built.
"""

from collections.abc import Iterable, Mapping
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, exists, expr, lit, size, when

from invoice_chaser import schemas
from invoice_chaser.functions.dates import day_literal
from invoice_chaser.operators.notices import deduplicate_queue, filter_notifiable_items
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.sources.merges import append_new
from invoice_chaser.sources.tables import DatePartitionedTable

NOTICE_COLUMNS = ["run_date", *schemas.column_names(schemas.QUEUE), "kind"]

# Maps the date of each ledger version to the last journal offset it was built from.
DayOffsets = Mapping[date, int]


class EntryType(StrEnum):
    QUEUED = "queued"
    RETRACTED = "retracted"
    REINSTATED = "reinstated"


class Journal(DatePartitionedTable):
    """Entries partitioned by notice date. `arrival` is an entry's offset: the number of the commit that added it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, f"{schemas.QUEUE}, kind string, entry string, arrival bigint"
        )

    def add(self, queue: DataFrame) -> None:
        """Append cleaned queue rows, deduplicating on `item_id` so that late and repeated deliveries are safe."""
        notices = filter_notifiable_items(deduplicate_queue(queue)).withColumn(
            "entry", lit(EntryType.QUEUED)
        )
        append_new(self, self._arriving(notices), ["item_id"])

    def revise(self, target_states: DataFrame) -> None:
        """Retract or reinstate items, given one row per `item_id` with a `counts` flag that is true if active.

        This is idempotent: an entry is appended only if the target state differs from the current state.
        """
        changed = (
            _compute_net_counts(self.read())
            .join(target_states, "item_id")
            .filter(col("counts") != (col("balance") > 0))
        )
        entry_type = when(col("counts"), EntryType.REINSTATED).otherwise(
            EntryType.RETRACTED
        )
        self.append(
            self._arriving(changed.withColumn("entry", entry_type)), {"revised": True}
        )

    def notices(self, days: Iterable[date] | None = None) -> DataFrame:
        """Return one row per item for `days` (default: all). Retracted items were also sent, so they are included."""
        return (
            self.read(days)
            .filter(col("entry") == EntryType.QUEUED)
            .select(NOTICE_COLUMNS)
        )

    def retracted(self) -> DataFrame:
        """Return the items that are currently retracted."""
        corrections = _compute_net_counts(
            self.read().filter(col("entry") != EntryType.QUEUED)
        )
        return corrections.filter(col("balance") < 0).drop("balance")

    def days_beyond(self, offset: int, day: date = date.max) -> list[date]:
        """Return the partition dates that have entries after `offset` or are later than `day`."""
        return sorted(
            run_date
            for run_date, last_offset in self.changes().items()
            if last_offset > offset or run_date > day
        )

    def entries_beyond(self, offset: int, day: date = date.max) -> DataFrame:
        """Return entries appended after `offset` or dated after `day`, scanning only the matching partitions."""
        is_newer = (col("arrival") > offset) | (col("run_date") > day_literal(day))
        return self.read(self.days_beyond(offset, day)).filter(is_newer)

    def uncounted(self, offsets: DayOffsets) -> DataFrame:
        """Return active items that are not yet counted in the latest ledger version in `offsets`."""
        latest_day = max(offsets)
        if not self.notes().get("revised"):
            return self.entries_beyond(offsets[latest_day], latest_day).select(
                NOTICE_COLUMNS
            )
        items = _compute_item_states(
            self.read(self.days_beyond(offsets[latest_day], latest_day)), offsets
        )
        return items.filter(col("counts") & ~col("counted")).select(NOTICE_COLUMNS)

    def overcounted(self, offsets: DayOffsets) -> DataFrame:
        """Return retracted items that are still counted in the latest ledger version in `offsets`."""
        entries = self.read().join(self.retracted(), "item_id", "left_semi")
        return (
            _compute_item_states(entries, offsets)
            .filter("counted")
            .select(NOTICE_COLUMNS)
        )

    def _arriving(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("arrival", lit(self.last_change() + 1).cast("bigint"))


def _compute_net_counts(entries: DataFrame) -> DataFrame:
    """Compute each item's `balance`: its queued and reinstated entries minus its retractions."""
    sign = when(col("entry") == EntryType.RETRACTED, -1).otherwise(1)
    return aggregate_per_key(entries, NOTICE_COLUMNS, F.sum(sign).alias("balance"))


def _compute_item_states(entries: DataFrame, offsets: DayOffsets) -> DataFrame:
    """Flag whether each item is currently active (`counts`) and whether a ledger version includes it (`counted`).

    `entries` must hold each item's full history, which alternates between active and retracted. Versions are
    cumulative, so an item that was active in one remains in all later ones, even those built after its retraction.
    """
    last_day_by_offset = {offset: day for day, offset in sorted(offsets.items())}
    versions_sql = ", ".join(
        f"struct({offset}L AS change, DATE '{day}' AS day)"
        for offset, day in last_day_by_offset.items()
    )

    def was_active_in(version: Column) -> Column:
        visible_arrivals = F.filter(
            "arrivals", lambda arrival: arrival <= version["change"]
        )
        return (version["day"] >= col("run_date")) & (size(visible_arrivals) % 2 == 1)

    state_columns = {
        "counts": size("arrivals") % 2 == 1,
        "counted": exists(expr(f"array({versions_sql})"), was_active_in),
    }
    return aggregate_per_key(
        entries, NOTICE_COLUMNS, collect_list("arrival").alias("arrivals")
    ).withColumns(state_columns)
