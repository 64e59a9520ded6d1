"""Helpers for listing run dates, filtering by them, and finding the previous or next run."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    size,
    when,
)

from invoice_chaser.functions.dates import day_literal


def collect_distinct_days(df: DataFrame, column: str = "run_date") -> list[date]:
    """Collect the sorted distinct dates of a non-null column. Result size is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def filter_by_day(df: DataFrame, day: date) -> DataFrame:
    """Return the rows for one run date."""
    return df.filter(col("run_date") == day)


def filter_by_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter to the given run dates. The range predicate is pushed down even if `run_date` derives from a timestamp."""
    run_date = col("run_date")
    return df.filter(
        run_date.between(min(days, default=None), max(days, default=None))
        & run_date.isin(list(days))
    )


def date_array(days: Iterable[date]) -> Column:
    """Return the dates as an array literal, typed `array<date>` even when empty."""
    return array(*map(day_literal, days)).cast("array<date>")


def latest_day_until(days: Iterable[date], until: Column) -> Column:
    """Return the latest date in `days` on or before `until`, or null if there is none."""
    candidates = (when(until >= day, day) for day in sorted(days, reverse=True))
    return coalesce(*candidates, lit(None).cast("date"))


def earliest_day_since(
    days: Iterable[date], since: Column, strictly_after: bool = False
) -> Column:
    """Return the earliest date in `days` on or after `since`, or null if there is none.

    A null `since` means no lower bound. `strictly_after` makes the bound exclusive.
    """
    sorted_days = map(day_literal, sorted(days))
    candidates = (
        when(since.isNull() | (since < day if strictly_after else since <= day), day)
        for day in sorted_days
    )
    return coalesce(*candidates, lit(None).cast("date"))


class RunCalendar:
    """Calendar of snapshot dates, with column expressions for finding adjacent runs across date gaps."""

    def __init__(self, snapshots: DataFrame):
        self._spark = snapshots.sparkSession
        self._days = date_array(collect_distinct_days(snapshots))

    def to_frame(self) -> DataFrame:
        """Return one row per snapshot date, as `run_date`."""
        return self._spark.range(1, numPartitions=1).select(
            explode(self._days).alias("run_date")
        )

    def first(self) -> Column:
        return array_min(self._days)

    def before(self, date_col: str) -> Column:
        """Return the previous snapshot date, or null for the first one."""
        return self._step(date_col, -1)

    def after(self, date_col: str) -> Column:
        """Return the next snapshot date, or null for the last one."""
        return self._step(date_col, 1)

    def runs_between(self, start_col: str, end_col: str) -> Column:
        """Count the snapshot dates strictly between two arbitrary dates."""
        days_between = F.filter(
            self._days, lambda day: (day > col(start_col)) & (day < col(end_col))
        )
        return size(days_between).cast("bigint")

    def _step(self, date_col: str, offset: int) -> Column:
        index = array_position(self._days, col(date_col)).cast("int") - 1
        return get(self._days, index + offset)
