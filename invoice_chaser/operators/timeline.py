"""Compute the ledger changes for multiple days in a single pass.

Each run applies the closing rules, sends notices for the invoices still open and records them. This
looks sequential, but the ledger only determines whether a notice is sent, never its content, and closing
is irreversible. An invoice therefore gets every notice its snapshots require until the first day a
closing rule applies, and running totals over those notices identify that day. The ledger rows are then
joined once, regardless of the number of days. The result is the same as calling `close_ledger` followed
by `merge_notices` or `append_notices` for each day.

Queued notices, which have an `item_id`, are recorded even for closed invoices and on days without a
run. Those dated before the first day are applied on the first day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from invoice_chaser.functions.aggregates import any_row, first_row_by
from invoice_chaser.functions.statuses import is_settled
from invoice_chaser.operators.days import earliest_day_since, latest_day_until
from invoice_chaser.operators.ledger import (
    REMINDER_COUNTERS,
    LEDGER_COLUMNS,
    NOTICE_VALUE_COLUMNS,
    at_cap,
    init_ledger_rows,
    to_ledger_entries,
    apply_latest_values,
    with_sealed_flag,
)
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import invoice_timeline_window
from invoice_chaser.params import RunParams


class Timeline:
    """Ledger changes over `days`, starting from the keyed `opening_rows`. `run_days` are the days with a run.

    The opening rows only need to cover the invoices that can change on those days.
    """

    def __init__(
        self,
        opening_rows: DataFrame,
        days: Sequence[date],
        run_days: Sequence[date],
        params: RunParams,
    ):
        self._opening = opening_rows
        self._days = list(days)
        self._run_days = list(run_days)
        self._params = params
        self._merging = params.ledger_mode == "upsert"

    def courses(
        self, candidates: DataFrame, snapshots: DataFrame | None = None
    ) -> DataFrame:
        """Return one row per invoice and day (`run_date`) on which its state can change.

        `candidates` are the queued notices plus those the runs would send if no invoice were closed.
        `snapshots` are the snapshot rows of the run days. The output columns include:

        - `followed`: whether the runs still send notices for the invoice;
        - `latest`: the last reminder merged into its rows;
        - `row_since`: the date of its first reminder, if the ledger had no row to merge it into;
        - `now` and `before`: its state after this day and after the previous one (null for the first).

        Each state holds its `day`, the cumulative reminders `sent`, the subset `found` at the start of
        the `last_run`, and `settled_on`, the latest day on which the invoice was settled.
        """
        day = col("run_date")
        since = col("since")
        until = col("until")
        # Rows change at the start of a period and at the next run, which closes those that reached a cap.
        change_dates = array(
            when(since.isNotNull(), earliest_day_since(self._days, since)),
            earliest_day_since(self._run_days, since, strictly_after=True),
        )
        state = struct(
            day.alias("day"),
            "sent",
            "last_run",
            when(col("last_run") <= since, col("sent_before"))
            .otherwise(col("sent"))
            .alias("found"),
            "settled_on",
        )
        return (
            self._periods(self._daily_events(candidates, snapshots))
            .withColumn("run_date", explode(array_distinct(change_dates)))
            .filter(day.isNotNull() & (until.isNull() | (day < until)))
            .withColumn("last_run", latest_day_until(self._run_days, day))
            .select(
                "document",
                "run_date",
                "followed",
                "latest",
                "row_since",
                state.alias("now"),
            )
            .withColumn("before", lag("now").over(invoice_timeline_window()))
        )

    def changes(self, notices: DataFrame, state_history: DataFrame) -> DataFrame:
        """Return all rows of an invoice after each day it `changed`, with that day as `changed_on`.

        `notices` are those actually sent. An invoice is also included, changed or not, on any run day that
        matches the `updated_at` of one of its rows, because that day's report shows the row.
        """
        added_on = col("added_on")
        accepts_reminders = col("takes_reminders")

        def increment_counters(reminders_col: str) -> dict[str, Column]:
            increments = {
                name: when(accepts_reminders, col(f"{reminders_col}.{name}"))
                for name in REMINDER_COUNTERS
            }
            return {
                name: col(name) + coalesce(increments[name], lit(0))
                for name in REMINDER_COUNTERS
            }

        def row_exists_before(date_col: str) -> Column:
            return col(date_col).isNotNull() & (
                added_on.isNull() | (col(date_col) > added_on)
            )

        def is_closed(state_col: str) -> Column:
            """Return whether the row is closed. A run checks the caps before adding that day's reminders."""
            capped = at_cap(
                self._params, increment_counters(f"{state_col}.found")
            ) & row_exists_before(f"{state_col}.last_run")
            return (
                col("closed")
                | row_exists_before(f"{state_col}.settled_on")
                | coalesce(capped, lit(False))
            )

        has_new_reminder = accepts_reminders & _has_new_activity(
            to_date("latest.updated_at")
        )
        changed = (
            _has_new_activity(added_on)
            | has_new_reminder
            | ~is_closed("now").eqNullSafe(is_closed("before"))
        )
        updates = {
            "closed": is_closed("now"),
            **increment_counters("now.sent"),
            "latest": when(accepts_reminders, col("latest")),
        }
        ledger_rows = (
            self._rows_as_added(notices, state_history)
            .join(state_history.withColumnRenamed("run_date", "changed_on"), "document")
            .filter(added_on.isNull() | (added_on <= col("changed_on")))
            .withColumns({"changed": changed, **updates})
        )
        ledger_rows = apply_latest_values(ledger_rows).select(
            "changed_on", *LEDGER_COLUMNS, "sealed", "changed"
        )
        if not self._run_days:
            # Without runs, the history only contains days with a notice, and each of those changes its invoice.
            return ledger_rows.withColumns({"changed": lit(True), "revision": lit(0)})
        relevant_rows = ledger_rows.filter(
            col("changed") | (to_date("updated_at") == col("changed_on"))
        )
        invoice_days = aggregate_per_key(
            relevant_rows,
            ["document", "changed_on"],
            bool_or("changed").alias("changed"),
        )
        return (
            ledger_rows.drop("changed")
            .join(invoice_days, ["document", "changed_on"])
            .withColumn("revision", lit(0))
        )

    def _daily_events(
        self, candidates: DataFrame, snapshots: DataFrame | None
    ) -> DataFrame:
        """Aggregate the effective `notice`, maximum counters, and `closed` and `settled` flags per invoice and day.

        `queued_notice` applies if the run sends no notice. An invoice's opening rows sort first, with a
        null date; `brought_rows` indicates whether reminders can be merged into any of them. Until `stirs`
        flags activity, the invoice has only closed rows, which settlement does not affect. Invoices with no
        activity are filtered out, reusing the sort that the running totals already require.
        """
        columns = ["document", "closed", *REMINDER_COUNTERS]
        order_by = ["closed", *NOTICE_VALUE_COLUMNS, *REMINDER_COUNTERS]
        active_flag = lit(True).alias("stirs")
        events = to_ledger_entries(candidates).select(
            *columns, "run_date", "item_id", *NOTICE_VALUE_COLUMNS, active_flag
        )
        other_events = [
            self._opening.select(*columns, "sealed", (~col("closed")).alias("stirs"))
        ]
        if snapshots is None:
            events = events.withColumn("settled", lit(False))
        else:
            opening_updates = self._opening.select(
                "document", to_date("updated_at").alias("run_date"), active_flag
            )
            other_events.append(
                opening_updates.filter(col("run_date").isin(self._run_days))
            )
            other_events.append(
                snapshots.filter(is_settled()).select(
                    "document", "run_date", lit(True).alias("settled")
                )
            )
        for df in other_events:
            events = events.unionByName(df, allowMissingColumns=True)
        daily = aggregate_per_key(
            events,
            ["document", "run_date"],
            first_row_by(*order_by).alias("notice"),
            first_row_by(*order_by, among=col("item_id").isNotNull()).alias(
                "queued_notice"
            ),
            bool_or("closed").alias("closed"),
            bool_or("stirs").alias("stirs"),
            any_row(col("settled")).alias("settled"),
            any_row(~col("sealed")).alias("brought_rows"),
            *(F.max(name).alias(name) for name in REMINDER_COUNTERS),
        )
        full_window = invoice_timeline_window().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            daily.withColumn("ever_stirs", bool_or("stirs").over(full_window))
            .filter("ever_stirs")
            .drop("ever_stirs")
        )

    def _periods(self, events: DataFrame) -> DataFrame:
        """Compute running totals per invoice, valid from each event day (`since`) up to but excluding `until`.

        A null bound is open-ended. `sent_before` holds the reminders seen by the last run on or before `since`.
        """
        window = invoice_timeline_window()
        day = col("run_date")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

        def get_max_counter(name: str) -> Column:
            """Return the counter's prior maximum. Upserts increment all of an invoice's rows; appends add separate rows."""
            increment = when(day.isNull(), col(name)).otherwise(col(f"notice.{name}"))
            return (F.sum(increment) if self._merging else F.max(name)).over(
                preceding_window
            )

        def sum_reminders(frame: WindowSpec) -> Column:
            return struct(
                *(
                    F.sum(f"reminder.{name}").over(frame).cast("int").alias(name)
                    for name in REMINDER_COUNTERS
                )
            )

        last_run = latest_day_until(self._run_days, day)
        start_of_day_columns = {
            "first_since_run": ~last_run.eqNullSafe(lag(last_run).over(window)),
            "brought_rows": bool_or("brought_rows").over(cumulative_window),
            "stirs": bool_or("stirs").over(cumulative_window),
            "until": lead(day).over(window),
            "had_rows": count("closed").over(preceding_window) > 0,
            "was_closed": bool_or("closed").over(preceding_window),
            **{name: get_max_counter(name) for name in REMINDER_COUNTERS},
        }
        should_close = (
            col("was_closed")
            | at_cap(self._params)
            | (col("settled") & col("had_rows"))
        )
        effective_notice = when(col("followed"), col("notice")).otherwise(
            col("queued_notice")
        )
        needs_row = col("reminder").isNotNull() & ~col("brought_rows")
        return (
            events.withColumns(start_of_day_columns)
            .withColumn("followed", count_if(should_close).over(cumulative_window) == 0)
            .withColumn(
                "reminder",
                when(
                    lit(self._merging) & day.isNotNull() & ~effective_notice["closed"],
                    effective_notice,
                ),
            )
            .withColumn(
                "found_by_run",
                when(col("first_since_run"), sum_reminders(preceding_window)),
            )
            .filter("stirs")
            .select(
                "document",
                day.alias("since"),
                "until",
                "followed",
                last("found_by_run", ignorenulls=True)
                .over(cumulative_window)
                .alias("sent_before"),
                sum_reminders(cumulative_window).alias("sent"),
                last("reminder", ignorenulls=True)
                .over(cumulative_window)
                .alias("latest"),
                F.min(when(needs_row, day)).over(cumulative_window).alias("row_since"),
                F.max(when(col("settled"), day))
                .over(cumulative_window)
                .alias("settled_on"),
            )
        )

    def _rows_as_added(self, notices: DataFrame, state_history: DataFrame) -> DataFrame:
        """Return each ledger row as first inserted, with `added_on` (null for opening rows) and `takes_reminders`."""
        first_reminders = state_history.filter(_has_new_activity(col("row_since")))
        new_rows = init_ledger_rows(
            first_reminders.select("document", col("row_since").alias("added_on"))
        )
        base_rows = with_sealed_flag(
            self._opening.unionByName(new_rows, allowMissingColumns=True)
        )
        entries = to_ledger_entries(notices).select(
            *LEDGER_COLUMNS, col("run_date").alias("added_on")
        )
        appended = entries.filter("closed") if self._merging else entries
        appended = appended.withColumns(
            {"sealed": col("closed"), "takes_reminders": lit(False)}
        )
        return base_rows.withColumn("takes_reminders", ~col("sealed")).unionByName(
            appended
        )


def _has_new_activity(day: Column) -> Column:
    """Return whether `day` is set and not yet covered by the `before` state of a `Timeline.courses` row."""
    return day.isNotNull() & (col("before").isNull() | (day > col("before.day")))


def drop_rows_after_closure(df: DataFrame, state_history: DataFrame) -> DataFrame:
    """Drop rows whose invoice follow-up had already ended on their `run_date`."""
    return df.join(
        state_history.filter(~col("followed")), ["run_date", "document"], "left_anti"
    )
