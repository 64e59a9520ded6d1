"""Analyses of invoice changes across snapshots. Snapshot inputs must already be cleaned."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    min_by,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from invoice_chaser.codes import Stage
from invoice_chaser.functions.order_refs import get_extraction_method
from invoice_chaser.functions.statuses import (
    DONE_CODES,
    KNOWN_CODES,
    is_credit,
    is_done,
    needs_action,
    stage,
)
from invoice_chaser.operators.days import RunCalendar, date_array
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import (
    STATE_COLUMNS,
    get_daily_states,
    get_first_states,
    invoice_timeline_window,
    get_latest_states,
    summarize_states,
    drop_null_documents,
)
from invoice_chaser.params import DateWindow, RunParams
from invoice_chaser.schemas import STATUS_HISTORY, STATUSES, column_names

COMPARED_COLUMNS = (*STATUSES, "order_ref", "payment_form", "supplier_id")


def first_settled_day() -> Column:
    """Return an aggregate expression for the first settled day among an invoice's daily states."""
    return F.min(when(col("stage") == Stage.SETTLED, col("run_date")))


def count_status_combinations(snapshots: DataFrame) -> DataFrame:
    """Count rows per day, credit flag and status combination."""
    credit_flag = coalesce(is_credit(), lit(False)).alias("credit")
    counts = snapshots.groupBy("run_date", credit_flag, *STATUSES).agg(
        count("*").alias("snapshot_rows")
    )
    return counts.select(
        "run_date", "credit", *STATUSES, stage().alias("stage"), "snapshot_rows"
    )


def compute_snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Compute the row count, distinct invoice count and latest load time for each day."""
    return snapshots.groupBy("run_date").agg(
        count("*").alias("snapshot_rows"),
        count_distinct("document").alias("documents"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


def get_full_daily_states(snapshots: DataFrame) -> DataFrame:
    """Return each invoice's daily state with all columns, plus its row count before deduplication as `source_rows`."""
    valid_rows = drop_null_documents(snapshots)
    states = summarize_states(
        valid_rows,
        ["document", "run_date"],
        STATE_COLUMNS,
        count("*").alias("source_rows"),
    )
    return states.select("document", "run_date", *STATE_COLUMNS, "stage", "source_rows")


def summarize_run_windows(
    snapshots: DataFrame, orders: DataFrame, params: RunParams
) -> DataFrame:
    """Return the start dates and row counts of the invoice, order and supplier windows for each snapshot day.

    The cleaned orders are pre-aggregated by date, then joined to the dates that each run's windows cover.
    """
    run_date = col("run_date")
    lookup_windows = {"order": params.order_window, "supplier": params.supplier_window}
    inside_count = count_if(params.invoice_window.covers("document_date", run_date))
    outside_count = count("*") - inside_count
    runs = snapshots.groupBy("run_date").agg(
        inside_count.alias("invoice_rows"), outside_count.alias("outside_rows")
    )
    lookup_dates = sequence(
        least(*(window.start(run_date) for window in lookup_windows.values())),
        greatest(*(window.end(run_date) for window in lookup_windows.values())),
    )
    order_counts = [
        coalesce(
            F.sum(when(window.covers("order_date", run_date), col("count"))), lit(0)
        ).alias(f"{name}_rows")
        for name, window in lookup_windows.items()
    ]
    windows = {"invoice": params.invoice_window, **lookup_windows}
    start_dates = [
        window.start(run_date).alias(f"{name}_from") for name, window in windows.items()
    ]
    return (
        runs.withColumn("order_date", explode(lookup_dates))
        .join(orders.groupBy("order_date").count(), "order_date", "left")
        .groupBy("run_date", *start_dates, "invoice_rows", "outside_rows")
        .agg(*order_counts)
    )


def detect_snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Return the invoices added, removed or changed on each snapshot day after the first.

    Each state emits any change for its own day, plus a removal if the invoice is missing from the next run.
    This takes a single window pass instead of a full outer join between consecutive snapshots.
    """
    calendar = RunCalendar(snapshots)
    timeline_window = invoice_timeline_window()
    states = get_daily_states(snapshots, *COMPARED_COLUMNS).withColumns(
        {
            "old": lag(struct("run_date", "stage", *COMPARED_COLUMNS)).over(
                timeline_window
            ),
            "next_seen": lead("run_date").over(timeline_window),
            "previous_run": calendar.before("run_date"),
            "next_run": calendar.after("run_date"),
        }
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(col(f"old.{name}")), name)
            for name in COMPARED_COLUMNS
        ),
    )
    in_previous_run = col("old.run_date").eqNullSafe(col("previous_run"))
    in_next_run = col("next_seen").eqNullSafe(col("next_run"))
    null_string = lit(None).cast("string")

    def build_change(
        date_column: str,
        change_type: str,
        columns: Column,
        old_stage: Column,
        new_stage: Column,
    ) -> Column:
        return struct(
            col(date_column).alias("run_date"),
            "document",
            lit(change_type).alias("change"),
            columns.alias("changed_columns"),
            old_stage.alias("old_stage"),
            new_stage.alias("new_stage"),
        )

    same_day_change = when(
        ~in_previous_run,
        build_change("run_date", "added", null_string, null_string, col("stage")),
    ).when(
        col("old").isNotNull() & (changed_columns != ""),
        build_change(
            "run_date", "changed", changed_columns, col("old.stage"), col("stage")
        ),
    )
    next_run_removal = when(
        ~in_next_run,
        build_change("next_run", "removed", null_string, col("stage"), null_string),
    )
    return states.select(inline(array(same_day_change, next_run_removal))).filter(
        col("change").isNotNull()
    )


def build_status_periods(
    snapshots: DataFrame, existing_periods: DataFrame | None = None
) -> DataFrame:
    """Build each invoice's periods of unchanged statuses (SCD Type 2), listing the observed days in `seen`.

    Each daily state starts as a one-day period. Adjacent periods with equal statuses are then merged,
    including any `existing_periods` from `remove_days_from_periods`. Days on which an invoice is absent
    don't split a period.
    """
    columns = ["document", *STATUSES, "stage", "seen"]
    segments = (
        get_daily_states(snapshots)
        .withColumn("seen", array("run_date"))
        .select(*columns)
    )
    if existing_periods is not None:
        segments = segments.union(existing_periods.select(*columns))

    period_window = Window.partitionBy("document").orderBy("valid_from")
    statuses = struct(*STATUSES)
    return (
        segments.withColumn("valid_from", array_min("seen"))
        .withColumn("starts", ~statuses.eqNullSafe(lag(statuses).over(period_window)))
        .withColumn("period", count_if("starts").over(period_window))
        .groupBy("document", "period", *STATUSES, "stage")
        .agg(
            F.min("valid_from").alias("valid_from"),
            sort_array(flatten(collect_list("seen"))).alias("seen"),
        )
        .withColumns(
            {"last_seen": array_max("seen"), "days_seen": size("seen").cast("bigint")}
        )
        .withColumn("valid_to", lead("valid_from").over(period_window))
        .select(*column_names(STATUS_HISTORY), "seen")
    )


def remove_days_from_periods(periods: DataFrame, days: Sequence[date]) -> DataFrame:
    """Remove `days` from the output of `build_status_periods`.

    Periods last seen on or after the earliest removed day are split into single days, since new states
    could interrupt them.
    """
    single_days = transform(
        array_except("seen", date_array(days)), lambda day: array(day)
    )
    segments = when(col("last_seen") < min(days), array("seen")).otherwise(single_days)
    return periods.withColumn("seen", explode(segments))


def get_credit_state_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each pair of consecutive credit states of an invoice, with the supplier from the earlier state."""
    timeline_window = invoice_timeline_window()
    transitions = (
        get_daily_states(snapshots, "payment_form")
        .filter(is_credit())
        .select(
            "document",
            "supplier_id",
            col("stage").alias("from_stage"),
            lead("stage").over(timeline_window).alias("to_stage"),
            datediff(lead("run_date").over(timeline_window), "run_date").alias(
                "gap_days"
            ),
        )
    )
    return transitions.filter(col("to_stage").isNotNull())


def count_stage_transitions(snapshots: DataFrame) -> DataFrame:
    """Count stage transitions between consecutive observations of credit invoices, including self-transitions."""
    totals = (
        get_credit_state_transitions(snapshots)
        .groupBy("from_stage", "to_stage")
        .agg(
            count("*").alias("moves"),
            count_distinct("document").alias("documents"),
            avg("gap_days").alias("mean_gap_days"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_stage"))
    return totals.select(
        "from_stage",
        "to_stage",
        "moves",
        "documents",
        share.alias("share"),
        "mean_gap_days",
    )


def find_status_regressions(snapshots: DataFrame) -> DataFrame:
    """Return each day on which a status regressed from done to not issued or failed, and when it was restored.

    Days with a null or unknown code are skipped. All four statuses are computed in a single shuffle.
    """
    earlier_window = invoice_timeline_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_window = (
        Window.partitionBy("document")
        .orderBy(desc("run_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def build_observation(status: str) -> Column:
        known_date = when(col(status).isin(*KNOWN_CODES), col("run_date"))
        done_date = when(is_done(status), col("run_date"))
        return struct(
            lit(status).alias("status_name"),
            col(status).alias("new_code"),
            F.max(known_date).over(earlier_window).alias("last_known_on"),
            F.max(done_date).over(earlier_window).alias("last_done_on"),
            F.min(done_date).over(later_window).alias("restored_on"),
        )

    not_done_codes = [code for code in KNOWN_CODES if code not in DONE_CODES]
    return (
        get_daily_states(snapshots)
        .withColumn("sightings", array(*map(build_observation, STATUSES)))
        .select("document", "run_date", inline("sightings"))
        .filter(
            col("new_code").isin(*not_done_codes)
            & (col("last_done_on") == col("last_known_on"))
        )
        .select(
            "document",
            "status_name",
            "run_date",
            "new_code",
            "last_done_on",
            "restored_on",
        )
    )


def find_late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Return invoices that missed at least one run between their document date and first appearance."""
    missed_runs = RunCalendar(snapshots).runs_between("document_date", "run_date")
    arrivals = get_first_states(snapshots, "document_date").select(
        "document",
        "supplier_id",
        "document_date",
        col("run_date").alias("first_seen"),
        datediff("run_date", "document_date").alias("delay_days"),
        missed_runs.alias("missed_runs"),
    )
    return arrivals.filter(col("missed_runs") > 0)


def find_aged_out_invoices(
    snapshots: DataFrame, ledger: DataFrame, invoice_window: DateWindow
) -> DataFrame:
    """Return credit invoices that left the snapshots while still actionable, with the reason and last notice time."""
    next_run = RunCalendar(snapshots).after("run_date")
    reason = (
        when(col("document_date").isNull(), "undated")
        .when(col("document_date") < invoice_window.start(next_run), "aged_out")
        .otherwise("withdrawn")
    )
    last_notices = aggregate_per_key(
        ledger, ["document"], F.max("updated_at").alias("last_notice_at")
    )
    return (
        get_latest_states(snapshots, "payment_form", "document_date")
        .filter(is_credit() & needs_action() & next_run.isNotNull())
        .withColumns({"last_seen": col("run_date"), "reason": reason})
        .select(
            "document", "supplier_id", "document_date", "last_seen", "stage", "reason"
        )
        .join(last_notices, "document", "left")
    )


def compute_settlement_curve(snapshots: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier share of unsettled credit invoices by age, per order-number extraction method.

    Only invoices dated within the snapshot history are included, since older ones may have settled
    unobserved. An invoice that never settles is right-censored at its last observation. The window
    functions run on pre-aggregated data with one row per method and age.
    """
    first_state = min_by(
        struct("run_date", "payment_form", "order_ref", "document_date"), "run_date"
    )
    issued_within_history = col("document_date").between(
        RunCalendar(snapshots).first(), col("run_date")
    )
    lifetimes = (
        get_daily_states(snapshots, "payment_form", "order_ref", "document_date")
        .groupBy("document")
        .agg(
            first_state.alias("opening"),
            first_settled_day().alias("settled_on"),
            F.max("run_date").alias("last_seen"),
        )
        .select("opening.*", "settled_on", "last_seen")
        .filter(is_credit() & issued_within_history)
    )
    age = datediff(coalesce("settled_on", "last_seen"), "document_date")
    event_counts = lifetimes.groupBy(
        get_extraction_method().alias("method"), age.alias("age_days")
    ).agg(count("*").alias("ended"), count("settled_on").alias("settled"))
    method_window = Window.partitionBy("method")
    survival = product(1 - col("settled") / col("at_risk")).over(
        method_window.orderBy("age_days")
    )
    return event_counts.withColumn(
        "at_risk", F.sum("ended").over(method_window.orderBy(desc("age_days")))
    ).select(
        "method",
        "age_days",
        "at_risk",
        "settled",
        (col("ended") - col("settled")).alias("censored"),
        survival.alias("unsettled_share"),
    )
