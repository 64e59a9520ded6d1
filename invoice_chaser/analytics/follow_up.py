"""Follow-up effectiveness analyses that compare the cleaned ledger and notices with the snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    flatten,
    last,
    lit,
    size,
    sort_array,
    split,
    struct,
    to_date,
    try_divide,
    when,
)

from invoice_chaser.codes import NoticeKind, Route, Stage
from invoice_chaser.functions.aggregates import (
    any_row,
    first_row_by,
    descending_time_key,
)
from invoice_chaser.functions.dates import parse_date
from invoice_chaser.functions.statuses import (
    has_advanced,
    is_credit,
    is_pending,
    needs_action,
    stage,
)
from invoice_chaser.operators.days import filter_by_day
from invoice_chaser.operators.ledger import (
    REMINDER_COUNTERS,
    close_ledger,
    get_closed_by_run_day,
    mark_closed,
    reminders_exhausted,
    is_tacitly_accepted,
)
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import (
    get_daily_states,
    get_latest_states,
    drop_null_documents,
)
from invoice_chaser.params import RunParams
from invoice_chaser.schemas import STATUSES


def _get_actionable_invoices(
    snapshots: DataFrame, day: date, *columns: str
) -> DataFrame:
    return get_latest_states(
        filter_by_day(snapshots, day), "payment_form", *columns
    ).filter(is_credit() & needs_action())


def find_due_date_risks(
    snapshots: DataFrame, ledger: DataFrame, params: RunParams, days_ahead: int = 7
) -> DataFrame:
    """Return the run day's actionable credit invoices that are overdue or due within `days_ahead` days."""
    due_invoices = (
        _get_actionable_invoices(snapshots, params.run_date, "due_date")
        .withColumn("due_date", parse_date("due_date", params.date_format))
        .withColumn("days_left", datediff("due_date", lit(params.run_date)))
        .filter(col("days_left") <= days_ahead)
    )
    followed_up = (~col("ledger_closed")).alias("followed_up")
    flagged_invoices = mark_closed(
        due_invoices, get_closed_by_run_day(ledger, snapshots, params)
    )
    return flagged_invoices.select(
        "document", "supplier_id", "stage", "due_date", "days_left", followed_up
    )


def find_suppressed_invoices(
    snapshots: DataFrame, ledger: DataFrame, params: RunParams
) -> DataFrame:
    """Return the run day's actionable credit invoices that no longer receive notices, with the reason."""
    never_reminded = (col("receipt_reminders") == 0) & (col("decision_reminders") == 0)
    reason = (
        when(any_row(is_tacitly_accepted(params)), "tacit_acceptance")
        .when(any_row(reminders_exhausted(params)), "reminders_exhausted")
        .when(any_row(never_reminded), "terminal_notice")
        .otherwise("other")
    )
    closed_rows = close_ledger(ledger, snapshots, params).filter("closed")
    closures = aggregate_per_key(
        closed_rows,
        ["document"],
        reason.alias("reason"),
        F.max("updated_at").alias("last_notice_at"),
    )
    actionable_invoices = _get_actionable_invoices(snapshots, params.run_date).select(
        "document", "supplier_id", "stage"
    )
    return actionable_invoices.join(closures, "document")


def find_invoices_near_reminder_cap(
    snapshots: DataFrame, ledger: DataFrame, params: RunParams, threshold: int = 2
) -> DataFrame:
    """Return the run day's pending credit invoices with at most `threshold` reminders left before the cap.

    An invoice is considered accepted after its last decision reminder, so any claim must be raised before then.
    """
    remaining_reminders = aggregate_per_key(
        close_ledger(ledger, snapshots, params),
        ["document"],
        bool_or("closed").alias("closed"),
        (params.receipt_cap - F.max("receipt_reminders")).alias("receipts"),
        (params.decision_cap - F.max("decision_reminders")).alias("decisions"),
    )
    reminders_left = when(
        col("stage") == Stage.AWAITING_RECEIPT, col("receipts")
    ).otherwise(col("decisions"))
    return (
        _get_actionable_invoices(snapshots, params.run_date)
        .filter(is_pending())
        .join(remaining_reminders, "document", "left")
        .fillna(
            {
                "closed": False,
                "receipts": params.receipt_cap,
                "decisions": params.decision_cap,
            }
        )
        .filter(~col("closed") & (reminders_left <= threshold))
        .select(
            "document", "supplier_id", "stage", reminders_left.alias("reminders_left")
        )
    )


def detect_ledger_drift(
    snapshots: DataFrame, ledger: DataFrame, day: date
) -> DataFrame:
    """Return open invoices whose latest ledger entry no longer matches their snapshot state on `day`."""
    open_entries = (
        aggregate_per_key(
            drop_null_documents(ledger),
            ["document"],
            bool_or("closed").alias("closed"),
            datediff(lit(day), to_date(F.max("updated_at"))).alias("idle_days"),
            first_row_by(
                descending_time_key("updated_at"), "order_ref", *STATUSES
            ).alias("entry"),
        )
        .filter(~col("closed"))
        .select("document", "idle_days", "entry.*")
        .select(
            "document",
            "idle_days",
            col("order_ref").alias("ledger_ref"),
            stage().alias("ledger_stage"),
        )
    )
    states = get_latest_states(
        filter_by_day(snapshots, day), "order_ref"
    ).withColumnRenamed("stage", "current_stage")
    finding = (
        when(col("current_stage").isNull(), "absent")
        .when(col("current_stage") == Stage.SETTLED, "settled")
        .when(col("order_ref") != col("ledger_ref"), "reference_changed")
        .when(col("current_stage") != col("ledger_stage"), "stage_changed")
    )
    return (
        open_entries.join(states, "document", "left")
        .select(
            "document",
            finding.alias("finding"),
            "ledger_stage",
            "current_stage",
            "idle_days",
        )
        .filter(col("finding").isNotNull())
    )


def with_reminder_outcome(
    reminders: DataFrame, snapshots: DataFrame, within_days: int
) -> DataFrame:
    """Add an `advanced` column to reminders identified by `document`, `run_date` and pending `stage`.

    `advanced` indicates whether the invoice had progressed by its next observation, and is null if there
    was none in the following `within_days` days. The as-of join unions reminders with states and scans
    them in reverse date order, which avoids joining each reminder to every state.
    """
    observations = get_daily_states(snapshots).select(
        "document", "run_date", struct("run_date", "stage").alias("seen")
    )
    # Sort reminders before the same day's state so they only match states from later days.
    reverse_window = Window.partitionBy("document").orderBy(
        desc("run_date"), col("seen").isNotNull()
    )
    advanced = when(
        datediff("next.run_date", "run_date") <= within_days,
        has_advanced("stage", "next.stage"),
    )
    return (
        reminders.unionByName(observations, allowMissingColumns=True)
        .withColumn("next", last("seen", ignorenulls=True).over(reverse_window))
        .filter(col("seen").isNull())
        .select(*reminders.columns, advanced.alias("advanced"))
    )


def compute_reminder_effectiveness(
    snapshots: DataFrame, ledger: DataFrame, within_days: int = 7
) -> DataFrame:
    """Compute how often reminded invoices had advanced by their next observation, per route and pending stage."""
    reminders = (
        drop_null_documents(ledger)
        .filter(is_pending())
        .select(
            "document",
            to_date("updated_at").alias("run_date"),
            "route",
            stage().alias("stage"),
        )
        .distinct()
    )
    return (
        with_reminder_outcome(reminders, snapshots, within_days)
        .groupBy("route", "stage")
        .agg(
            count("*").alias("reminders"),
            count("advanced").alias("followed"),
            count_if("advanced").alias("advanced"),
        )
        .withColumn("advance_rate", try_divide("advanced", "followed"))
    )


def compute_warehouse_workload(worklist: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count each warehouse's invoices by route for a daily worklist, and compute its prorated load.

    An invoice routed to several warehouses is split evenly among them in `shared_load`. Invoices with
    the same warehouse lists are pre-aggregated before the lists are exploded.
    """

    def collect_route_warehouses(route: Route, warehouse_codes: Column) -> Column:
        return sort_array(
            flatten(collect_set(when(col("route") == route, warehouse_codes)))
        )

    def count_warehouse_invoices(codes_column: str) -> Column:
        return F.sum(
            when(
                array_contains(codes_column, col("warehouse")), col("count")
            ).otherwise(0)
        )

    totals = (
        worklist.filter(col("warehouse") != "")
        .groupBy("document")
        .agg(
            collect_route_warehouses(Route.BY_ORDER, array("warehouse")).alias(
                "ordered"
            ),
            collect_route_warehouses(Route.BY_SUPPLIER, split("warehouse", ",")).alias(
                "supplied"
            ),
        )
        .groupBy("ordered", "supplied")
        .count()
        .withColumn("named", array_union("ordered", "supplied"))
        .withColumn("warehouse", explode("named"))
        .groupBy("warehouse")
        .agg(
            count_warehouse_invoices("ordered").alias("by_order"),
            count_warehouse_invoices("supplied").alias("by_supplier"),
            F.sum("count").alias("documents"),
            F.sum(col("count") / size("named")).alias("shared_load"),
        )
    )
    listed_warehouses = aggregate_per_key(warehouses, ["warehouse"]).withColumn(
        "listed", lit(True)
    )
    return (
        totals.join(listed_warehouses, "warehouse", "left")
        .fillna({"listed": False})
        .select(
            "warehouse", "listed", "by_order", "by_supplier", "documents", "shared_load"
        )
    )


def find_rerouted_invoices(worklist: DataFrame, new_worklist: DataFrame) -> DataFrame:
    """Return the symmetric difference of two worklists by invoice, route and contact.

    `added` is true for combinations that appear only in `new_worklist`.
    """
    combined = worklist.withColumn("in_other", lit(False)).unionByName(
        new_worklist.withColumn("in_other", lit(True))
    )
    return (
        combined.groupBy("document", "route", "email")
        .agg(bool_and("in_other").alias("added"), bool_or("in_other").alias("kept"))
        .filter(col("added") | ~col("kept"))
        .drop("kept")
    )


def count_notices(audit: DataFrame) -> DataFrame:
    """Count the notices in the audit rows and their distinct invoices per day, route and kind."""
    return (
        audit.filter(col("outcome").isin(*NoticeKind))
        .groupBy("run_date", "route", col("outcome").alias("kind"))
        .agg(count("*").alias("notices"), count_distinct("document").alias("documents"))
    )


def diff_notice_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the day, invoice and kind combinations whose message counts differ between two outboxes."""
    combined = before.withColumn("earlier", lit(True)).unionByName(
        after.withColumn("earlier", lit(False))
    )
    return (
        combined.groupBy("run_date", "document", "kind")
        .agg(
            count_if("earlier").alias("notices_before"),
            count_if(~col("earlier")).alias("notices_after"),
        )
        .filter(col("notices_before") != col("notices_after"))
    )


def summarize_intake_outcomes(messages: DataFrame, late_rows: DataFrame) -> DataFrame:
    """Count rows and distinct invoices per day and `outcome`: a notice kind or the reason a row was excluded."""
    sent_messages = messages.select(
        "run_date", col("kind").alias("outcome"), "document"
    )
    outcomes = sent_messages.union(
        late_rows.select(to_date("inserted_at"), "reason", "document")
    )
    count_exprs = count("*").alias("row_count"), count_distinct("document").alias(
        "documents"
    )
    return outcomes.groupBy("run_date", "outcome").agg(*count_exprs)


def reconcile_messages_with_ledger(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join outbox counts with a ledger summary for each invoice that has at least one message."""
    message_counts = messages.groupBy("document").agg(
        count("*").alias("messages"),
        count_distinct("message_key").alias("message_keys"),
    )
    ledger_summary = ledger.groupBy("document").agg(
        count("*").alias("ledger_rows"),
        bool_or("closed").alias("closed"),
        *(F.max(name).alias(name) for name in REMINDER_COUNTERS),
    )
    return message_counts.join(ledger_summary, "document", "left").fillna(
        {"ledger_rows": 0}
    )
