"""Estimate the lift of each additional reminder and recommend cost-effective reminder caps.

A *case* is a day on which an invoice was pending and its n-th reminder was next. It records `route`,
`stage`, `reminder_no`, whether the reminder was `sent`, and whether the invoice had `advanced` by its
next observation. In a trial that withholds reminders at random, cases differ only in the treatment.
Ledger cases are observational: invoices mostly stop getting reminders after receiving many, so slow
invoices are overrepresented in the baseline and lift estimates are biased upward.

A reminder's *lift* is the advance rate with it (treatment) minus the advance rate without it (control).
Cases are aggregated once, before the shuffle. All later steps run on one row per route, stage and
reminder number.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lead,
    least,
    lit,
    ln,
    row_number,
    sequence,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from invoice_chaser.codes import Stage
from invoice_chaser.functions.aggregates import first_row_by, descending_time_key
from invoice_chaser.functions.statuses import (
    awaits_receipt,
    has_advanced,
    is_credit,
    is_pending,
    stage,
)
from invoice_chaser.operators.days import RunCalendar
from invoice_chaser.operators.ledger import get_last_notice_day
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import (
    get_daily_states,
    invoice_timeline_window,
    drop_null_documents,
)
from invoice_chaser.params import RunParams

SERIES_KEY = ["route", "stage"]
REMINDER_KEY = [*SERIES_KEY, "reminder_no"]

# Fallback prior strength, in cases, for a baseline pooled from other reminder numbers when it can't be estimated.
PRIOR_CASES = 30

# Prior standard deviations of the first reminder's lift, and of each lift around its fitted curve.
HEIGHT_PRIOR_STD = 0.2
CURVE_PRIOR_STD = 0.01

# Candidate fractions of lift retained from one reminder to the next, after the plateau ends.
DECAY_FACTORS = (0.0, 0.25, 0.5, 0.75, 0.9)

# Trial actions recorded when a reminder was due.
SENT, WITHHELD = "sent", "withheld"


def build_trial_cases(checks: DataFrame) -> DataFrame:
    """Build cases with their `run_date` from cleaned trial checks, using the latest check per invoice and day."""
    checks = drop_null_documents(checks).withColumns(
        {"run_date": to_date("checked_at"), "stage": stage()}
    )
    recency_rank = row_number().over(
        Window.partitionBy("document", "run_date").orderBy(desc("check_id"))
    )
    preceding_window = (
        Window.partitionBy("document", "stage")
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    due_checks = _with_next_stage(
        checks.withColumn("place", recency_rank).filter(col("place") == 1)
    )
    due_checks = due_checks.filter(col("action").isin(SENT, WITHHELD)).withColumn(
        "sent", col("action") == SENT
    )
    return _to_cases(
        due_checks.withColumn(
            "reminder_no", count_if("sent").over(preceding_window) + 1
        ),
        "run_date",
    )


def build_ledger_cases(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build the cases that can be inferred from the ledger, up to its last day, using the latest reminder's route.

    A pending day counts as sent if a ledger row has that date, and as not sent after the last such date.
    Other days count as not sent if every reminder has a dated row, or as sent if the reminder count equals
    the number of pending days through that last date. Days that remain ambiguous are dropped.
    """
    reminder_count = when(awaits_receipt(), col("receipt_reminders")).otherwise(
        col("decision_reminders")
    )
    reminder_rows = ledger.filter(is_pending() & (reminder_count > 0)).withColumns(
        {"stage": stage(), "day": to_date("updated_at")}
    )
    latest = first_row_by(descending_time_key("updated_at"), "route").alias("latest")
    reminders = aggregate_per_key(
        reminder_rows.groupBy("document", "stage", "day").agg(
            F.max(reminder_count).alias("counter"), latest
        ),
        ["document", "stage"],
        collect_list("day").alias("days"),
        F.sum("counter").alias("total"),
        F.min("latest")["route"].alias("route"),
    )

    day = col("run_date")
    total = col("total")
    last_day = array_max("days")
    stage_window = Window.partitionBy("document", "stage")
    has_full_history = col("document_date") >= RunCalendar(snapshots).first()
    all_reminders_dated = size("days") == total
    sent_every_day = has_full_history & (
        count_if(day <= last_day).over(stage_window) == total
    )
    reminder_no = (
        when(day >= last_day, total + (day > last_day).cast("int"))
        .when(
            all_reminders_dated,
            size(F.filter("days", lambda reminder_day: reminder_day < day)) + 1,
        )
        .when(sent_every_day, row_number().over(stage_window.orderBy(day)))
    )
    sent = array_contains("days", day) | ((day < last_day) & ~all_reminders_dated)
    pending_states = _with_next_stage(
        get_daily_states(snapshots, "payment_form", "document_date").filter(is_credit())
    )
    pending_states = pending_states.filter(day <= get_last_notice_day(ledger)).join(
        reminders, ["document", "stage"]
    )
    return _to_cases(
        pending_states.withColumns({"reminder_no": reminder_no, "sent": sent}).filter(
            col("reminder_no").isNotNull()
        )
    )


def _with_next_stage(states: DataFrame) -> DataFrame:
    """Add `next_stage`, keeping only pending states that have a later observation."""
    transitions = states.withColumn(
        "next_stage", lead("stage").over(invoice_timeline_window())
    )
    return transitions.filter(is_pending() & col("next_stage").isNotNull())


def _to_cases(pending_states: DataFrame, *extra_columns: str) -> DataFrame:
    advanced = has_advanced("stage", "next_stage").alias("advanced")
    return pending_states.select(
        "route",
        "stage",
        col("reminder_no").cast("int"),
        "sent",
        advanced,
        *extra_columns,
    )


def estimate_reminder_lifts(
    cases: DataFrame, held_out: Column | None = None, max_plateau: int = 12
) -> DataFrame:
    """Estimate `lift` for each route, stage and `reminder_no` in `cases`, training on rows that are not `held_out`.

    Later reminders have few cases, so each lift is shrunk toward a curve fitted per route and stage. The more
    `training_cases` it has, the closer it stays to the raw estimate, regardless of the curve. `lift` is never
    null, but `evidence` is true only if that reminder was sent and its route and stage have a control case.
    `observed_lift` is measured on the held-out `test_cases`, and is null unless they include both arms.
    """
    sent = col("sent")
    advanced = col("advanced")
    is_test = lit(False) if held_out is None else held_out

    def holdout_advance_rate(arm: Column) -> Column:
        return avg(when(is_test & arm, advanced.cast("int")))

    counts = cases.groupBy(REMINDER_KEY).agg(
        count_if(~is_test & sent).alias("reminded"),
        count_if(~is_test & sent & advanced).alias("advanced"),
        count_if(~is_test & ~sent).alias("left_alone"),
        count_if(~is_test & ~sent & advanced).alias("advanced_alone"),
        count_if(is_test).alias("test_cases"),
        (holdout_advance_rate(sent) - holdout_advance_rate(~sent)).alias(
            "observed_lift"
        ),
    )
    curve, weight = col("curve"), col("weight")
    return _with_fitted_curve(_with_raw_lift(counts), max_plateau).select(
        *REMINDER_KEY,
        (col("reminded") + col("left_alone")).alias("training_cases"),
        (curve + weight * CURVE_PRIOR_STD**2 * (col("raw_lift") - curve)).alias("lift"),
        (weight > 0).alias("evidence"),
        "test_cases",
        "observed_lift",
    )


def recommend_caps(
    lifts: DataFrame, params: RunParams, reminder_cost: float = 0.05, max_cap: int = 12
) -> DataFrame:
    """Add a `recommended_cap` (0 to `max_cap`) per route and stage to the output of `estimate_reminder_lifts`.

    The cap is the smallest reminder number that maximizes cumulative lift net of `reminder_cost`, weighted by
    training cases. A low-lift reminder is therefore still sent if later ones make up for it. Without evidence,
    the current cap from `params` is used.
    """
    if reminder_cost < 0 or max_cap < 0:
        raise ValueError("reminder_cost and max_cap must not be negative")
    series_window = Window.partitionBy(SERIES_KEY)
    reminder_no = col("reminder_no")
    gain = col("gain")
    cumulative_gain = F.sum(col("training_cases") * (col("lift") - reminder_cost)).over(
        series_window.orderBy(reminder_no)
    )
    profitable_cap = when(
        (gain > 0) & (reminder_no <= max_cap), struct(-gain, reminder_no)
    )
    best_cap = coalesce(
        F.min(profitable_cap).over(series_window)["reminder_no"], lit(0)
    )
    current_cap = when(
        col("stage") == Stage.AWAITING_RECEIPT, params.receipt_cap
    ).otherwise(params.decision_cap)
    cap = when(bool_or("evidence").over(series_window), best_cap).otherwise(
        least(current_cap, lit(max_cap))
    )
    return (
        lifts.withColumn("gain", cumulative_gain)
        .withColumn("recommended_cap", cap)
        .drop("gain")
    )


def _with_raw_lift(counts: DataFrame) -> DataFrame:
    """Add each reminder's empirical `raw_lift` and inverse-variance `weight`; both are 0 without data.

    The baseline (control advance rate) is shrunk toward the rate of neighboring reminder numbers, which is
    in turn shrunk toward the overall rate of the route and stage.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    n_treated = col("reminded")
    baseline = col("baseline")
    neighbor_window = series_window.orderBy("reminder_no").rangeBetween(-2, 2)
    control_successes = col("advanced_alone")
    n_control = col("left_alone")
    prior_strength = col("borrowed")

    def shrink_rate(successes: Column, n_cases: Column, prior: Column) -> Column:
        return (successes + prior_strength * prior) / (n_cases + prior_strength)

    def estimate_variance(rate: Column, n_cases: Column) -> Column:
        """Estimate a rate's variance, with Laplace smoothing to avoid zero variance at rates of 0 or 1."""
        smoothed_rate = (rate * n_cases + 1) / (n_cases + 2)
        return try_divide(smoothed_rate * (1 - smoothed_rate), n_cases)

    overall_rate = try_divide(
        F.sum(control_successes).over(series_window),
        F.sum(n_control).over(series_window),
    )
    neighbor_rate = shrink_rate(
        F.sum(control_successes).over(neighbor_window),
        F.sum(n_control).over(neighbor_window),
        col("overall"),
    )
    treated_rate = try_divide("advanced", n_treated)
    lift_variance = (
        estimate_variance(treated_rate, n_treated)
        + estimate_variance(baseline, n_control + prior_strength)
        + CURVE_PRIOR_STD**2
    )
    lift_columns = {"raw_lift": treated_rate - baseline, "weight": 1 / lift_variance}
    return (
        counts.withColumn("overall", overall_rate)
        .withColumn(
            "borrowed",
            _estimate_prior_strength(col("overall"), control_successes, n_control),
        )
        .withColumn(
            "baseline", shrink_rate(control_successes, n_control, neighbor_rate)
        )
        .withColumns(lift_columns)
        .fillna(0.0, list(lift_columns))
    )


def _estimate_prior_strength(
    overall_rate: Column, successes: Column, n_cases: Column
) -> Column:
    """Estimate the effective sample size of a route and stage's `overall_rate` when used as a prior.

    It equals the total case count if rates differ across reminder numbers only by chance, and decreases as
    heterogeneity grows. Heterogeneity is estimated by the method of moments from DerSimonian and Laird,
    "Meta-analysis in clinical trials" (1986).
    """
    series_window = Window.partitionBy(SERIES_KEY)
    total_cases = F.sum(n_cases).over(series_window)
    q_statistic = F.sum(
        try_divide(
            (successes - n_cases * overall_rate) ** 2,
            n_cases * overall_rate * (1 - overall_rate),
        )
    ).over(series_window)
    excess_dispersion = greatest(
        q_statistic - (count_if(n_cases > 0).over(series_window) - 1), lit(0.0)
    )
    heterogeneity = try_divide(
        excess_dispersion * total_cases,
        total_cases**2 - F.sum(n_cases**2).over(series_window),
    )
    return coalesce(
        total_cases / (heterogeneity * total_cases + 1), lit(float(PRIOR_CASES))
    )


def _with_fitted_curve(lifts: DataFrame, max_plateau: int) -> DataFrame:
    """Fit a lift curve per route and stage, and add each reminder's fitted value as `curve`.

    Each candidate curve is constant over a plateau of reminders and then decays geometrically. Its height has
    a closed-form normal posterior. Candidates are averaged, weighted by the marginal likelihood of the raw lifts.
    """
    shape = col("shape")
    weight = col("weight")
    decay_steps = col("reminder_no") - col("plateau")
    candidate_window = Window.partitionBy(*SERIES_KEY, "plateau", "fade")
    precision = (
        F.sum(weight * shape * shape).over(candidate_window) + HEIGHT_PRIOR_STD**-2
    )
    height = F.sum(weight * shape * col("raw_lift")).over(candidate_window) / precision
    odds = exp(col("log_odds") - F.max("log_odds").over(Window.partitionBy(SERIES_KEY)))
    return (
        lifts.withColumn("plateau", explode(sequence(lit(1), lit(max_plateau))))
        .withColumn("fade", explode(lit(list(DECAY_FACTORS))))
        .withColumn(
            "shape", when(decay_steps > 0, F.pow("fade", decay_steps)).otherwise(1.0)
        )
        .withColumns(
            {
                "fitted": height * shape,
                "log_odds": (height * height * precision - ln(precision)) / 2,
            }
        )
        .withColumn("odds", odds)
        .groupBy(lifts.columns)
        .agg((F.sum(col("odds") * col("fitted")) / F.sum("odds")).alias("curve"))
    )
