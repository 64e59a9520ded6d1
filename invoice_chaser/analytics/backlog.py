"""Backlog size, age and turnover metrics. All analyses expect cleaned snapshot rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lead,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    when,
)

from invoice_chaser.codes import Stage
from invoice_chaser.functions.dates import second_of_day
from invoice_chaser.functions.statuses import is_credit, is_pending, needs_action, stage
from invoice_chaser.operators.days import RunCalendar
from invoice_chaser.operators.states import get_daily_states, invoice_timeline_window

EXITS = ("settled", "failed", "vanished", "other_exits")
AGE_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def in_backlog() -> Column:
    """Return a predicate that matches pending credit invoices."""
    return is_credit() & is_pending()


def compute_backlog_flow(snapshots: DataFrame) -> DataFrame:
    """Compute the opening backlog, inflow, outflow by exit type and closing backlog for each snapshot day."""
    calendar = RunCalendar(snapshots)
    next_state = lead(struct("run_date", "stage", "in_backlog")).over(
        invoice_timeline_window()
    )
    outcome = (
        when(~col("next.run_date").eqNullSafe(calendar.after("run_date")), "vanished")
        .when(col("next.in_backlog"), "stayed")
        .when(col("next.stage") == Stage.SETTLED, "settled")
        .when(col("next.stage") == Stage.ERROR, "failed")
        .otherwise("other_exits")
    )
    outcome_counts = (
        get_daily_states(snapshots, "payment_form")
        .withColumn("in_backlog", in_backlog())
        .withColumn("next", next_state)
        .filter("in_backlog")
        .groupBy("run_date", outcome.alias("fate"))
        .count()
    )
    # Each count contributes to its own day's closing backlog and to its outcome on the next run day.
    flow_entries = array(
        struct("run_date", lit("closing").alias("account")),
        struct(
            calendar.after("run_date").alias("run_date"), col("fate").alias("account")
        ),
    )
    entries_by_day = outcome_counts.select(inline(flow_entries), "count").groupBy(
        "run_date"
    )
    totals = entries_by_day.pivot("account", ["closing", "stayed", *EXITS]).sum("count")
    opening = sum(map(col, EXITS), col("stayed"))
    entered = col("closing") - col("stayed")
    return (
        calendar.to_frame()
        .join(totals, "run_date", "left")
        .fillna(0)
        .select(
            "run_date",
            opening.alias("opening"),
            entered.alias("entered"),
            *EXITS,
            "closing",
        )
    )


def compute_backlog_ageing(snapshots: DataFrame) -> DataFrame:
    """Count actionable credit invoices by age bucket for each day, city and stage, with subtotals."""
    age = datediff("run_date", "document_date")
    count_conditions = {
        "documents": lit(True),
        "up_to_3": age <= 3,
        "from_4_to_7": age.between(4, 7),
        "from_8_to_14": age.between(8, 14),
        "over_14": age > 14,
        "undated": age.isNull(),
    }
    group_keys = ["run_date", "buyer_city", "stage"]
    level = (
        when(grouping("buyer_city") == 1, "day")
        .when(grouping("stage") == 1, "city")
        .otherwise("stage")
    )
    return (
        get_daily_states(snapshots, "payment_form", "document_date", "buyer_city")
        .filter(is_credit() & needs_action())
        .groupBy(*group_keys)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_conditions),
        )
        .select("run_date", "level", "buyer_city", "stage", *count_conditions)
    )


def rank_backlog_suppliers(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` suppliers by backlog invoice count, with their share of the backlog.

    The daily total is ranked first in the same window as the suppliers. This scans the states only
    once and lets Spark limit each partition to its top rows before the ranking shuffle.
    """
    counts = (
        get_daily_states(snapshots, "payment_form", "document_date")
        .filter(in_backlog())
        .groupingSets(
            [["run_date", "supplier_id"], ["run_date"]], "run_date", "supplier_id"
        )
        .agg(
            (grouping("supplier_id") == 1).alias("is_total"),
            count("*").alias("documents"),
            F.min("document_date").alias("oldest_date"),
        )
        .filter(col("is_total") | col("supplier_id").isNotNull())
    )
    rank_window = Window.partitionBy("run_date").orderBy(
        desc("is_total"), desc("documents"), "supplier_id"
    )
    return (
        counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n + 1)
        .withColumn(
            "share",
            col("documents") / F.max("documents").over(Window.partitionBy("run_date")),
        )
        .filter(~col("is_total"))
        .select(
            "run_date",
            (col("rank") - 1).alias("place"),
            "supplier_id",
            "documents",
            "share",
            "oldest_date",
        )
    )


def estimate_trailing_distinct_counts(
    snapshots: DataFrame, window_days: int = 7
) -> DataFrame:
    """Count backlog rows and estimate distinct invoices and suppliers over the trailing `window_days`.

    Returns one row per snapshot day. HyperLogLog sketches are built once per day, and only the
    sketches are shuffled and merged.
    """
    distinct_columns = {"documents": "document", "suppliers": "supplier_id"}
    daily_sketches = (
        snapshots.withColumn("taken", in_backlog())
        .groupBy(col("run_date").alias("day"))
        .agg(
            count_if("taken").alias("snapshot_rows"),
            *(
                hll_sketch_agg(when(col("taken"), col(column)), SKETCH_BITS).alias(name)
                for name, column in distinct_columns.items()
            ),
        )
    )
    merged_sketches = (
        daily_sketches.withColumn(
            "run_date", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("run_date")
        .agg(
            F.max("day").alias("last_day"),
            F.sum("snapshot_rows").alias("snapshot_rows"),
            *(hll_union_agg(name).alias(name) for name in distinct_columns),
        )
        .filter(col("last_day") == col("run_date"))
    )
    # Union each sketch with itself so the estimate depends only on its registers, not on input order.
    estimates = [
        hll_sketch_estimate(hll_union(name, name)).alias(name)
        for name in distinct_columns
    ]
    return merged_sketches.select("run_date", "snapshot_rows", *estimates)


def estimate_pending_age_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles of the hours between issue and load for each day and pending stage."""
    since_issue_midnight = col("inserted_at") - col("document_date").cast(
        "timestamp_ntz"
    )
    age_seconds = since_issue_midnight.cast("decimal(20,6)").cast(
        "double"
    ) - second_of_day("document_time")
    quantiles = percentile_approx(
        "hours", list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(in_backlog())
        .select("run_date", stage().alias("stage"), (age_seconds / 3600).alias("hours"))
        .filter(col("hours").isNotNull())
        .groupBy("run_date", "stage")
        .agg(
            count("*").alias("snapshot_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)),
        )
    )
