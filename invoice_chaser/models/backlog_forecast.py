"""Forecast each city's backlog of pending credit invoices."""

import statistics
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    try_divide,
)

from invoice_chaser.analytics.backlog import in_backlog
from invoice_chaser.operators.days import date_array, collect_distinct_days
from invoice_chaser.operators.states import get_daily_states
from invoice_chaser.scratch import materialized


def forecast_backlog(
    snapshots: DataFrame, cutoff_date: date, half_life_days: float = 1.0
) -> DataFrame:
    """Return the `actual` and `forecast` backlog per city and snapshot day after `cutoff_date`.

    Each forecast starts from the city's exponentially smoothed backlog and applies the growth rate pooled
    across all cities, since a single city's trend is mostly noise. Rows after the cutoff only supply `actual`.
    """
    days = collect_distinct_days(snapshots)
    training_days = [day for day in days if day <= cutoff_date]
    origin = max(training_days, default=cutoff_date)
    backlogs = materialized(
        get_daily_states(snapshots, "payment_form", "buyer_city")
        .filter(in_backlog() & col("buyer_city").isNotNull())
        .groupBy("buyer_city", "run_date")
        .agg(count("*").alias("actual"))
    )
    history = backlogs.filter(col("run_date") <= cutoff_date)

    # Normalize by the total weight of all training days, so a missing row counts as a backlog of 0.
    days_ahead = datediff("run_date", lit(origin))
    total_weight = sum(
        2 ** ((day - origin).days / half_life_days) for day in training_days
    )
    level = try_divide(
        F.sum(col("actual") * F.pow(2, days_ahead / half_life_days)), lit(total_weight)
    )
    forecast = col("level") * greatest(
        lit(0.0), 1 + _estimate_daily_growth(history, training_days) * days_ahead
    )
    return (
        history.groupBy("buyer_city")
        .agg(level.alias("level"))
        .withColumn("run_date", explode(date_array(days[len(training_days) :])))
        .join(backlogs, ["buyer_city", "run_date"], "left")
        .select(
            "buyer_city",
            "run_date",
            coalesce("actual", lit(0)).alias("actual"),
            forecast.alias("forecast"),
        )
    )


def _estimate_daily_growth(history: DataFrame, days: list[date]) -> float:
    """Estimate the total backlog's linear trend per calendar day, as a fraction of the latest total."""
    totals_by_day = dict(history.groupBy("run_date").sum("actual").collect())
    totals = [totals_by_day.get(day, 0) for day in days]
    if len(totals) < 2 or totals[-1] == 0:
        return 0.0
    return (
        statistics.linear_regression([day.toordinal() for day in days], totals).slope
        / totals[-1]
    )
