"""Tests comparing sketch-based approximate queries with exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from invoice_chaser.analytics.backlog import (
    AGE_QUANTILES,
    estimate_trailing_distinct_counts,
)
from invoice_chaser.analytics.orders import find_frequent_unusable_references
from invoice_chaser.queries import backlog, orders
from tests.comparing import to_multiset, run_reference_query
from tests.rows import DAY


@pytest.fixture(params=["knotty", "sample"])
def data_dir(request, knotty_dir, data_root):
    return knotty_dir if request.param == "knotty" else str(data_root / "sf0.01")


def test_weekly_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = sorted(run_reference_query(data_dir, "weekly_distinct_counts"))
    for estimated, expected in zip(
        sorted(backlog.approx_distinct_invoices(spark, data_dir).collect()),
        exact,
        strict=True,
    ):
        assert estimated[:2] == expected[:2]
        assert estimated[2:] == pytest.approx(expected[2:], rel=0.05, abs=3)


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    pending_values = {
        "payment_form": "credito",
        "ack": "a",
        "receipt": ".",
        "acceptance": ".",
        "claim": ".",
        "run_date": DAY,
    }
    df = spark.range(200_000, numPartitions=1).select(
        F.hex("id").alias("document"), F.bin("id").alias("supplier_id")
    )
    df = df.withColumns({name: lit(value) for name, value in pending_values.items()})
    baseline = estimate_trailing_distinct_counts(df).first()
    with_duplicates = estimate_trailing_distinct_counts(
        df.union(df).repartition(3)
    ).first()
    assert (
        baseline[2:]
        == with_duplicates[2:]
        == pytest.approx((200_000, 200_000), rel=0.05)
    )


def test_age_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    exact = sorted(run_reference_query(data_dir, "pending_ages"))
    estimates = sorted(backlog.approx_pending_age_quantiles(spark, data_dir).collect())
    for row, (run_date, stage, ages) in zip(estimates, exact, strict=True):
        assert row[:3] == (run_date, stage, len(ages))
        for name, quantile in AGE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(ages)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(ages)), len(ages))
            assert ages[min_rank - 1] <= row[name] <= ages[max_rank - 1]


def test_finds_all_frequent_references(spark, data_dir):
    exact = dict(run_reference_query(data_dir, "unusable_reference_counts"))
    total = sum(exact.values())
    reported = orders.frequent_unusable_references(spark, data_dir).collect()
    assert {
        reference for reference, count in exact.items() if count >= total * 0.01
    } <= {row.reference for row in reported}
    for row in reported:
        assert row.total_rows == total and exact[row.reference] >= total * 0.005
        assert row.estimated_rows == pytest.approx(
            exact[row.reference], abs=total * 0.005
        )


def test_finds_frequent_references_when_cardinality_exceeds_sketch_size(spark):
    order_ref = when(col("id") % 100 == 0, "VERBAL").otherwise(
        concat(lit("ref "), F.hex("id"))
    )
    df = spark.range(100_000, numPartitions=3).select(order_ref.alias("order_ref"))
    assert to_multiset(
        find_frequent_unusable_references(df), "reference", "total_rows"
    ) == to_multiset([("verbal", 100_000)])
    assert find_frequent_unusable_references(df.limit(0)).isEmpty()
