"""Tests evaluating the models against naive baselines on held-out data."""

from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from invoice_chaser.models.backlog_forecast import forecast_backlog
from invoice_chaser.models.slow_settlement import SlowSettlementModel, settlement_cases
from invoice_chaser.models.supplier_segments import SHARE_COLUMNS, segment_suppliers
from invoice_chaser.models.warehouse_choice import WarehouseModel
from invoice_chaser.queries import predictions
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import assert_same_rows, to_multiset, run_reference_query
from tests.rows import DAY, make_df


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


def test_settlement_risk_beats_base_rate_baseline(spark, sample):
    cases = run_reference_query(sample, "settlement_cases")
    scored = predictions.predict_slow_settlement(spark, sample).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        case for case in cases if case[1] > date(2023, 12, 27)
    )
    assert all(0 <= row.risk <= 1 for row in scored)
    base_rate = np.mean(
        [slow for _, case_date, slow in cases if case_date <= date(2023, 12, 27)]
    )
    assert sum((row.risk - row.slow) ** 2 for row in scored) <= 0.9 * sum(
        (base_rate - row.slow) ** 2 for row in scored
    )


def test_saved_settlement_model_matches_retrained_model(spark, knotty_dir, tmp_path):
    cases = settlement_cases(InputFolder(spark, knotty_dir).snapshots).checkpoint()
    train_df = cases.filter("document < 'K5'")
    SlowSettlementModel.fit(train_df).save(f"{tmp_path}/model")
    loaded_model = SlowSettlementModel.load(spark, f"{tmp_path}/model")
    retrained_model = SlowSettlementModel.fit(train_df.repartition(3))
    risks = to_multiset(loaded_model.score(cases.drop("slow")), "document", "risk")
    assert risks == to_multiset(retrained_model.score(cases), "document", "risk")
    assert len(risks) == cases.count() and all(0 < risk < 1 for _, risk in risks)


def test_warehouse_prediction_beats_supplier_mode_baseline(spark, sample):
    cases = run_reference_query(sample, "warehouse_cases")
    train_rows = [
        (supplier, label)
        for _, supplier, is_train, label in cases
        if is_train and label
    ]
    test_rows = [
        (document, supplier, label)
        for document, supplier, is_train, label in cases
        if not is_train
    ]

    def get_most_frequent_warehouse(supplier):
        supplier_counts = Counter(
            label
            for train_supplier, label in train_rows
            if supplier and train_supplier == supplier
        )
        counts = supplier_counts or Counter(label for _, label in train_rows)
        return min(counts, key=lambda code: (-counts[code], code))

    predicted = predictions.predict_warehouse(spark, sample).collect()
    assert to_multiset(row[:2] for row in predicted) == to_multiset(
        (document, label) for document, _, label in test_rows
    )
    assert {row.predicted_warehouse for row in predicted} <= {
        label for _, label in train_rows
    }
    correct_count = sum(
        row.predicted_warehouse == row.known_warehouse for row in predicted
    )
    assert correct_count > sum(
        get_most_frequent_warehouse(supplier) == label
        for _, supplier, label in test_rows
    )


def test_warehouse_prediction_falls_back_for_unseen_values(spark):
    schema = "supplier_id string, buyer_city string, known_warehouse string"
    train_rows = [
        ("s", "north", "01"),
        *[("s", "south", "02")] * 2,
        *[("t", "north", "03")] * 4,
        (None, None, "04"),
    ]
    expected = [
        ("s", "north", "01"),
        ("s", "?", "02"),
        ("?", "south", "02"),
        ("?", "?", "03"),
        (None, None, "03"),
    ]
    cases = make_df(spark, expected, schema).drop("known_warehouse")
    assert to_multiset(
        WarehouseModel.fit(make_df(spark, train_rows, schema)).predict(cases)
    ) == to_multiset(expected)
    assert to_multiset(
        WarehouseModel.fit(make_df(spark, [], schema)).predict(cases),
        "predicted_warehouse",
    ) == {(None,): 5}


def test_forecast_error_is_within_tolerance_of_naive_baseline(spark, sample):
    backlogs = Counter(
        {
            (city, run_date): size
            for city, run_date, size in run_reference_query(sample, "city_backlogs")
        }
    )
    cities = {city for city, run_date in backlogs if run_date <= DAY}
    test_dates = {run_date for _, run_date in backlogs if run_date > DAY}
    rows = predictions.forecast_backlog(spark, sample).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (city, run_date, backlogs[city, run_date])
        for city in cities
        for run_date in test_dates
    )
    naive_error = sum(abs(row.actual - backlogs[row.buyer_city, DAY]) for row in rows)
    assert sum(abs(row.actual - row.forecast) for row in rows) <= 1.2 * naive_error


def test_forecast_does_not_leak_future_data(spark, knotty_dir):
    snapshots = InputFolder(spark, knotty_dir).snapshots
    altered = snapshots.withColumn("ack", when(col("run_date") <= DAY, col("ack")))
    assert_same_rows(
        *(
            forecast_backlog(df, DAY).drop("actual").collect()
            for df in (snapshots, altered)
        )
    )


def test_segments_have_low_within_cluster_variance(spark, sample):
    rows = predictions.supplier_segments(spark, sample).collect()
    shares = run_reference_query(sample, "supplier_shares")
    assert_same_rows((row[:4] for row in rows), shares)
    points, segments = np.array([row[1:4] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(segments) == {0, 1, 2, 3}
    inertia = sum(
        ((points[segments == n] - points[segments == n].mean(axis=0)) ** 2).sum()
        for n in range(4)
    )
    assert inertia <= 0.55 * (points**2).sum()


def test_suppliers_with_identical_features_share_a_segment(spark):
    schema = "supplier_id string, " + ", ".join(
        f"{name} double" for name in SHARE_COLUMNS
    )
    features_df = make_df(
        spark,
        [("a", 0.9, 0.1, 0.3), ("b", 0.9, 0.1, 0.3), ("c", 0.2, 0.1, 0.3)],
        schema,
    )
    assert to_multiset(
        segment_suppliers(features_df), "supplier_id", "segment"
    ) == to_multiset([("a", 1), ("b", 1), ("c", 0)])
