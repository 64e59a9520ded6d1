"""Test reminder lifts and caps: case construction, simulated effects, and the sample trial's holdout set."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from invoice_chaser.models.reminder_caps import (
    SERIES_KEY,
    build_ledger_cases,
    recommend_caps,
    estimate_reminder_lifts,
    build_trial_cases,
)
from invoice_chaser.queries import sql
from invoice_chaser.queries.predictions import learn_reminder_caps
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import DAY, RUN_PARAMS, at, day, entry, make_df, invoice

CASE_SCHEMA = "route int, reminder_no int, sent boolean, hits int, held_out boolean"


def make_cases_with_lift(spark, lifts_by_route, size=1000, held_out=False):
    """Build `size` treatment and `size` control cases per reminder, with 10% of the control cases advancing."""
    arms = [
        (route, reminder_no, sent, round(size * (0.1 + lift * sent)), held_out)
        for route, lifts in lifts_by_route.items()
        for (reminder_no, lift), sent in product(enumerate(lifts, 1), (True, False))
    ]
    cases = make_df(spark, arms, CASE_SCHEMA).withColumn(
        "case", explode(sequence(lit(1), lit(size)))
    )
    return cases.withColumns(
        {"stage": lit("awaiting_receipt"), "advanced": col("case") <= col("hits")}
    )


def get_caps_by_route(lifts, **options):
    return dict(
        to_multiset(
            recommend_caps(lifts, RUN_PARAMS, **options), "route", "recommended_cap"
        ).keys()
    )


def test_ledger_cases_count_only_sent_reminders(make_inputs):
    document_by_route = {1: "counted", 2: "dated", 3: "unclear", 5: "never reminded"}
    rows = [
        invoice(document, on=offset, document_date=DAY)
        for document in document_by_route.values()
        for offset in range(4)
    ]
    rows += [
        invoice(document, "aa..", on=4, document_date=DAY)
        for document in document_by_route.values()
    ]
    ledger = [
        entry("counted", 3, updated_at=at(2)),
        entry("unclear", 2, route=3, updated_at=at(3)),
    ]
    ledger += [
        entry("dated", 1, route=2, updated_at=at(offset)) for offset in (0, 2, 2)
    ]
    inputs = make_inputs(invoice_snapshots=rows, notice_ledger=ledger)
    assert to_multiset(
        build_ledger_cases(inputs.snapshots, inputs.ledger).drop("stage")
    ) == to_multiset(
        [
            *[
                (1, 1, True, False),
                (1, 2, True, False),
                (1, 3, True, False),
                (1, 4, False, True),
            ],
            *[
                (2, 1, True, False),
                (2, 2, False, False),
                (2, 2, True, False),
                (2, 3, False, True),
            ],
            (3, 2, True, True),
        ]
    )


def test_withheld_reminder_does_not_increment_reminder_number(make_inputs):
    checks = [
        (0, "a...", "withheld"),
        (0, "a...", " Sent"),
        (1, "a...", "withheld"),
        (2, "a...", None),
    ]
    checks += [(3, "a...", "sent"), (5, "aa..", "sent"), (6, "aa..", "sent")]
    rows = [
        (check_id, "A", 1, *codes, action, at(offset))
        for check_id, (offset, codes, action) in enumerate(checks)
    ]
    receipt_cases = [
        ("awaiting_receipt", *case)
        for case in [(1, True, False), (2, False, False), (2, True, True)]
    ]
    cases = build_trial_cases(make_inputs(reminder_trial=rows * 2).reminder_trial)
    assert to_multiset(cases.drop("route", "run_date")) == to_multiset(
        [*receipt_cases, ("awaiting_decision", 1, True, False)]
    )
    assert to_multiset(cases, "run_date") == to_multiset(
        (day(offset),) for offset in (0, 1, 3, 5)
    )


def test_recommended_caps_recover_simulated_effects_from_snapshots_and_ledger(
    make_inputs,
):
    rng, rows, ledger = random.Random(5), [], []
    for route, effective_reminders in {1: 2, 3: 9}.items():
        for invoice_no in range(6000):
            document = f"{route}/{invoice_no}"
            last_reminder = rng.choice((1, 3, 6, 11, 11, 11))
            for wait_days in range(1, 13):
                rows.append(invoice(document, on=wait_days, document_date=day(1)))
                if rng.random() < (
                    0.25
                    if wait_days <= min(effective_reminders, last_reminder)
                    else 0.1
                ):
                    rows.append(
                        invoice(
                            document, "aaa.", on=wait_days + 1, document_date=day(1)
                        )
                    )
                    break
            sent_count = min(wait_days, last_reminder)
            ledger.append(
                entry(document, sent_count, route=route, updated_at=at(sent_count))
            )
    rows += [invoice("undecided", "aa..", on=offset) for offset in (1, 2)]
    ledger.append(entry("undecided", 0, 1, "aa..", updated_at=at(1)))
    inputs = make_inputs(invoice_snapshots=rows, notice_ledger=ledger)
    caps = recommend_caps(
        estimate_reminder_lifts(build_ledger_cases(inputs.snapshots, inputs.ledger)),
        RUN_PARAMS,
    )
    assert set(to_multiset(caps, "route", "stage", "recommended_cap")) == {
        (1, "awaiting_receipt", 2),
        (3, "awaiting_receipt", 9),
        (1, "awaiting_decision", 3),
    }


def test_caps_maximize_cumulative_lift_net_of_cost(spark):
    true_lifts = {
        1: [0.3, 0.2, 0.1, 0.02],
        2: [0.0, 0.0],
        3: [0.2, 0.0, 0.2, -0.08],
        5: [0.2] * 14,
    }
    lifts = estimate_reminder_lifts(
        make_cases_with_lift(spark, true_lifts, size=50_000)
    ).checkpoint()
    for row in lifts.collect():
        assert row.lift == pytest.approx(
            true_lifts[row.route][row.reminder_no - 1], abs=0.01
        )
    assert get_caps_by_route(lifts) == {1: 3, 2: 0, 3: 3, 5: 12}
    assert get_caps_by_route(lifts, reminder_cost=0.15, max_cap=13) == {
        1: 2,
        2: 0,
        3: 1,
        5: 13,
    }
    with pytest.raises(ValueError, match="negative"):
        recommend_caps(lifts, RUN_PARAMS, reminder_cost=-1)


def test_spurious_lift_in_small_sample_does_not_raise_cap(spark):
    large_sample = make_cases_with_lift(spark, {1: [0.15, 0.15, 0.0, 0.0]})
    small_sample = make_cases_with_lift(spark, {1: [0.0] * 4 + [0.4]}, size=10).where(
        "reminder_no = 5"
    )
    rows = (
        recommend_caps(
            estimate_reminder_lifts(large_sample.union(small_sample)), RUN_PARAMS
        )
        .orderBy("reminder_no")
        .collect()
    )
    assert abs(rows[-1].lift) < 0.01 and {row.recommended_cap for row in rows} == {2}


def test_held_out_cases_are_reported_but_excluded_from_training(spark):
    train_df = make_cases_with_lift(spark, {1: [0.2, 0.2, 0.0]})
    holdout_df = make_cases_with_lift(
        spark, {1: [0.0, 0.0, 0.5, 0.5], 2: [0.5]}, size=100, held_out=True
    )
    train_only, with_holdout = (
        recommend_caps(estimate_reminder_lifts(cases, col("held_out")), RUN_PARAMS)
        .orderBy("route", "reminder_no")
        .toPandas()
        for cases in (train_df, train_df.union(holdout_df.where("route = 1 OR sent")))
    )
    assert (
        list(with_holdout.lift[:3]) == pytest.approx(list(train_only.lift))
        and with_holdout.lift.notna().all()
    )
    assert list(with_holdout.recommended_cap) == [
        2,
        2,
        2,
        2,
        RUN_PARAMS.receipt_cap,
    ] and set(train_only.recommended_cap) == {2}
    assert list(with_holdout.evidence) == [True, True, True, False, False]
    assert list(with_holdout.test_cases) == [200, 200, 200, 200, 100]
    assert list(with_holdout.observed_lift) == pytest.approx(
        [0, 0, 0.5, 0.5, np.nan], nan_ok=True
    )


def test_trial_without_training_cases_or_ledger_keeps_current_cap(ask):
    checks = [(1, "A", 1, *"aa..", "sent", at(0)), (2, "A", 1, *"aaa.", None, at(1))]
    assert ask(learn_reminder_caps, reminder_trial=checks) == [
        (1, "awaiting_decision", 1, 1, None, 0.0, None, 3)
    ]
    assert ask(learn_reminder_caps) == []


def test_sample_caps_and_lifts_generalize_to_held_out_cases(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    caps_df = learn_reminder_caps(spark, input_dir).checkpoint()
    assert caps_df.dtypes[5:] == [
        ("trial_lift", "double"),
        ("ledger_lift", "double"),
        ("cap", "int"),
    ]
    assert_matches_sql(
        caps_df.select(caps_df.columns[:5]), input_dir, sql.statement("observed_lifts")
    )

    rows = caps_df.orderBy("reminder_no").toPandas()
    assert rows.trial_lift.notna().all() and rows.cap.between(0, 12).all()
    assert (rows.groupby(SERIES_KEY).cap.nunique() == 1).all()
    assert set(rows.dropna(subset="ledger_lift").route) >= {1, 2, 3, 5}
    rows = rows.dropna(subset="observed_lift").assign(
        gain=rows.test_cases * (rows.observed_lift - 0.05)
    )

    def compute_gain(caps: pd.Series) -> float:
        return rows.gain[rows.reminder_no <= caps].sum()

    def compute_weighted_mse(lift: pd.Series | float) -> float:
        return np.average((rows.observed_lift - lift) ** 2, weights=rows.test_cases)

    baseline_gain = compute_gain(
        rows.stage.map(
            {
                "awaiting_receipt": RUN_PARAMS.receipt_cap,
                "awaiting_decision": RUN_PARAMS.decision_cap,
            }
        )
    )
    optimal_gain = sum(
        max(series.gain.cumsum().max(), 0)
        for _, series in rows[rows.reminder_no <= 12].groupby(SERIES_KEY)
    )
    assert (
        compute_gain(rows.cap) - baseline_gain
        >= 0.7 * (optimal_gain - baseline_gain)
        > 0
    )
    assert (
        compute_weighted_mse(rows.trial_lift)
        <= compute_weighted_mse(np.average(rows.observed_lift, weights=rows.test_cases))
        / 2
    )
