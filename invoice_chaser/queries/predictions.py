"""Model backtests: train on earlier invoices and compare predictions with actual outcomes on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from invoice_chaser.models import backlog_forecast
from invoice_chaser.models.reminder_caps import (
    REMINDER_KEY,
    build_ledger_cases,
    recommend_caps,
    estimate_reminder_lifts,
    build_trial_cases,
)
from invoice_chaser.models.slow_settlement import SlowSettlementModel, settlement_cases
from invoice_chaser.models.supplier_segments import (
    segment_suppliers,
    compute_supplier_behavior,
)
from invoice_chaser.models.warehouse_choice import WarehouseModel, warehouse_cases
from invoice_chaser.params import RunParams
from invoice_chaser.queries.common import MORNING_RUN, open_inputs
from invoice_chaser.scratch import materialized, new_scratch_path


def predict_slow_settlement(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2023, 12, 13),
    train_until: date = date(2023, 12, 27),
    end_date: date = date(2024, 1, 10),
    model_path: str | None = None,
) -> DataFrame:
    """Return the predicted risk and actual outcome for each credit invoice dated after `train_until`.

    The target is whether the invoice is still unsettled after two weeks. The model is saved to
    `model_path`, by default in the shared directory, for later runs to load.
    """
    document_date = col("document_date")
    cases = settlement_cases(open_inputs(spark, data_dir).snapshots)
    cases = materialized(cases.filter(document_date.between(start_date, end_date)))
    model = SlowSettlementModel.fit(cases.filter(document_date <= train_until))
    model.save(model_path or new_scratch_path(spark, "slow-settlement-model"))
    return model.score(cases.filter(document_date > train_until)).select(
        "document", "document_date", "slow", "risk"
    )


def predict_warehouse(
    spark: SparkSession,
    data_dir: str,
    train_until: date = date(2024, 1, 7),
    model_path: str | None = None,
) -> DataFrame:
    """Return the predicted and known warehouse for each credit invoice dated after `train_until`.

    The model is saved to `model_path`, by default in the shared directory, for later runs to load.
    """
    inputs = open_inputs(spark, data_dir)
    model_path = model_path or new_scratch_path(spark, "warehouse-model")
    cases = materialized(warehouse_cases(inputs.snapshots, inputs.orders))
    is_train = col("document_date") <= train_until
    WarehouseModel.fit(cases.filter(is_train)).save(model_path)
    predictions = WarehouseModel.load(spark, model_path).predict(
        cases.filter(~is_train)
    )
    return predictions.select("document", "known_warehouse", "predicted_warehouse")


def forecast_backlog(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Forecast each city's backlog for subsequent runs as of the run date, alongside the actual values."""
    return backlog_forecast.forecast_backlog(
        open_inputs(spark, data_dir).snapshots, params.run_date
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suppliers into four segments by invoicing behavior, each needing a different intervention."""
    return segment_suppliers(
        compute_supplier_behavior(open_inputs(spark, data_dir).snapshots)
    )


def learn_reminder_caps(
    spark: SparkSession,
    data_dir: str,
    params: RunParams = MORNING_RUN,
    reminder_cost: float = 0.05,
    test_from: date = date(2023, 10, 2),
) -> DataFrame:
    """Estimate each additional reminder's lift in progression probability and recommend a `cap` per route and stage.

    `trial_lift` and `cap` are learned from the randomised trial before `test_from`; a reminder is cost-effective if
    its lift exceeds `reminder_cost`. `observed_lift` is measured on the held-out `test_cases`. `ledger_lift` uses
    only the ledger and snapshots, is null where they provide no evidence, and is less reliable.
    """
    inputs = open_inputs(spark, data_dir)
    lift = col("lift")
    trial_lifts = estimate_reminder_lifts(
        build_trial_cases(inputs.reminder_trial), held_out=col("run_date") >= test_from
    )
    ledger_lifts = estimate_reminder_lifts(
        build_ledger_cases(inputs.snapshots, inputs.ledger)
    ).filter("evidence")
    return (
        recommend_caps(trial_lifts, params, reminder_cost)
        .withColumnsRenamed({"lift": "trial_lift", "recommended_cap": "cap"})
        .join(
            ledger_lifts.select(*REMINDER_KEY, lift.alias("ledger_lift")),
            REMINDER_KEY,
            "left",
        )
        .select(
            *REMINDER_KEY,
            "test_cases",
            "observed_lift",
            "trial_lift",
            "ledger_lift",
            "cap"
        )
    )
