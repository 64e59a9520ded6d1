"""Queries on the coverage and effectiveness of invoice follow-up."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import follow_up
from invoice_chaser.params import RunParams
from invoice_chaser.queries.common import MORNING_RUN, build_day_plan, open_inputs


def due_date_risk(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find invoices that still need action and are overdue or due within a week."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.find_due_date_risks(inputs.snapshots, inputs.ledger, params)


def silenced_invoices(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find invoices that still need action but whose notices are suppressed, with the reason."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.find_suppressed_invoices(inputs.snapshots, inputs.ledger, params)


def last_chance_invoices(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find pending invoices one or two reminders short of the cap, while there is still time to act."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.find_invoices_near_reminder_cap(
        inputs.snapshots, inputs.ledger, params
    )


def ledger_drift(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find open ledger entries that are stale relative to the run date's snapshot or missing from it."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.detect_ledger_drift(
        inputs.snapshots, inputs.ledger, params.run_date
    )


def reminder_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often invoices had progressed when next observed, by route and reminder kind."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.compute_reminder_effectiveness(inputs.snapshots, inputs.ledger)


def warehouse_workload(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Compute each warehouse's assigned invoice count and fair share for the run date."""
    inputs = open_inputs(spark, data_dir)
    return follow_up.compute_warehouse_workload(
        build_day_plan(inputs, params).worklist, inputs.warehouses
    )


def migration_differences(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Show which contacts gain or lose invoices once recovered order numbers are routed to their warehouse."""
    plan = build_day_plan(open_inputs(spark, data_dir), params)
    return follow_up.find_rerouted_invoices(
        plan.rejoined_on("order_no"), plan.rejoined_on("order_ref")
    )
