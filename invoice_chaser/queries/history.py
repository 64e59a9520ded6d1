"""Queries on the snapshot history: invoice states, changes and lifetimes."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import history
from invoice_chaser.params import RunParams
from invoice_chaser.plans.upkeep import update_status_history
from invoice_chaser.queries.common import MORNING_RUN, create_store, open_inputs


def invoice_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's status combinations with their stage and row count."""
    return history.count_status_combinations(open_inputs(spark, data_dir).snapshots)


def daily_invoice_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate snapshots to one state per invoice and day, resolving conflicting rows."""
    return history.get_full_daily_states(open_inputs(spark, data_dir).snapshots)


def run_windows(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Summarize each run's three date windows and the invoice and order rows they cover."""
    inputs = open_inputs(spark, data_dir)
    return history.summarize_run_windows(inputs.snapshots, inputs.orders, params)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of invoices added, removed or changed since the previous snapshot."""
    return history.detect_snapshot_changes(open_inputs(spark, data_dir).snapshots)


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each invoice's status intervals, which are retained after the snapshots expire."""
    return update_status_history(
        create_store(spark), open_inputs(spark, data_dir).snapshots
    )


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage transitions between consecutive observations of credit invoices."""
    return history.count_stage_transitions(open_inputs(spark, data_dir).snapshots)


def status_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find statuses that regressed after completion, and when they recovered."""
    return history.find_status_regressions(open_inputs(spark, data_dir).snapshots)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving invoices, which indicate how long the invoice window must be."""
    return history.find_late_arrivals(open_inputs(spark, data_dir).snapshots)


def aged_out_invoices(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find credit invoices that aged out of the snapshots while they still needed action."""
    inputs = open_inputs(spark, data_dir)
    return history.find_aged_out_invoices(
        inputs.snapshots, inputs.ledger, params.invoice_window
    )


def settlement_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of credit invoices still unsettled at each age, by order reference quality."""
    return history.compute_settlement_curve(open_inputs(spark, data_dir).snapshots)
