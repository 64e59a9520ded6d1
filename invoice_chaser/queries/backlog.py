"""Queries on the credit invoice backlog across runs."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import backlog
from invoice_chaser.queries.common import open_inputs


def backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's backlog with the previous one, showing inflow and each type of outflow."""
    return backlog.compute_backlog_flow(open_inputs(spark, data_dir).snapshots)


def backlog_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group invoices that need action into age buckets by day, city and stage, with subtotals."""
    return backlog.compute_backlog_ageing(open_inputs(spark, data_dir).snapshots)


def top_backlog_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten suppliers with the most pending credit invoices on each day."""
    return backlog.rank_backlog_suppliers(open_inputs(spark, data_dir).snapshots)


def approx_distinct_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of pending invoices and their suppliers over each run's trailing week."""
    return backlog.estimate_trailing_distinct_counts(
        open_inputs(spark, data_dir).snapshots
    )


def approx_pending_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of pending credit invoice age, in hours, per run and stage."""
    return backlog.estimate_pending_age_quantiles(
        open_inputs(spark, data_dir).snapshots
    )
