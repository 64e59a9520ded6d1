"""Queries on order references, purchase orders and the lookups that match them."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import orders
from invoice_chaser.params import RunParams
from invoice_chaser.queries.common import MORNING_RUN, build_day_plan, open_inputs


def extract_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the order number, if any, from each invoice's free-text reference and report how it was parsed."""
    return orders.order_numbers(open_inputs(spark, data_dir).snapshots)


def frequent_unusable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that suppliers most often enter instead of an order number."""
    return orders.find_frequent_unusable_references(
        open_inputs(spark, data_dir).snapshots
    )


def supplier_contact_lists(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Aggregate each supplier's recent warehouses into a list of codes and a list of email addresses."""
    inputs = open_inputs(spark, data_dir)
    return orders.build_supplier_contact_lists(inputs.orders, inputs.warehouses, params)


def pending_order_value(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Compute the outstanding amount per warehouse on orders whose invoices await a goods receipt."""
    inputs = open_inputs(spark, data_dir)
    return orders.compute_pending_order_value(
        inputs.snapshots, inputs.order_grid, params
    )


def lookup_window_coverage(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Compare match coverage of the run date's lookup requests across several window lengths."""
    inputs = open_inputs(spark, data_dir)
    return orders.compute_lookup_window_coverage(
        build_day_plan(inputs, params).routed, inputs.orders, params.run_date
    )


def order_supplier_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that reference another supplier's order, which would route a notice to the wrong warehouse."""
    inputs = open_inputs(spark, data_dir)
    return orders.find_order_supplier_mismatches(inputs.snapshots, inputs.orders)


def order_number_suggestions(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Suggest the most likely order from the same supplier for mistyped or fragmented references."""
    inputs = open_inputs(spark, data_dir)
    return orders.suggest_order_numbers(inputs.snapshots, inputs.orders, params)
