"""Queries for the individual steps of a daily run: routing, lookups, the worklist and the report."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.codes import Route
from invoice_chaser.operators import lookups
from invoice_chaser.operators.report import summarize_by_route, order_by_route
from invoice_chaser.operators.routing import filter_by_route
from invoice_chaser.operators.skew import explode_copies
from invoice_chaser.params import RunParams
from invoice_chaser.plans import reporting, steps
from invoice_chaser.queries.common import (
    MORNING_RUN,
    PREVIOUS_RUN,
    build_day_plan,
    create_store,
    open_inputs,
)


def route_invoices(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Assign a route to each open credit invoice that needs action.

    Exception and error items already have a contact and are stored; items on routes 1 and 3 are the
    requests for the order and supplier lookups.
    """
    plan = build_day_plan(open_inputs(spark, data_dir), params)
    store = create_store(spark)
    steps.store_addressed_items(store, plan)
    requests = explode_copies(
        filter_by_route(plan.routed, Route.BY_ORDER, Route.BY_SUPPLIER)
    )
    return (
        store.exception_items.read()
        .union(store.error_items.read())
        .unionByName(requests)
        .drop("run_date")
    )


def lookup_by_order(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Join invoices to order rows and their warehouses on order number, and return the stored matches."""
    store = create_store(spark)
    steps.store_order_matches(
        store, build_day_plan(open_inputs(spark, data_dir), params)
    )
    return store.order_matches.read().drop("run_date")


def lookup_by_supplier(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Join invoices without an order number to their supplier's recent warehouses, and return the stored matches."""
    store = create_store(spark)
    steps.store_supplier_matches(
        store, build_day_plan(open_inputs(spark, data_dir), params)
    )
    return store.supplier_matches.read().drop("run_date")


def repeated_warehouses(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find warehouses that the supplier lookup matches to the same invoice through several order rows."""
    plan = build_day_plan(open_inputs(spark, data_dir), params)
    return lookups.find_duplicate_warehouses(plan.supplier_matches).drop("run_date")


def lookup_miss_alerts(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Write alerts to the outbox for lookups that matched no order, and return them."""
    store = create_store(spark)
    steps.send_alerts(store, build_day_plan(open_inputs(spark, data_dir), params))
    return store.alerts.read().drop("run_date")


def build_worklist(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Store the day's worklist of invoices needing a notice and their recipients, and return it in route order."""
    store = create_store(spark)
    steps.store_worklist(store, build_day_plan(open_inputs(spark, data_dir), params))
    return order_by_route(store.worklist.read()).drop("run_date")


def worklist_literal_rejoin(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Build the worklist for migration checks, where recovered order numbers are routed to the fallback address."""
    plan = build_day_plan(
        open_inputs(spark, data_dir), replace(params, rejoin_on="order_no")
    )
    return plan.work_items.drop("run_date")


def run_row_counts(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Count output rows and distinct invoices for each step of the run, by route."""
    return (
        build_day_plan(open_inputs(spark, data_dir), params)
        .row_counts()
        .drop("run_date")
    )


def daily_report(
    spark: SparkSession, data_dir: str, params: RunParams = PREVIOUS_RUN
) -> DataFrame:
    """Publish and return a processed day's report of which invoices needed action and which were handled."""
    inputs = open_inputs(spark, data_dir)
    store = create_store(spark)
    reporting.publish_reports(
        store, inputs.snapshots, inputs.ledger, [params.run_date], params
    )
    return reporting.read_report(store, params.run_date)


def report_backfill(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Backfill the reports for all past days and return a summary by day and route."""
    inputs = open_inputs(spark, data_dir)
    return summarize_by_route(
        reporting.backfill_reports(
            create_store(spark), inputs.snapshots, inputs.ledger, params
        )
    )
