"""Look up the responsible warehouses in the purchase orders.

Routed rows, order matches and misses carry their duplicate count in a `copies` column.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, when

from invoice_chaser.codes import Route
from invoice_chaser.operators.routing import INVOICE_DAY_KEY, filter_by_route
from invoice_chaser.operators.skew import (
    aggregate_per_key,
    salted_join,
    multiply_copies,
)
from invoice_chaser.params import DateWindow
from invoice_chaser.schemas import (
    LOOKUP_REQUESTS,
    ORDER_MATCHES,
    SUPPLIER_MATCHES,
    column_names,
)
from invoice_chaser.scratch import Scratch

ORDER_DAY_KEY = ["run_date", "order_no"]
SUPPLIER_DAY_KEY = ["run_date", "supplier_id"]


def in_any_window(window: DateWindow, run_days: Sequence[date]) -> Column:
    """Return whether `order_date` is between the start of the first run's window and the end of the last run's."""
    return col("order_date").between(
        window.start(min(run_days)), window.end(max(run_days))
    )


def filter_requested_orders(
    orders: DataFrame, routed: DataFrame, route: Route, key: str
) -> DataFrame:
    """Prefilter orders to those whose `key` is requested on `route` on any day. No other orders can match."""
    return orders.join(
        aggregate_per_key(filter_by_route(routed, route), [key]), key, "left_semi"
    )


def orders_in_window(
    orders: DataFrame, window: DateWindow, run_days: Sequence[date]
) -> DataFrame:
    """Explode each order into one row per `run_date` whose window contains the order date."""
    matching_run_dates = array(
        *(when(window.covers("order_date", day), day) for day in run_days)
    )
    recent_orders = orders.filter(in_any_window(window, run_days))
    return recent_orders.withColumn("run_date", explode(matching_run_dates)).filter(
        col("run_date").isNotNull()
    )


def _count_order_rows(recent_orders: DataFrame, *extra_keys: str) -> DataFrame:
    return aggregate_per_key(
        recent_orders, [*ORDER_DAY_KEY, *extra_keys], count("*").alias("order_rows")
    )


def match_by_order(
    routed: DataFrame, recent_orders: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Join route-1 requests to order rows on run date and order number, regardless of supplier."""
    order_counts = _count_order_rows(recent_orders, "warehouse", "order_date")
    matches = multiply_copies(
        salted_join(
            filter_by_route(routed, Route.BY_ORDER),
            order_counts,
            ORDER_DAY_KEY,
            scratch=scratch,
        ),
        "order_rows",
    )
    return matches.select("run_date", *column_names(ORDER_MATCHES), "copies")


def match_warehouses_by_order(routed: DataFrame, recent_orders: DataFrame) -> DataFrame:
    """Like `match_by_order`, but without order dates, so each request joins to only one row per warehouse."""
    matches = filter_by_route(routed, Route.BY_ORDER).join(
        _count_order_rows(recent_orders, "warehouse"), ORDER_DAY_KEY
    )
    return multiply_copies(matches, "order_rows").select(
        *INVOICE_DAY_KEY, "order_ref", "order_no", "warehouse", "copies"
    )


def get_supplier_requests(routed: DataFrame) -> DataFrame:
    """Return the distinct route-3 requests."""
    return aggregate_per_key(
        filter_by_route(routed, Route.BY_SUPPLIER),
        [*INVOICE_DAY_KEY, "order_ref", "supplier_id"],
    )


def aggregate_supplier_warehouses(recent_orders: DataFrame) -> DataFrame:
    """Count `order_rows` per run date, supplier and warehouse.

    Aggregating before the join to requests keeps a large supplier's invoices from fanning out across its orders.
    """
    return aggregate_per_key(
        recent_orders, [*SUPPLIER_DAY_KEY, "warehouse"], count("*").alias("order_rows")
    )


def match_by_supplier(requests: DataFrame, supplier_warehouses: DataFrame) -> DataFrame:
    """Join the outputs of `get_supplier_requests` and `aggregate_supplier_warehouses`. The result has no duplicates.

    Each request matches at most one row per warehouse, so adaptive execution can split a skewed supplier's partition by size.
    """
    return requests.join(supplier_warehouses, SUPPLIER_DAY_KEY).select(
        "run_date", *column_names(SUPPLIER_MATCHES)
    )


def find_duplicate_warehouses(supplier_matches: DataFrame) -> DataFrame:
    """Return warehouses matched to an invoice by multiple order rows, regardless of how many order references it has."""
    distinct_matches = (
        supplier_matches.filter(col("warehouse").isNotNull())
        .drop("order_ref")
        .distinct()
    )
    totals = distinct_matches.groupBy(*INVOICE_DAY_KEY, "warehouse").agg(
        F.sum("order_rows").alias("order_rows")
    )
    return totals.filter(col("order_rows") > 1)


def lookup_misses(
    routed: DataFrame, numbered_orders: DataFrame, supplier_orders: DataFrame
) -> DataFrame:
    """Return requests with no matching order in their window. An order with a null warehouse still counts as a match."""

    def find_unmatched(route: Route, orders: DataFrame, key: str) -> DataFrame:
        join_keys = ["run_date", key]
        return filter_by_route(routed, route).join(
            aggregate_per_key(orders, join_keys), join_keys, "left_anti"
        )

    order_misses = find_unmatched(Route.BY_ORDER, numbered_orders, "order_no")
    supplier_misses = find_unmatched(Route.BY_SUPPLIER, supplier_orders, "supplier_id")
    return order_misses.unionByName(supplier_misses).select(
        "run_date", *column_names(LOOKUP_REQUESTS), "copies"
    )
