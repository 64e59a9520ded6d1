"""Assign each invoice a route, which determines how its contact is looked up.

Invoice DataFrames here carry a duplicate count in `copies` (see `skew`) and are keyed by `run_date`,
so one query plan can route any number of days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, count, explode_outer, when

from invoice_chaser.codes import ExtractionMethod, Route
from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.functions.order_refs import (
    get_extraction_method,
    extract_order_number,
)
from invoice_chaser.functions.statuses import (
    has_error,
    has_failed,
    is_credit,
    is_pending,
    is_settled,
)
from invoice_chaser.operators.skew import (
    count_duplicates,
    aggregate_per_key,
    multiply_copies,
)
from invoice_chaser.operators.states import drop_null_documents
from invoice_chaser.schemas import ROUTED, STATUSES, column_names

INVOICE_DAY_KEY = ["run_date", "document"]


def count_invoice_rows(snapshots: DataFrame) -> DataFrame:
    """Select the snapshot rows and columns needed for routing and closing, collapsing duplicates into `copies`."""
    relevant = drop_null_documents(snapshots).filter(is_credit() | is_settled())
    return count_duplicates(
        relevant.select(
            *INVOICE_DAY_KEY, "order_ref", "supplier_id", "payment_form", *STATUSES
        )
    )


def get_open_invoices(
    invoice_rows: DataFrame, closed_documents: DataFrame
) -> DataFrame:
    """Return the credit rows, in any stage, of invoices that are not in `closed_documents`.

    Adds `order_no` and its extraction `method` for pending rows; both are null for other rows.
    """
    pending = is_pending()
    order_cols = {
        "method": when(pending, get_extraction_method()),
        "order_no": when(pending, extract_order_number()),
    }
    return (
        invoice_rows.filter(is_credit())
        .join(closed_documents, "document", "left_anti")
        .withColumns(order_cols)
    )


def filter_by_route(df: DataFrame, *routes: Route) -> DataFrame:
    return df.filter(col("route").isin(*routes))


def attach_exception_contacts(
    invoices: DataFrame, exception_suppliers: DataFrame
) -> DataFrame:
    """Left-join each exception `email` to its supplier's pending rows with no order number, flagging matches as `listed`."""
    listings = exception_suppliers.withColumnRenamed("supplier_id", "listed_id")
    contacts = aggregate_per_key(
        listings, ["listed_id", "email"], count("*").alias("listings")
    )
    join_condition = (col("supplier_id") == col("listed_id")) & (
        col("method") == ExtractionMethod.NONE
    )
    with_contacts = multiply_copies(
        invoices.join(contacts, join_condition, "left"), "listings"
    )
    return with_contacts.withColumn("listed", col("listed_id").isNotNull())


def failed_stages() -> Column:
    """Return an array of the failed stage names, out of `ack` and `receipt`."""
    return array_compact(
        array(*(when(has_failed(stage), stage) for stage in ("ack", "receipt")))
    )


def route_invoices(
    invoices: DataFrame, exception_suppliers: DataFrame, fallback_email: str
) -> DataFrame:
    """Assign one of routes 1 to 4 to each open invoice row that needs action.

    Errors produce one row per failed stage. For pending rows, the order of precedence is a usable
    order number, the exception list, then the supplier's orders. When an invoice's rows conflict, a
    `RESCUED` order number on any row excludes rows without a number from both other routes, and a
    listed supplier on any row excludes the remaining rows from route 3.
    """
    candidates = attach_exception_contacts(
        invoices.filter(col("method").isNotNull() | has_error()), exception_suppliers
    )
    is_rescued = col("method") == ExtractionMethod.RESCUED
    route_overrides = aggregate_per_key(
        candidates.filter(is_rescued | col("listed")),
        INVOICE_DAY_KEY,
        any_row(is_rescued).alias("by_rescue"),
    )
    route = (
        when(has_error(), Route.STATUS_ERROR)
        .when(col("order_no").isNotNull(), Route.BY_ORDER)
        .when(col("by_rescue"), None)
        .when(col("listed"), Route.LISTED_SUPPLIER)
        .when(col("by_rescue").isNull(), Route.BY_SUPPLIER)
    )
    return (
        candidates.join(route_overrides, INVOICE_DAY_KEY, "left")
        .withColumns(
            {
                "route": route,
                "email": when(has_error(), fallback_email).otherwise(col("email")),
            }
        )
        .filter(col("route").isNotNull())
        .withColumn("error_stage", explode_outer(failed_stages()))
        .select("run_date", *column_names(ROUTED), "copies")
    )
