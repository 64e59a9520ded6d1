"""Build the worklist (invoice, contact, route and statuses) from routes and lookups. Rows carry a `copies` count."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from invoice_chaser.codes import Route
from invoice_chaser.functions.statuses import is_pending
from invoice_chaser.functions.text import null_if_empty
from invoice_chaser.operators.lookups import SUPPLIER_DAY_KEY, get_supplier_requests
from invoice_chaser.operators.routing import INVOICE_DAY_KEY, filter_by_route
from invoice_chaser.operators.skew import aggregate_per_key, multiply_copies
from invoice_chaser.params import RunParams
from invoice_chaser.schemas import STATUSES, WORKLIST, column_names

ITEM_COLUMNS = (*INVOICE_DAY_KEY, "email", "order_ref", "route", "warehouse", "copies")
WORKLIST_COLUMNS = ("run_date", *column_names(WORKLIST), "copies")


def attach_contacts(order_matches: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Left join each match to all contact rows of its warehouse, including inactive ones."""
    return order_matches.join(
        warehouses.select("warehouse", "email"), "warehouse", "left"
    )


def dedupe_warehouses(supplier_matches: DataFrame) -> DataFrame:
    """Deduplicate warehouses per invoice, keeping the minimum order reference.

    Matches with a null warehouse are not treated as duplicates and are kept for every reference.
    """
    keyed_matches = supplier_matches.withColumn(
        "_apart", when(col("warehouse").isNull(), col("order_ref"))
    )
    keys = [*INVOICE_DAY_KEY, "warehouse", "_apart"]
    return aggregate_per_key(
        keyed_matches, keys, F.min("order_ref").alias("order_ref")
    ).drop("_apart")


def aggregate_contacts(
    df: DataFrame, keys: list[str], warehouses: DataFrame, email_separator: str
) -> DataFrame:
    """Concatenate the sorted warehouses per key, and the minimum email address of each in the same order.

    The input has one row per key and warehouse, so the lists do not grow with orders or invoices.
    """
    contacts = aggregate_per_key(
        warehouses, ["warehouse"], F.min("email").alias("email")
    )
    sorted_contacts = sort_array(collect_list(struct("warehouse", "email")))
    return aggregate_per_key(
        df.join(contacts, "warehouse", "left"),
        keys,
        null_if_empty(array_join(sorted_contacts["warehouse"], ",")).alias("warehouse"),
        null_if_empty(array_join(sorted_contacts["email"], email_separator)).alias(
            "email"
        ),
    )


def build_supplier_items(
    requests: DataFrame,
    supplier_warehouses: DataFrame,
    warehouses: DataFrame,
    email_separator: str,
) -> DataFrame:
    """Build one route-3 item per invoice and order reference, listing all of its warehouses.

    Nearly all invoices have a single request and reuse their supplier's pre-aggregated list. Only
    invoices with multiple requests are joined to individual warehouses and deduplicated.
    """
    multi_request_keys = aggregate_per_key(
        requests, INVOICE_DAY_KEY, count("*").alias("requests")
    ).filter(col("requests") > 1)
    supplier_contacts = aggregate_contacts(
        supplier_warehouses, SUPPLIER_DAY_KEY, warehouses, email_separator
    )
    single_request_items = requests.join(
        multi_request_keys, INVOICE_DAY_KEY, "left_anti"
    ).join(supplier_contacts, SUPPLIER_DAY_KEY)
    deduped_matches = dedupe_warehouses(
        requests.join(multi_request_keys, INVOICE_DAY_KEY, "left_semi").join(
            supplier_warehouses, SUPPLIER_DAY_KEY
        )
    )
    multi_request_items = aggregate_contacts(
        deduped_matches, [*INVOICE_DAY_KEY, "order_ref"], warehouses, email_separator
    )
    return multi_request_items.unionByName(
        single_request_items.drop("supplier_id")
    ).withColumn("copies", lit(1))


def work_items(
    routed: DataFrame,
    order_matches: DataFrame,
    supplier_warehouses: DataFrame,
    warehouses: DataFrame,
    params: RunParams,
) -> DataFrame:
    """Union the items of routes 1 to 4, with contacts. `supplier_warehouses` comes from `aggregate_supplier_warehouses`."""
    order_items = attach_contacts(order_matches, warehouses).withColumn(
        "order_ref", col(params.rejoin_on)
    )
    supplier_items = build_supplier_items(
        get_supplier_requests(routed),
        supplier_warehouses,
        warehouses,
        params.email_separator,
    )
    route_items = (
        order_items.withColumn("route", lit(Route.BY_ORDER)),
        supplier_items.withColumn("route", lit(Route.BY_SUPPLIER)),
        filter_by_route(routed, Route.LISTED_SUPPLIER, Route.STATUS_ERROR).withColumn(
            "warehouse", lit("")
        ),
    )
    return reduce(
        DataFrame.union, (items.select(*ITEM_COLUMNS) for items in route_items)
    )


def attach_statuses(items: DataFrame, invoices: DataFrame) -> DataFrame:
    """Join statuses to items, counting each item once per invoice row with the same document and order reference."""
    keys = [*INVOICE_DAY_KEY, "order_ref"]
    statuses = aggregate_per_key(
        invoices, [*keys, *STATUSES], F.sum("copies").alias("invoice_rows")
    )
    return multiply_copies(items.join(statuses, keys), "invoice_rows").select(
        *WORKLIST_COLUMNS
    )


def build_unresolved_items(
    invoices: DataFrame, resolved: DataFrame, fallback_email: str
) -> DataFrame:
    """Assign the pending rows of invoices that no route resolved to the fallback mailbox."""
    unresolved = invoices.filter(is_pending()).join(
        aggregate_per_key(resolved, INVOICE_DAY_KEY), INVOICE_DAY_KEY, "left_anti"
    )
    fallback_columns = {
        "email": lit(fallback_email),
        "route": lit(Route.UNRESOLVED),
        "warehouse": lit(""),
    }
    return unresolved.withColumns(fallback_columns).select(*WORKLIST_COLUMNS)


def limit_per_route(worklist: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` rows per route, numbered in `place`. Each copy counts as a separate row.

    Spark applies the limit within each partition before the shuffle, so large routes stay cheap.
    """
    order_by = [
        asc_nulls_last(name)
        for name in ("document", "order_ref", "warehouse", "email", *STATUSES)
    ]
    return (
        worklist.withColumn(
            "_copy", explode(sequence(lit(1), least("copies", lit(limit))))
        )
        .withColumn(
            "place", row_number().over(Window.partitionBy("route").orderBy(*order_by))
        )
        .filter(col("place") <= limit)
        .drop("copies", "_copy")
    )
