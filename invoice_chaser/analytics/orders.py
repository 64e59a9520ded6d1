"""Purchase order reference analytics. Snapshot, order and contact inputs are cleaned unless described as raw."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_arrays,
    overlay,
    regexp_replace,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
)

from invoice_chaser.codes import ExtractionMethod, Route
from invoice_chaser.functions.order_refs import (
    ORDER_NO_LENGTH,
    get_extraction_method,
    extract_order_number,
)
from invoice_chaser.functions.statuses import awaits_receipt, is_credit, is_pending
from invoice_chaser.functions.suppliers import extract_tax_id_base
from invoice_chaser.functions.text import null_if_empty, parse_amount, split_addresses
from invoice_chaser.operators.conform import clean_orders
from invoice_chaser.operators.days import filter_by_day
from invoice_chaser.operators.routing import filter_by_route
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import drop_null_documents
from invoice_chaser.params import DateWindow, RunParams
from invoice_chaser.schemas import ORDER_HEADERS

# Keeping this many top items per group bounds the error of each estimated count below 0.1% of all rows.
MAX_FREQUENT_ITEMS_PER_GROUP = 2000
SKETCH_GROUPS = 1000


def order_numbers(snapshots: DataFrame) -> DataFrame:
    """Return distinct (document, order_ref) pairs with their order number and extraction method."""
    references = (
        drop_null_documents(snapshots).select("document", "order_ref").distinct()
    )
    return references.withColumns(
        {"method": get_extraction_method(), "order_no": extract_order_number()}
    )


def find_frequent_unusable_references(
    snapshots: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find values that account for roughly `min_share` or more of the references without an order number.

    Free text has high cardinality, so fixed-size top-k sketches are used to avoid shuffling every value.
    The top items are computed per group of input partitions so that no single task merges every sketch.
    """
    top_k = call_function(
        "approx_top_k",
        lower("order_ref"),
        lit(MAX_FREQUENT_ITEMS_PER_GROUP),
        lit(2 * MAX_FREQUENT_ITEMS_PER_GROUP),
    )
    # References are never null, so a null sentinel item can carry the total row count through the same aggregation.
    total_count_item = struct(
        lit(None).cast("string").alias("item"), count("*").alias("count")
    )
    frequent_items = (
        snapshots.filter(get_extraction_method() == ExtractionMethod.NONE)
        .groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(array_append(top_k, total_count_item).alias("leaders"))
        .select(inline("leaders"))
        .groupBy(col("item").alias("reference"))
        .agg(F.sum("count").alias("estimated_rows"))
        .orderBy(desc("estimated_rows"))
        .limit(1 + math.ceil(1 / min_share))
    )
    return (
        frequent_items.agg(
            collect_list(struct("*")).alias("leaders"),
            F.max("estimated_rows").alias("total_rows"),
        )
        .select(inline("leaders"), "total_rows")
        .filter(
            col("reference").isNotNull()
            & (col("estimated_rows") >= col("total_rows") * min_share)
        )
    )


def build_supplier_contact_lists(
    orders: DataFrame, warehouses: DataFrame, params: RunParams
) -> DataFrame:
    """For each supplier, list the warehouses with orders in the supplier window and their email addresses.

    Both lists are deduplicated, so their size does not grow with the supplier's order count.
    """
    recent_orders = orders.filter(
        params.supplier_window.covers("order_date", params.run_date)
    )
    supplier_warehouses = aggregate_per_key(
        recent_orders.dropna(subset=["supplier_id", "warehouse"]),
        ["supplier_id", "warehouse"],
    )
    addresses = aggregate_per_key(
        warehouses.withColumn("address", explode(split_addresses("email"))),
        ["warehouse", "address"],
    )

    def concat_distinct(column: str, separator: str) -> Column:
        return null_if_empty(array_join(sort_array(collect_set(column)), separator))

    return (
        supplier_warehouses.join(addresses, "warehouse", "left")
        .groupBy("supplier_id")
        .agg(
            concat_distinct("warehouse", ",").alias("warehouses"),
            concat_distinct("address", ";").alias("emails"),
            count_if(col("address").isNull()).alias("unreachable"),
        )
    )


def compute_pending_order_value(
    snapshots: DataFrame, order_grid: DataFrame, params: RunParams
) -> DataFrame:
    """Sum the outstanding amount per warehouse for orders referenced by credit invoices awaiting receipt.

    Exact duplicate rows in the raw order grid are counted once. Deduplication uses a SHA-256
    digest of each row to keep the long notes out of the shuffle.
    """
    awaiting_receipt = drop_null_documents(
        filter_by_day(snapshots, params.run_date)
    ).filter(is_credit() & awaits_receipt())
    referenced_orders = aggregate_per_key(
        awaiting_receipt.withColumn("order_no", extract_order_number()), ["order_no"]
    )
    passthrough_cols = ["digest", "vr_pendiente"]
    hashed_grid = order_grid.withColumn(
        "digest", sha2(to_json(array(*ORDER_HEADERS)), 256)
    )
    orders = clean_orders(hashed_grid, params.date_format, keep=passthrough_cols)
    recent_orders = orders.filter(
        params.order_window.covers("order_date", params.run_date)
    )
    return (
        aggregate_per_key(recent_orders, ["order_no", "warehouse", *passthrough_cols])
        .join(referenced_orders, "order_no", "left_semi")
        .withColumn("amount", parse_amount("vr_pendiente"))
        .groupBy("warehouse")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("order_no").alias("order_numbers"),
            count_if(col("amount").isNull()).alias("unreadable"),
            coalesce(F.sum("amount"), lit(0))
            .cast("decimal(28,2)")
            .alias("outstanding"),
        )
    )


def compute_lookup_window_coverage(
    routed: DataFrame,
    orders: DataFrame,
    run_date: date,
    window_months: Sequence[int] = (1, 2, 3, 6, 12),
) -> DataFrame:
    """Compute matched requests and mean warehouses per match, by lookup route and window length in months.

    Requests and orders are both aggregated to one row per lookup key before the join. The windows are
    nested, so a warehouse's latest order date for a key determines which windows include it.
    """
    lookup_keys = {Route.BY_ORDER: "order_no", Route.BY_SUPPLIER: "supplier_id"}
    request_key = coalesce(
        *(when(col("route") == route, col(key)) for route, key in lookup_keys.items())
    )
    requests = (
        filter_by_route(routed, *lookup_keys)
        .select(
            "route", "document", "order_ref", "supplier_id", request_key.alias("key")
        )
        .distinct()
        .groupBy("route", "key")
        .agg(count("*").alias("requests"))
    )

    def is_in_window(months: int) -> Column:
        return DateWindow(months=-months).covers("order_date", run_date)

    def count_warehouses(months: int) -> Column:
        """Count the key's warehouses in the window, or return null if the key has no orders in it."""
        return F.sum(
            when(is_in_window(months), col("warehouse").isNotNull().cast("int"))
        )

    route_keys = [
        struct(lit(route).alias("route"), col(key).alias("key"))
        for route, key in lookup_keys.items()
    ]
    matches_by_key = (
        orders.filter(is_in_window(max(window_months)))
        .select(inline(array(*route_keys)), "warehouse", "order_date")
        .groupBy("route", "key", "warehouse")
        .agg(F.max("order_date").alias("order_date"))
        .groupBy("route", "key")
        .agg(
            map_from_arrays(
                lit(list(window_months)), array(*map(count_warehouses, window_months))
            ).alias("found")
        )
    )
    warehouse_count = try_element_at("found", col("months"))
    matched_count = F.sum(
        when(warehouse_count.isNotNull(), col("requests")).otherwise(0)
    )
    return (
        requests.join(matches_by_key, ["route", "key"], "left")
        .withColumn("months", explode(lit(list(window_months))))
        .groupBy("route", "months")
        .agg(
            F.sum("requests").alias("requests"),
            matched_count.alias("matched"),
            try_divide(F.sum(warehouse_count * col("requests")), matched_count).alias(
                "mean_warehouses"
            ),
        )
    )


def find_order_supplier_mismatches(
    snapshots: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find credit invoices whose order number exists only under other suppliers' tax IDs."""
    references = (
        snapshots.filter(is_credit())
        .select("document", "supplier_id", "order_ref")
        .distinct()
    )
    invoice_orders = aggregate_per_key(
        references.withColumn("order_no", extract_order_number()).dropna(),
        ["document", "supplier_id", "order_no"],
    )
    order_suppliers = orders.select("order_no", "supplier_id").dropna()
    suppliers_per_order = aggregate_per_key(
        order_suppliers.distinct(),
        ["order_no"],
        F.min("supplier_id").alias("order_supplier_id"),
        count("*").alias("order_suppliers"),
    )
    tax_id_base = extract_tax_id_base("supplier_id")
    return (
        invoice_orders.withColumn("base", tax_id_base)
        .join(
            aggregate_per_key(
                order_suppliers.withColumn("base", tax_id_base), ["order_no", "base"]
            ),
            ["order_no", "base"],
            "left_anti",
        )
        .join(suppliers_per_order, "order_no")
        .select(
            "document",
            "supplier_id",
            "order_no",
            "order_supplier_id",
            "order_suppliers",
        )
    )


def _generate_edit_variants(
    column: str, replacement: str, replaced_length: int, num_positions: int
) -> Column:
    """Return an array of variants of `column`, applying the edit at each of the first `num_positions` positions."""
    return array(
        *(
            overlay(column, lit(replacement), pos, replaced_length)
            for pos in range(1, num_positions + 1)
        )
    )


def suggest_order_numbers(
    snapshots: DataFrame, orders: DataFrame, params: RunParams
) -> DataFrame:
    """Suggest an order within edit distance 1 for pending invoices matching none of their supplier's recent orders.

    To avoid comparing each reference with all of a supplier's orders, each order number is indexed both
    unchanged and with each digit replaced by a wildcard. A reference probes the index using its digits
    with one wildcard inserted, one digit replaced by a wildcard or one digit deleted. An equi-join then
    returns exactly the order numbers within one edit, with at most ten matches per pattern.
    """
    recent_orders = orders.filter(
        params.order_window.covers("order_date", params.run_date)
    )
    is_well_formed = col("order_no").rlike(rf"\A[0-9]{{{ORDER_NO_LENGTH}}}\z")
    valid_orders = aggregate_per_key(
        recent_orders.filter(is_well_formed), ["supplier_id", "order_no"]
    )
    pattern_index = valid_orders.withColumn(
        "pattern",
        explode(
            concat(
                array("order_no"),
                _generate_edit_variants("order_no", "_", 1, ORDER_NO_LENGTH),
            )
        ),
    )

    reference_cols = ["document", "supplier_id", "order_ref"]
    pending_invoices = drop_null_documents(
        filter_by_day(snapshots, params.run_date)
    ).filter(is_credit() & is_pending())
    length_diff = length("digits") - ORDER_NO_LENGTH
    probe_patterns = (
        when(
            length_diff == -1,
            _generate_edit_variants("digits", "_", 0, ORDER_NO_LENGTH),
        )
        .when(
            length_diff == 0, _generate_edit_variants("digits", "_", 1, ORDER_NO_LENGTH)
        )
        .when(
            length_diff == 1,
            array_distinct(
                _generate_edit_variants("digits", "", 1, ORDER_NO_LENGTH + 1)
            ),
        )
    )
    candidates = (
        aggregate_per_key(pending_invoices, reference_cols)
        .withColumn("order_no", extract_order_number())
        .join(valid_orders, ["supplier_id", "order_no"], "left_anti")
        .select(
            *reference_cols, regexp_replace("order_ref", "[^0-9]", "").alias("digits")
        )
        .withColumn("pattern", explode(probe_patterns))
        .join(pattern_index, ["supplier_id", "pattern"])
    )
    has_exact_match = F.max(col("digits") == col("order_no"))
    return (
        candidates.groupBy(*reference_cols, "digits")
        .agg(
            when(has_exact_match, col("digits"))
            .otherwise(F.min("order_no"))
            .alias("suggested_order_no"),
            when(has_exact_match, 0).otherwise(1).alias("distance"),
            when(has_exact_match, 1)
            .otherwise(count_distinct("order_no"))
            .alias("candidates"),
        )
        .drop("digits")
    )
