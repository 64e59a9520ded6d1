"""Trace each invoice through the stored step outputs of each run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
)

from invoice_chaser.functions.text import null_if_empty
from invoice_chaser.operators.routing import INVOICE_DAY_KEY
from invoice_chaser.operators.states import drop_null_documents
from invoice_chaser.sources.store import Store


def build_invoice_trail(store: Store) -> DataFrame:
    """Return per-step row counts and worklist routes for each run and actionable invoice.

    The report lists all actionable invoices. Routing emits a row for each open one, so those with none are marked `closed`.
    """
    routing_tables = {
        "requests": store.lookup_requests,
        "exception_items": store.exception_items,
        "error_items": store.error_items,
    }
    lookup_result_tables = {
        "order_matches": store.order_matches,
        "supplier_matches": store.supplier_matches,
        "misses": store.alerts,
    }
    step_outputs = {
        name: table.read().select(INVOICE_DAY_KEY)
        for name, table in (routing_tables | lookup_result_tables).items()
    }
    step_outputs["work_items"] = store.worklist.read().select(*INVOICE_DAY_KEY, "route")
    tagged_dfs = [df.withColumn("step", lit(name)) for name, df in step_outputs.items()]
    reported_df = drop_null_documents(store.report.read()).select(INVOICE_DAY_KEY)
    routes = sort_array(collect_set("route")).cast("array<string>")
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            tagged_dfs,
            reported_df,
        )
        .groupBy(INVOICE_DAY_KEY)
        .agg(
            (count_if(col("step").isin(*routing_tables)) == 0).alias("closed"),
            *(count_if(col("step") == name).alias(name) for name in step_outputs),
            null_if_empty(array_join(routes, ",")).alias("routes"),
        )
    )
