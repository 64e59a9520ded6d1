"""Persist the output rows and row counts of each step in a run.

Row counts are collected during the write, so they need no extra scan.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from invoice_chaser.codes import Route
from invoice_chaser.operators import notices
from invoice_chaser.operators.ledger import filter_by_documents
from invoice_chaser.operators.routing import filter_by_route
from invoice_chaser.plans.worklist_plan import WorklistPlan
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.merges import replace_counted, replace_invoices
from invoice_chaser.sources.store import Store
from invoice_chaser.sources.tables import DatePartitionedTable

# Row counts keyed by (run date, route).
RowCounts = dict[tuple[date, int], int]

_STEP_KEY = ["run_date", "step", "route"]
_LOOKUP_ROUTES = (Route.BY_ORDER, Route.BY_SUPPLIER)


def replace_rows(
    table: DatePartitionedTable,
    plan: WorklistPlan,
    df: DataFrame,
    routes: Sequence[Route] = (),
) -> RowCounts:
    """Overwrite the plan's date partitions with `df`, defaulting `copies` to 1, and return row counts for `routes`.

    If `plan.only` is set, only those invoices' rows are replaced and no counts are returned.
    """
    weighted_df = df if "copies" in df.columns else df.withColumn("copies", lit(1))
    if plan.only is not None:
        replace_invoices(table, plan.days, plan.only, weighted_df)
        return {}
    count_keys = list(product(plan.days, map(int, routes)))
    sum_exprs = (
        f"sum(if(run_date = DATE '{day}' AND route = {route}, copies, 0))"
        for day, route in count_keys
    )
    metrics = replace_counted(
        table,
        plan.days,
        weighted_df,
        expr(f"array({', '.join(sum_exprs)})").alias("rows"),
    )
    return {
        key: row_count
        for key, row_count in zip(count_keys, metrics["rows"], strict=True)
        if row_count
    }


def store_routed(
    table: DatePartitionedTable, plan: WorklistPlan, *routes: Route
) -> RowCounts:
    return replace_rows(table, plan, filter_by_route(plan.routed, *routes), routes)


def store_addressed_items(store: Store, plan: WorklistPlan) -> RowCounts:
    """Overwrite the stored exception items and error items, which need no lookup."""
    exception_counts, error_counts = run_concurrently(
        store.spark,
        lambda: store_routed(store.exception_items, plan, Route.LISTED_SUPPLIER),
        lambda: store_routed(store.error_items, plan, Route.STATUS_ERROR),
    )
    return exception_counts | error_counts


def store_lookup_requests(store: Store, plan: WorklistPlan) -> RowCounts:
    return store_routed(store.lookup_requests, plan, *_LOOKUP_ROUTES)


def store_order_matches(store: Store, plan: WorklistPlan) -> RowCounts:
    return replace_rows(
        store.order_matches,
        plan,
        _with_route(plan.order_matches, Route.BY_ORDER),
        [Route.BY_ORDER],
    )


def store_supplier_matches(store: Store, plan: WorklistPlan) -> RowCounts:
    matches = _with_route(plan.supplier_matches, Route.BY_SUPPLIER)
    return replace_rows(store.supplier_matches, plan, matches, [Route.BY_SUPPLIER])


def send_alerts(store: Store, plan: WorklistPlan) -> RowCounts:
    """Overwrite the outgoing alerts with one alert per unmatched lookup."""
    return replace_rows(
        store.alerts,
        plan,
        notices.render_alerts(plan.misses, plan.params),
        _LOOKUP_ROUTES,
    )


def store_worklist(store: Store, plan: WorklistPlan) -> RowCounts:
    return replace_rows(
        store.worklist,
        plan,
        plan.worklist,
        [route for route in Route if route != Route.NOT_HANDLED],
    )


def send_messages(store: Store, plan: WorklistPlan) -> None:
    """Overwrite the runs' messages and audit rows, preserving those that came from the queue."""

    def replace_run_rows(table: DatePartitionedTable, run_df: DataFrame) -> None:
        queue_df = filter_by_documents(table.read(plan.days), plan.only).where(
            col("item_id").isNotNull()
        )
        queue_df = queue_df.withColumn("copies", lit(1))
        replace_rows(table, plan, run_df.select(queue_df.columns).union(queue_df))

    items = notices.worklist_to_items(plan.worklist, plan.params)
    run_concurrently(
        store.spark,
        lambda: replace_run_rows(
            store.outbox,
            notices.render_messages(
                notices.filter_notifiable_items(items), plan.params
            ),
        ),
        lambda: replace_run_rows(store.audit, notices.build_audit_rows(items)),
    )


_WRITERS: Sequence[tuple[str, Callable[[Store, WorklistPlan], RowCounts]]] = (
    ("order_matches", store_order_matches),
    ("supplier_matches", store_supplier_matches),
    ("misses", send_alerts),
    ("routed", store_lookup_requests),
    ("routed", store_addressed_items),
    ("worklist", store_worklist),
)


def store_steps(store: Store, plan: WorklistPlan) -> None:
    """Overwrite the alerts and each step's output up to the worklist, then the row counts for the plan's days."""
    writer_counts = run_concurrently(
        store.spark, *(partial(writer, store, plan) for _, writer in _WRITERS)
    )
    if plan.only is None:
        rows = [
            {"run_date": day, "step": step, "route": route, "row_count": row_count}
            for (step, _), counts in zip(_WRITERS, writer_counts, strict=True)
            for (day, route), row_count in counts.items()
        ]
        schema = to_arrow_schema(store.step_counts.scan([]).schema)
        counts = store.spark.createDataFrame(
            pa.Table.from_pylist(rows, schema)
        ).coalesce(1)
    else:
        counts = (
            read_step_rows(store, plan.days)
            .groupBy(_STEP_KEY)
            .agg(count("*").alias("row_count"))
        )
    store.step_counts.replace_days(plan.days, counts)


def read_step_rows(store: Store, days: Sequence[date] | None = None) -> DataFrame:
    """Return the `run_date`, `step`, `route` and `document` of every step output row for `days` (all days by default)."""
    step_outputs = (
        ("routed", store.lookup_requests.read(days)),
        ("routed", store.exception_items.read(days)),
        ("routed", store.error_items.read(days)),
        ("order_matches", _with_route(store.order_matches.read(days), Route.BY_ORDER)),
        (
            "supplier_matches",
            _with_route(store.supplier_matches.read(days), Route.BY_SUPPLIER),
        ),
        ("misses", store.alerts.read(days)),
        ("worklist", store.worklist.read(days)),
    )
    tagged_dfs = (
        df.select("run_date", lit(step).alias("step"), "route", "document")
        for step, df in step_outputs
    )
    return reduce(DataFrame.union, tagged_dfs)


def read_step_counts(store: Store, days: Sequence[date] | None = None) -> DataFrame:
    """Return the stored row counts with a distinct `documents` count, computed on read to avoid a shuffle during runs."""
    document_counts = (
        read_step_rows(store, days)
        .groupBy(_STEP_KEY)
        .agg(count_distinct("document").alias("documents"))
    )
    return store.step_counts.read(days).join(document_counts, _STEP_KEY, "full")


def _with_route(matches: DataFrame, route: Route) -> DataFrame:
    return matches.withColumn("route", lit(route))
