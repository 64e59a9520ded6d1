"""Scalability tests: data skew, partition and column pruning, and shared scratch storage."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from invoice_chaser import scratch
from invoice_chaser.operators import lookups, skew
from invoice_chaser.operators.components import connected_components
from invoice_chaser.operators.days import filter_by_days
from invoice_chaser.operators.ledger import close_ledger, to_keyed_ledger
from invoice_chaser.operators.lookups import (
    match_by_supplier,
    get_supplier_requests,
    aggregate_supplier_warehouses,
)
from invoice_chaser.operators.notices import get_queue_notices
from invoice_chaser.operators.report import reconcile
from invoice_chaser.operators.states import get_daily_states
from invoice_chaser.operators.timeline import Timeline
from invoice_chaser.plans.loading import import_snapshots
from invoice_chaser.plans.worklist_plan import WorklistPlan
from invoice_chaser.queries import backlog, follow_up, history, orders, quality
from invoice_chaser.queries.common import directory
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import to_multiset
from tests.plans import physical_plan
from tests.rows import DAY, RUN_PARAMS, day, entry, make_df, invoice, item, order

# Low thresholds so that Spark plans a few thousand rows like a large table.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


def count_rows_per_partition(df):
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


def make_skewed_df(spark, key_column):
    """Return 30,000 rows with an `id`: half share one hot key and the rest are spread over 500 keys."""
    key = when(col("id") % 2 == 0, "hot").otherwise((col("id") % 1000).cast("string"))
    return spark.range(30_000, numPartitions=8).withColumn(key_column, key)


def test_supplier_lookup_uses_skew_join_for_hot_supplier(spark, configure):
    configure(CLUSTER_LIKE_CONF)
    skewed_df = make_skewed_df(spark, "supplier_id").withColumn("run_date", lit(DAY))
    requests_df = skewed_df.withColumns(
        {"document": md5(F.hex("id")), "order_ref": lit(""), "route": lit(3)}
    )
    warehouses_df = aggregate_supplier_warehouses(
        skewed_df.withColumn("warehouse", lit("01"))
    )
    matches_df = match_by_supplier(get_supplier_requests(requests_df), warehouses_df)
    assert len(matches_df.collect()) == 30_000
    assert "skew=true" in physical_plan(matches_df)


def test_only_requested_orders_are_expanded_per_day(make_inputs, monkeypatch):
    unrelated_orders = [order(f"7{i:05}", "09", "nobody") for i in range(50)]
    inputs = make_inputs(
        invoice_snapshots=[
            invoice("A", order_ref="123456"),
            invoice("B", on=1),
            invoice("C", order_ref="654321"),
        ],
        purchase_orders=[
            order("123456", "01", None),
            order("123456", "01", None),
            order(None, "02"),
            *unrelated_orders,
        ],
    )
    captured_dfs = []
    original_orders_in_window = lookups.orders_in_window

    def spy_orders_in_window(df, *window_args):
        captured_dfs.append(df)
        return original_orders_in_window(df, *window_args)

    monkeypatch.setattr(lookups, "orders_in_window", spy_orders_in_window)
    plan = WorklistPlan(
        inputs.snapshots, inputs.ledger, directory(inputs), RUN_PARAMS, [DAY, day(1)]
    )
    assert to_multiset(
        plan.order_matches, "run_date", "document", "warehouse", "copies"
    ) == to_multiset([(DAY, "A", "01", 2)])
    assert to_multiset(
        plan.supplier_matches, "run_date", "document", "warehouse"
    ) == to_multiset([(day(1), "B", "02")])
    assert to_multiset(plan.misses, "document") == to_multiset("C")
    assert [df.count() for df in captured_dfs] == [2, 1]


def test_close_ledger_uses_skew_join_for_hot_invoice(spark, make_inputs, configure):
    configure(CLUSTER_LIKE_CONF)
    inputs = make_inputs(
        notice_ledger=[entry("hot")], invoice_snapshots=[invoice("hot", "aaa.")]
    )
    skewed_df = (
        make_skewed_df(spark, "document")
        .withColumn("order_ref", md5(F.hex("id")))
        .drop("id")
    )
    closed_df = close_ledger(
        inputs.ledger.unionByName(skewed_df, allowMissingColumns=True),
        inputs.snapshots,
        RUN_PARAMS,
    )
    assert sum(bool(row.closed) for row in closed_df.collect()) == 15_001
    assert "skew=true" in physical_plan(closed_df)


def test_running_totals_skip_invoices_that_cannot_change(make_inputs, monkeypatch):
    inputs = make_inputs(
        notice_ledger=[
            entry("open"),
            entry("closed", closed=True),
            entry("queued", closed=True),
        ],
        invoice_snapshots=[
            invoice(document, "aaa.", on=1)
            for document in ("open", "closed", "queued", "never notified")
        ],
        notice_queue=[item(1, "queued")],
    )
    timeline = Timeline(
        to_keyed_ledger(inputs.ledger), [DAY, day(1)], [DAY, day(1)], RUN_PARAMS
    )
    captured_dfs = []
    original_periods = timeline._periods

    def spy_periods(events_df):
        captured_dfs.append(events_df)
        return original_periods(events_df)

    monkeypatch.setattr(timeline, "_periods", spy_periods)
    result_df = timeline.courses(get_queue_notices(inputs.queue), inputs.snapshots)
    expected = [
        ("open", DAY, True),
        ("open", day(1), False),
        ("queued", DAY, False),
        ("queued", day(1), False),
    ]
    assert to_multiset(result_df, "document", "run_date", "followed") == to_multiset(
        expected
    )
    assert {row.document for row in captured_dfs[0].collect()} == {"open", "queued"}


def test_daily_states_reduce_hot_invoice_before_shuffle(make_inputs):
    uniform_rows = [
        invoice(f"K{i}", on=offset) for i in range(2000) for offset in range(3)
    ]
    hot_rows = [invoice("hot", supplier_id=f"{i:04}") for i in range(4000)]
    uniform_df, skewed_df = (
        get_daily_states(make_inputs(invoice_snapshots=rows).snapshots)
        for rows in (uniform_rows, uniform_rows + hot_rows)
    )
    assert re.search(
        r"hashpartitioning\(document#\d+, run_date", physical_plan(skewed_df)
    )
    assert "row_number(), 1, Partial" in physical_plan(skewed_df)
    assert to_multiset(skewed_df) - to_multiset(uniform_df) == to_multiset(
        [("hot", DAY, "0000", "a", ".", ".", ".", "awaiting_receipt")]
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    def make_join_side(id_column, hot_row_count):
        key = when(col("id") < hot_row_count, -1).when(col("id") % 10 > 0, col("id"))
        return spark.range(1000).select(key.alias("key"), col("id").alias(id_column))

    def compute_checksum(df):
        return df.agg(F.count("*"), F.sum(F.hash("key", "invoice", "order"))).first()

    invoices_df = make_join_side("invoice", 900)
    orders_df = make_join_side("order", 600)
    joined_df = skew.salted_join(invoices_df, orders_df, ["key"])
    assert compute_checksum(joined_df) == compute_checksum(
        invoices_df.join(orders_df, "key")
    )
    assert max(count_rows_per_partition(joined_df)) < 900 * 600 / 2

    duplicates_df = invoices_df.withColumn("invoice", lit(0))
    left_joined_df = skew.salted_join(duplicates_df, orders_df, ["key"], "left")
    assert compute_checksum(left_joined_df) == compute_checksum(
        duplicates_df.join(orders_df, "key", "left")
    )
    assert max(count_rows_per_partition(left_joined_df)) < 900 * 600 / 2


def test_explode_copies_spreads_duplicates_across_partitions(spark):
    counts_df = make_df(
        spark,
        [("hot", 10_001), (None, 100), ("single", 1)],
        "name string, copies bigint",
    )
    exploded_df = skew.explode_copies(counts_df, block_size=100)
    assert to_multiset(exploded_df) == {("hot",): 10_001, (None,): 100, ("single",): 1}
    assert max(count_rows_per_partition(exploded_df)) < 5_000
    assert to_multiset(skew.count_duplicates(exploded_df)) == to_multiset(counts_df)


def test_explode_copies_skips_shuffle_for_small_counts_and_scales_partitions_for_large_counts(
    spark,
):
    def make_exploded_df(copies):
        return skew.explode_copies(
            make_df(
                spark, [("many", copies), ("single", 1)], "name string, copies bigint"
            )
        )

    assert "Exchange" not in physical_plan(make_exploded_df(16))
    assert re.search(
        r"hashpartitioning\(.*, 1000\)", physical_plan(make_exploded_df(10**9))
    )


def test_number_rows_spreads_hot_group_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbered_df = skew.number_rows(make_skewed_df(spark, "key"), ["key"], ["id"])
    for row in numbered_df.collect():
        step = 2 if row.key == "hot" else 1000
        assert (row.line, row.line_count) == (row.id // step + 1, 30_000 // step)
    assert max(count_rows_per_partition(numbered_df.filter("line > 0"))) < 15_000


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    nodes = [f"n{i:04}" for i in range(1000)]
    random.Random(3).shuffle(nodes)
    chain, star = nodes[:200], nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        ("alone", "alone"),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star)
        for node in component
        if node != min(component)
    ]
    assert to_multiset(
        connected_components(make_df(spark, edges, "a string, b string"))
    ) == to_multiset(expected)


def test_import_snapshots_does_not_shuffle(make_inputs, store, watch_writes):
    snapshots_df = make_inputs(
        invoice_snapshots=[
            invoice(document, on=offset) for document in "AA " for offset in range(40)
        ]
    ).snapshots
    plans = watch_writes(store.snapshots)
    assert to_multiset(
        import_snapshots(store, snapshots_df), *snapshots_df.columns
    ) == to_multiset(snapshots_df)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_scans_push_down_date_filters_and_prune_columns(spark, knotty_dir, store):
    inputs = InputFolder(spark, knotty_dir)
    days = [DAY, day(1)]
    raw_plan = physical_plan(
        reconcile(filter_by_days(inputs.snapshots, days), inputs.ledger)
    )
    assert "GreaterThanOrEqual(inserted_at,2024-01-15T00:00)" in raw_plan
    stored_plan = physical_plan(
        get_daily_states(
            filter_by_days(import_snapshots(store, inputs.snapshots), days)
        )
    )
    assert re.search(r"PartitionFilters: \[.*2024-01-15", stored_plan)
    assert "invoice_uid" not in raw_plan and "order_ref" not in stored_plan


@pytest.mark.parametrize(
    "query",
    [
        backlog.backlog_flow,
        backlog.top_backlog_suppliers,
        follow_up.reminder_effectiveness,
        history.run_windows,
        history.settlement_curve,
        history.snapshot_changes,
        orders.order_number_suggestions,
        quality.refiled_invoices,
    ],
)
def test_plan_has_no_cartesian_product_python_udf_or_single_partition(
    spark, knotty_dir, query
):
    plan = physical_plan(query(spark, knotty_dir))
    assert not re.search("Cartesian|NestedLoop|EvalPython|SinglePartition", plan)


def test_ranking_applies_top_n_limit_before_shuffle(spark, knotty_dir):
    assert re.search(
        r"row_number\(\), 11, Partial",
        physical_plan(backlog.top_backlog_suppliers(spark, knotty_dir)),
    )


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "anything"
    )


def test_materialized_files_exist_until_scratch_is_released(spark):
    files = [
        Path(file.removeprefix("file:"))
        for file in scratch.materialized(spark.range(3)).inputFiles()
    ]
    assert files and all(file.exists() for file in files)
    scratch.release_scratch()
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    fake_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(fake_session)
