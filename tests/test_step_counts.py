"""Tests that row counts observed while writing a run's steps match counts computed from the input tables."""

import pytest
from pyspark.sql import functions as F

from invoice_chaser.plans.steps import read_step_counts, store_steps
from invoice_chaser.queries.common import MORNING_RUN, build_day_plan, open_inputs
from invoice_chaser.sources.merges import replace_counted
from invoice_chaser.sources.tables import DatePartitionedTable
from tests.comparing import to_multiset
from tests.rows import DAY, make_df


def test_stored_step_counts_match_plan_row_counts(spark, store, knotty_dir):
    plan = build_day_plan(open_inputs(spark, knotty_dir), MORNING_RUN)
    store_steps(store, plan)
    step_counts_df = read_step_counts(store)
    assert {"order_matches", "supplier_matches", "misses"} <= {
        row.step for row in step_counts_df.collect()
    }
    assert to_multiset(step_counts_df) == to_multiset(plan.row_counts())

    plan.narrow(lambda df: df.filter("false"))
    assert plan.misses.isEmpty()


@pytest.mark.parametrize(("copies", "readings"), [(3, 1), (5000, 2)])
def test_totals_need_no_extra_scan_and_only_large_copy_counts_scan_twice(
    spark, tmp_path, copies, readings
):
    table = DatePartitionedTable(spark, str(tmp_path), "name string")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    counts_df = make_df(
        spark, [("many", copies), ("single", 1)], "name string, copies bigint"
    )
    totals = replace_counted(
        table,
        [DAY],
        counts_df.mapInArrow(count_rows_read, counts_df.schema),
        F.sum("copies").alias("rows"),
    )
    assert totals == {"rows": copies + 1} and rows_read.value == 2 * readings
    assert to_multiset(table.read(), "name") == {("many",): copies, ("single",): 1}
