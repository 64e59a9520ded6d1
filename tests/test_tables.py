"""Tests that table writes are atomic and leave other date partitions untouched."""

from pathlib import Path

import pytest
from pyspark.sql.functions import broadcast, raise_error

from invoice_chaser.operators.skew import count_duplicates, explode_copies
from invoice_chaser.sources import tables
from invoice_chaser.sources.merges import append_new, replace_invoices, upsert
from invoice_chaser.sources.tables import DatePartitionedTable, FullRefreshTable
from tests.comparing import to_multiset
from tests.rows import day, make_df


@pytest.fixture
def rows(spark):
    """Provide a function that builds a DataFrame from (day offset, name) pairs."""
    return lambda *pairs: make_df(
        spark,
        [(day(offset), name) for offset, name in pairs],
        "run_date date, name string",
    )


@pytest.fixture
def dated(spark, tmp_path, rows):
    table = DatePartitionedTable(spark, str(tmp_path), "name string")
    table.append(rows((0, "a"), (0, "a"), (1, "b"), (2, "c")))
    return table


def test_replace_days_leaves_other_partitions_untouched(dated, rows):
    untouched_files = dated.read([day(1), day(2)]).inputFiles()
    before_df = dated.read()
    dated.replace_days([day(0)], rows((0, "z")))
    assert to_multiset(dated.read()) == to_multiset(rows((0, "z"), (1, "b"), (2, "c")))
    assert dated.read([day(1), day(2)]).inputFiles() == untouched_files
    assert before_df.count() == 4


def test_replace_days_clears_partitions_without_new_rows(dated, rows):
    dated.replace_days([day(0)], rows())
    dated.replace_days([day(1), day(2)], rows((2, "z")))
    assert to_multiset(dated.read()) == to_multiset(rows((2, "z")))


def test_failed_write_leaves_table_unchanged(dated, rows):
    rows_before = to_multiset(dated.read())
    failing_df = (
        rows((0, "z"))
        .repartition(2)
        .withColumn("name", raise_error("disk full").cast("string"))
    )
    with pytest.raises(Exception, match="disk full"):
        dated.replace_days([day(0)], failing_df)
    assert to_multiset(dated.read()) == rows_before


def test_drop_days_deletes_only_files_written_by_same_run(spark, dated, rows):
    assert dated.unused_folders() == []
    dated.drop_days([day(0)])
    assert not list(Path(dated.path).glob(f"*/run_date={day(0)}"))

    reopened_table = DatePartitionedTable(spark, dated.path, dated.schema)
    reopened_table.drop_days([day(1)])
    reopened_table.replace_days([day(3)], rows((3, "y")))
    reopened_table.replace_days([day(3)], rows((3, "z")))
    unused_folders = [Path(folder) for folder in reopened_table.unused_folders()]
    assert len(unused_folders) == 2 and all(
        folder.is_dir() for folder in unused_folders
    )
    assert not any(
        f"{folder}/" in file
        for folder in unused_folders
        for file in reopened_table.read().inputFiles()
    )
    assert to_multiset(reopened_table.read()) == to_multiset(rows((2, "c"), (3, "z")))


def test_append_new_and_upsert_are_idempotent(dated, rows):
    untouched_files = dated.read([day(2)]).inputFiles()
    for _ in range(2):
        append_new(dated, rows((1, "b"), (1, "c")), ["name"])
        upsert(dated, rows((3, "a")), ["name"])
        assert to_multiset(dated.read()) == to_multiset(
            rows((1, "b"), (1, "c"), (2, "c"), (3, "a"))
        )
    assert dated.read([day(2)]).inputFiles() == untouched_files


def test_full_refresh_discards_previous_loads(spark, tmp_path, rows):
    table = FullRefreshTable(spark, str(tmp_path), "name string")
    assert table.read().isEmpty()
    table.replace(day(0), rows((0, "old")))
    assert to_multiset(table.replace(day(1), rows((1, "new")))) == to_multiset(
        [("new",)]
    )


def test_partition_with_many_appends_is_compacted_into_one_folder(
    dated, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_DAY", 2)
    for name in "xy":
        dated.append(rows((1, name)))
    assert to_multiset(dated.read([day(1)]), "name") == to_multiset(["b", "x", "y"])
    assert len({Path(file).parent for file in dated.read([day(1)]).inputFiles()}) == 1
    assert DatePartitionedTable(dated.spark, dated.path, dated.schema).changes() == {
        day(0): 1,
        day(1): 4,
        day(2): 1,
    }


def test_append_truncates_only_specified_partitions(dated, rows):
    dated.append(rows((0, "x"), (1, "z")), emptying=[day(1), day(2)])
    assert to_multiset(dated.read()) == to_multiset(
        rows((0, "a"), (0, "a"), (0, "x"), (1, "z"))
    )


def test_replace_invoices_rewrites_only_partitions_with_deleted_rows(spark, tmp_path):
    def make_counts_df(*rows):
        return make_df(
            spark,
            [(day(row[0]), *row[1:]) for row in rows],
            "run_date date, document string, copies bigint",
        )

    table = DatePartitionedTable(spark, str(tmp_path), "document string")
    table.append(
        explode_copies(
            make_counts_df(
                (0, "a", 2),
                (0, "b", 1),
                (1, "a", 2),
                (1, "b", 1),
                (1, None, 1),
                (2, "a", 1),
            )
        )
    )
    files_before = set(table.read([day(0)]).inputFiles())
    keys_df = make_df(spark, [("a",), (None,)], "document string")
    for _ in range(2):
        replace_invoices(
            table, [day(0), day(1)], keys_df, make_counts_df((0, "a", 100), (1, "a", 1))
        )
        assert table.last_change() == 2
    expected_df = make_counts_df(
        (0, "a", 100), (0, "b", 1), (1, "a", 1), (1, "b", 1), (2, "a", 1)
    )
    assert to_multiset(count_duplicates(table.read())) == to_multiset(expected_df)
    assert files_before < set(table.read([day(0)]).inputFiles())


def test_replace_invoices_does_not_shuffle_unaffected_rows(
    spark, tmp_path, watch_writes
):
    table = DatePartitionedTable(spark, str(tmp_path), "document string")
    counts_df = make_df(
        spark,
        [(day(0), "a", 1), (day(0), "b", 1)],
        "run_date date, document string, copies bigint",
    )
    table.append(counts_df)
    plans = watch_writes(table)
    keys_df = broadcast(make_df(spark, [("a",)], "document string"))
    replace_invoices(table, [day(0)], keys_df, counts_df.limit(0))
    assert to_multiset(table.read(), "document") == to_multiset("b")
    plan_above_join, join_node, _ = plans[0].partition("BroadcastHashJoin LeftAnti")
    assert join_node and "Exchange" not in plan_above_join
