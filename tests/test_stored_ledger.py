"""Tests for ledger storage: bucketed incremental changes that are merged on read."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from invoice_chaser.analytics.ledger_history import summarize_daily_changes
from invoice_chaser.plans import backlog, daily, queue, upkeep
from invoice_chaser.queries import runs
from invoice_chaser.queries.common import directory, create_store_with_ledger
from invoice_chaser.sources import ledger as stored
from tests.comparing import assert_same_rows, to_multiset
from tests.plans import physical_plan
from tests.rows import DAY, RUN_PARAMS, at, day, entry, make_df, invoice, item

STATE_COLUMNS = ("document", "closed", "receipt_reminders")


def count_rows_on_disk(ledger):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(ledger.path).rglob("*.parquet")
    )


def changes(spark, *rows):
    """Build a DataFrame of ledger changes from (day offset, document, receipt reminder count) tuples."""
    defaults = {"sealed": False, "revision": 0}
    return make_df(
        spark,
        [
            entry(document, count, changed_on=day(offset), **defaults)
            for offset, document, count in rows
        ],
        stored.CHANGES_SCHEMA,
    )


def test_versions_are_visible_only_after_publish_and_invalidate_later_versions(
    spark, store
):
    ledger = store.ledger
    ledger.start(day(0), changes(spark))
    ledger.publish(
        ledger.versions().with_changes(
            changes(spark, (2, "c", 1)), {day(1): [], day(2): []}
        )
    )
    assert ledger.newest_before(day(2)).isEmpty()

    draft = (
        ledger.versions()
        .before(day(1))
        .with_changes(changes(spark, (1, "b", 1)), {day(1): []})
    )
    assert to_multiset(ledger.read(), "document") == to_multiset("c")
    ledger.publish(draft)
    assert ledger.days() == [day(0), day(1)] and to_multiset(
        ledger.read(), "document"
    ) == to_multiset("b")

    ledger.publish(ledger.versions().replayable_from(day(99)))
    assert ledger.days() == [day(1)]
    for read_missing_version in (
        lambda: ledger.newest_before(day(1)),
        lambda: ledger.read(day(0)),
        lambda: ledger.read(revision=1),
    ):
        with pytest.raises(LookupError):
            read_missing_version()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_ten_daily_runs_store_one_base_version_plus_changes(make_inputs):
    idle_entries = [entry(f"old {i}", i % 3, closed=i % 2 == 0) for i in range(500)]
    snapshot_rows = [
        invoice(document, codes, on=offset)
        for offset in range(10)
        for document, codes in (("A", "a..."), ("old 0", "aaa."))
    ]
    inputs = make_inputs(
        notice_ledger=idle_entries,
        invoice_snapshots=snapshot_rows,
        notice_queue=[item(1, "old 1", queued_at=at(10))],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    backlog.catch_up(store, inputs.snapshots, directory(inputs), RUN_PARAMS)
    queue.record_queue(store, inputs.queue)
    reminder_count = 7
    closure_count = 1
    queued_count = 1
    assert (
        count_rows_on_disk(store.ledger)
        == len(idle_entries) + reminder_count + closure_count + queued_count
    )
    for offset in (0, 6, 7, 9):
        reminded_state = to_multiset([("A", offset > 6, min(offset + 1, 7))])
        assert (
            to_multiset(store.ledger.read(day(offset)), *STATE_COLUMNS)
            == to_multiset(inputs.ledger, *STATE_COLUMNS) + reminded_state
        )


def test_read_and_invoice_lookup_do_not_shuffle_ledger(spark, store, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store.ledger.start(DAY, changes(spark, *((0, f"K{i}", 0) for i in range(100))))
    ledger = store.ledger.versions().with_changes(
        changes(spark, (1, "K1", 1), (2, "K1", 2)), {day(1): [], day(2): []}
    )
    keys_df = make_df(
        spark, [("K1",), ("K1",), ("K2",), ("new",), (None,)], "document string"
    )
    assert "Exchange" not in physical_plan(ledger.read())
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", physical_plan(ledger.rows_of(keys_df))
    )
    assert shuffle_inputs and all(
        re.fullmatch(r"document#\d+", columns) for columns in shuffle_inputs
    )
    assert "Bucketed: true" in physical_plan(ledger.rows_of(keys_df))
    assert to_multiset(ledger.rows_of(keys_df), *STATE_COLUMNS) == to_multiset(
        [("K1", False, 2), ("K2", False, 0)]
    )


def test_hot_invoice_is_stored_outside_buckets_and_processed_normally(
    make_inputs, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_INVOICE_ROWS_IN_BUCKET", 3)
    rows = [
        entry(document, 7 * (i == 0), order_ref=str(i))
        for document in ("hot", " ")
        for i in range(40)
    ]
    inputs = make_inputs(
        notice_ledger=[*rows, entry("calm")],
        invoice_snapshots=[invoice("calm"), *[invoice("flood", "e...")] * 9],
        notice_queue=[item(1, "hot")],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.ingest_queue(store, inputs.queue, RUN_PARAMS)
    state_after_run = to_multiset(
        daily.advance_ledger(store, inputs.snapshots, directory(inputs), RUN_PARAMS),
        *STATE_COLUMNS,
    )
    reminded_state = {("hot", True, 8): 1, ("hot", False, 1): 39, ("calm", False, 1): 1}
    assert state_after_run == {
        **reminded_state,
        (None, True, 7): 1,
        (None, False, 0): 39,
        ("flood", True, 0): 81,
    }
    bucket_files = [
        file
        for file in Path(store.ledger.path).rglob("*.parquet")
        if "crowded" not in str(file)
    ]
    assert max(pq.read_metadata(file).num_rows for file in bucket_files) <= 4

    upkeep.compact_stored_ledger(store)
    assert to_multiset(store.ledger.read(), *STATE_COLUMNS) == to_multiset(
        [("hot", True, 8), ("calm", False, 1), ("flood", True, 0)]
    )
    assert to_multiset(store.ledger.read(revision=0), *STATE_COLUMNS) == state_after_run
    row_counts = to_multiset(
        summarize_daily_changes(store.ledger.versions().changes(), day(-1)),
        "document",
        "rows_before",
        "rows_after",
    )
    assert row_counts == to_multiset(
        [("hot", 40, 1), (None, 40, 0), ("calm", 1, 1), ("flood", 0, 1)]
    )


def test_changes_older_than_replay_horizon_are_compacted_into_new_base_version(
    make_inputs, monkeypatch
):
    monkeypatch.setattr(stored, "DAYS_PER_FOLD", 3)
    inputs = make_inputs(
        notice_ledger=[entry("old")],
        invoice_snapshots=[invoice("A", on=offset) for offset in range(6)],
    )
    params = replace(RUN_PARAMS, replay_horizon_days=1)
    store = create_store_with_ledger(inputs, params)
    backlog.catch_up(store, inputs.snapshots, directory(inputs), params)
    assert (
        store.ledger.days()
        == list(store.ledger.versions().folders)
        == [day(3), day(4), day(5)]
    )
    assert store.ledger.versions().changes().count() == 4
    for offset in (3, 4, 5):
        assert to_multiset(
            store.ledger.read(day(offset)), *STATE_COLUMNS
        ) == to_multiset([("old", False, 0), ("A", False, offset + 1)])


def test_report_includes_unchanged_imported_row_on_its_update_date(make_inputs):
    rows = [entry("A", 2, closed=True, updated_at=at(1, 6))]
    inputs = make_inputs(
        notice_ledger=rows,
        invoice_snapshots=[invoice("A", on=offset) for offset in (0, 1)],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    backlog.catch_up(store, inputs.snapshots, directory(inputs), RUN_PARAMS)
    assert to_multiset(
        store.report.read(), "run_date", "route", "receipt_reminders"
    ) == to_multiset([(DAY, 6, 0), (day(1), 1, 2)])
    assert store.ledger.versions().changes().filter(col("changed_on") >= DAY).isEmpty()


def test_ledger_changes_are_summarized_per_day_and_invoice(ask):
    actual = ask(
        runs.ledger_changes,
        notice_ledger=[
            entry("two rows", 6),
            entry("two rows", 1),
            entry(" ", 7),
            entry(" "),
            entry("idle", 1),
        ],
        invoice_snapshots=[
            invoice("two rows"),
            invoice("two rows", on=2),
            invoice("two rows", "aaa.", on=3),
        ],
        notice_queue=[
            item(1, "new", queued_at=at(1)),
            item(2, "new", "....", queued_at=at(3, 9)),
        ],
    )
    expected = [
        (day(0), None, 2, 2, 1, 7, 0, at(-3)),
        (day(0), "two rows", 2, 2, 0, 7, 0, at(0)),
        (day(1), "new", 0, 1, 0, 1, 0, at(1)),
        (day(2), "two rows", 2, 2, 1, 7, 0, at(0)),
        (day(3), "two rows", 2, 2, 1, 7, 0, at(0)),
        (day(3), "new", 1, 2, 1, 1, 0, at(3, 9)),
    ]
    assert_same_rows(actual, expected)
