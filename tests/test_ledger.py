"""Tests for closing, merging and compacting the ledger."""

import re

from invoice_chaser.operators import ledger
from invoice_chaser.operators.notices import deduplicate_queue, filter_notifiable_items
from invoice_chaser.plans import queue, upkeep
from invoice_chaser.plans.loading import import_ledger
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import to_multiset
from tests.plans import physical_plan
from tests.rows import RUN_PARAMS, at, day, entry, invoice, item

STATE_COLUMNS = ("document", "closed", "receipt_reminders", "decision_reminders")


def test_close_ledger_evaluates_each_row_independently(make_inputs):
    inputs = make_inputs(
        notice_ledger=[
            *[entry("under both caps", 6, 2)] * 2,
            entry("exhausted", 7),
            entry("exhausted", 1),
            entry("past the cap", 0, 4),
            entry("settled in cash"),
            entry("settled yesterday"),
            entry(" "),
        ],
        invoice_snapshots=[
            invoice("settled in cash", ["A", " p", ".", "a"], payment_form="Contado"),
            invoice("settled yesterday", "aaa.", on=-1),
            invoice("never notified", "aaa."),
            invoice(None, "aaa."),
        ],
    )
    closed = ledger.close_ledger(inputs.ledger, inputs.snapshots, RUN_PARAMS)
    assert to_multiset(closed.drop("closed")) == to_multiset(
        inputs.ledger.drop("closed")
    )
    assert to_multiset(
        closed.filter("closed"), "document", "receipt_reminders"
    ) == to_multiset([("exhausted", 7), ("past the cap", 0), ("settled in cash", 0)])
    assert to_multiset(
        ledger.get_closed_by_run_day(inputs.ledger, inputs.snapshots, RUN_PARAMS)
    ) == to_multiset(ledger.get_closed_documents(closed))


def test_merge_counts_one_reminder_per_invoice_per_day(make_inputs):
    inputs = make_inputs(
        notice_ledger=[
            entry("known", 2, email="old@example.com"),
            entry("known", closed=True),
            entry("other", 1),
        ],
        notice_queue=[
            item(1, "known", "a...", route=3),
            item(2, "known", "aa..", route=1),
            item(3, "known", "a...", route=5, queued_at=at(1)),
            *[item(4, "new", "aa..")] * 2,
            *[item(5, "new", "e...", route=4)] * 2,
            item(6, "no notice", "ax.."),
            item(7, None),
        ],
    )
    merged = ledger.merge_notices(
        inputs.ledger, filter_notifiable_items(deduplicate_queue(inputs.queue))
    )
    assert to_multiset(
        merged, *STATE_COLUMNS, "route", "email", "updated_at"
    ) == to_multiset(
        [
            ("known", False, 3, 1, 5, None, at(1)),
            ("known", True, 1, 1, 5, None, at(1)),
            ("other", False, 1, 0, 1, None, at(-3)),
            ("new", False, 0, 1, 1, None, at(0)),
            ("new", True, 0, 0, 4, None, at(0)),
        ]
    )


def test_record_queue_is_idempotent(make_inputs, store):
    inputs = make_inputs(
        notice_ledger=[entry("A", 1)], notice_queue=[item(1, "A"), item(2, "B", "....")]
    )
    import_ledger(store, inputs.ledger, day(-1))
    for _ in range(2):
        assert to_multiset(
            queue.record_queue(store, inputs.queue), *STATE_COLUMNS
        ) == to_multiset([("A", False, 2, 0), ("B", True, 0, 0)])


def test_append_only_ledger_appends_each_item_once_without_rewriting_files(
    spark, make_inputs, tmp_path
):
    inputs = make_inputs(
        notice_ledger=[entry("A", 5)],
        notice_queue=[item(1, "A"), item(2, "A"), item(3, "A", "aa..")],
    )
    queue.AppendOnlyLedger(spark, str(tmp_path), inputs.ledger).record(
        inputs.queue.filter("item_id < 3")
    )
    reopened = queue.AppendOnlyLedger(spark, str(tmp_path), inputs.ledger)
    files_before = set(reopened.read().inputFiles())
    reopened.record(inputs.queue)
    assert to_multiset(
        reopened.read(), "receipt_reminders", "decision_reminders"
    ) == to_multiset([(5, 0), (1, 0), (1, 0), (0, 1)])
    assert files_before < set(reopened.read().inputFiles())


def test_live_ledger_read_avoids_redundant_joins(
    spark, make_inputs, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = make_inputs(
        notice_ledger=[entry("A", 1), entry("A", 1), entry("idle"), entry(" ")],
        notice_queue=[item(1, "A"), item(2, "new", "aa.."), item(3, "new", "e...")],
    )
    live_ledger = queue.LiveLedger(spark, str(tmp_path), inputs.ledger)
    live_ledger.record(inputs.queue)
    ledger_df = live_ledger.read()
    unchanged = [("idle", False, 0, 0), (None, False, 0, 0)]
    notified = [
        ("A", False, 2, 0),
        ("A", False, 2, 0),
        ("new", False, 0, 1),
        ("new", True, 0, 0),
    ]
    assert len(re.findall(r"\) SortMergeJoin", physical_plan(ledger_df))) == 3
    assert to_multiset(ledger_df, *STATE_COLUMNS) == to_multiset(unchanged + notified)


def test_compaction_preserves_previous_revision_and_is_idempotent(
    spark, knotty_dir, store
):
    original = InputFolder(spark, knotty_dir).ledger
    import_ledger(store, original, day(-1))
    compacted = upkeep.compact_stored_ledger(store).drop("source_rows")
    assert to_multiset(store.ledger.read(revision=0)) == to_multiset(original)
    assert to_multiset(store.ledger.newest_before(day(0))) == to_multiset(compacted)
    assert to_multiset(
        ledger.compact_ledger(compacted).drop("source_rows")
    ) == to_multiset(compacted)
    assert to_multiset(ledger.get_closed_documents(compacted)) == to_multiset(
        ledger.get_closed_documents(original)
    )
