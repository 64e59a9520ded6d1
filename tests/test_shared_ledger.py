"""Tests for the ledger shared by daily runs and the queue: out-of-order batches, late data and error cases."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from invoice_chaser.plans import backlog, daily, loading, queue, trail
from invoice_chaser.plans.deliveries import reconcile_deliveries
from invoice_chaser.plans.progress import UnfinishedDayError
from invoice_chaser.queries import runs
from invoice_chaser.queries.common import directory, create_store_with_ledger
from tests.comparing import assert_same_rows, to_multiset
from tests.rows import (
    DAY,
    FALLBACK_EMAIL,
    RUN_PARAMS,
    at,
    day,
    entry,
    event,
    exported,
    invoice,
    item,
    listing,
    order,
)

STATE_COLUMNS = (
    "document",
    "closed",
    "receipt_reminders",
    "decision_reminders",
    "updated_at",
)


def test_overlapping_out_of_order_batches_match_single_batch(make_inputs):
    notices_by_id = {
        1: ("A", at(0)),
        2: ("B", at(1)),
        3: ("C", at(1)),
        4: ("D", at(2)),
        5: ("A", at(-1)),
        6: ("B", at(1, 9)),
    }
    items = [
        item(item_id, document, queued_at=queued_at)
        for item_id, (document, queued_at) in notices_by_id.items()
    ]
    items += [
        item(0, "D", "...."),
        item(7, "E", queued_at=datetime(1, 1, 1)),
        item(8, "E", queued_at=datetime.max),
    ]
    inputs = make_inputs(notice_queue=items)
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue.filter("item_id <= 2"))
    queue.record_queue(store, inputs.queue.filter("item_id IN (2, 4)"))
    expected = [
        ("A", False, 2, 0, at(0)),
        ("B", False, 1, 0, at(1)),
        ("C", False, 1, 0, at(1)),
    ]
    expected += [
        ("D", True, 0, 0, at(0)),
        ("D", False, 1, 0, at(2)),
        ("E", False, 2, 0, datetime.max),
    ]
    for _ in range(2):
        assert to_multiset(
            queue.record_queue(store, inputs.queue), *STATE_COLUMNS
        ) == to_multiset(expected)
    assert store.ledger.days()[-1] == date.max


def test_queued_notices_count_toward_reminder_caps_and_affect_later_runs(
    spark, make_inputs
):
    inputs = make_inputs(
        invoice_snapshots=[
            invoice(document, on=offset)
            for document in ("capped", "manual", "both")
            for offset in (0, 2)
        ],
        notice_ledger=[
            entry("capped", 5),
            entry("weekend", 6),
            entry("absent", 6),
            entry("early", 6),
        ],
        notice_queue=[
            item(1, "capped", queued_at=at(1)),
            item(2, "manual", "....", queued_at=at(-2)),
            item(3, "manual", queued_at=at(2, 12)),
            item(4, "both", "aa..", queued_at=at(0, 23)),
            item(5, "weekend", queued_at=at(0)),
            item(6, "weekend", queued_at=at(1)),
            item(7, "absent", queued_at=at(3)),
            item(8, "early", queued_at=at(-2)),
        ],
    )
    expected = [
        ("capped", True, 7, 0, at(1)),
        ("manual", True, 0, 0, at(-2)),
        ("manual", False, 1, 0, at(2, 12)),
        ("both", False, 1, 1, at(2)),
        ("weekend", True, 8, 0, at(1)),
        ("absent", False, 7, 0, at(3)),
        ("early", True, 7, 0, at(-2)),
    ]
    assert to_multiset(
        runs.shared_ledger_runs(spark, inputs.folder), *STATE_COLUMNS
    ) == to_multiset(expected)

    store = create_store_with_ledger(inputs, RUN_PARAMS)
    snapshots_df = loading.import_snapshots(store, inputs.snapshots)
    queue.ingest_queue(store, inputs.queue.filter("item_id != 4"), RUN_PARAMS)
    daily.advance_ledger(store, snapshots_df, directory(inputs), RUN_PARAMS)
    queue.ingest_queue(store, inputs.queue, RUN_PARAMS)
    after_late_notice_df = daily.advance_ledger(
        store, snapshots_df, directory(inputs), RUN_PARAMS.on(day(2))
    )
    assert to_multiset(expected) - to_multiset(
        after_late_notice_df, *STATE_COLUMNS
    ) == to_multiset([("absent", False, 7, 0, at(3))])
    assert to_multiset(
        backlog.catch_up(store, snapshots_df, directory(inputs), RUN_PARAMS.on(day(2))),
        *STATE_COLUMNS,
    ) == to_multiset(expected)
    assert ("weekend", False, 8, 0, at(1)) in to_multiset(
        store.ledger.read(day(1)), *STATE_COLUMNS
    )
    expected_messages = [(None, "capped"), (None, "both"), (4, "both"), (5, "weekend")]
    assert to_multiset(store.outbox.read([DAY]), "item_id", "document") == to_multiset(
        expected_messages
    )


def test_late_conflicting_notice_on_day_without_run_counts_once(make_inputs):
    inputs = make_inputs(notice_queue=[item(1, "A", route=3), item(2, "A", "aa..")])
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue.filter("item_id = 1"))
    store.journal.add(inputs.queue)
    ledger_df = daily.advance_ledger(
        store, inputs.snapshots, directory(inputs), RUN_PARAMS.on(day(1))
    )
    assert to_multiset(ledger_df, *STATE_COLUMNS) == to_multiset(
        [("A", False, 0, 1, at(0))]
    )


def test_earlier_day_is_backfilled_or_rejected_and_expired_snapshot_blocks_corrections(
    make_inputs,
):
    rows = [
        invoice("first", "e..."),
        invoice("second", "e...", on=1),
        invoice("third", on=2),
    ]
    inputs = make_inputs(
        invoice_snapshots=rows, invoice_export=[exported(invoice("first"))]
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    lookup_tables = directory(inputs)
    for job in (backlog.catch_up, daily.advance_ledger):
        with pytest.raises(UnfinishedDayError, match=str(DAY)):
            job(store, inputs.snapshots, lookup_tables, RUN_PARAMS.on(day(1)))

    backlog.catch_up(
        store, inputs.snapshots.filter(col("run_date") > DAY), lookup_tables, RUN_PARAMS
    )
    with pytest.raises(LookupError, match="gone"):
        backlog.catch_up(
            store,
            inputs.snapshots.filter(col("run_date") == DAY),
            lookup_tables,
            RUN_PARAMS,
        )
    ledger_df = backlog.catch_up(
        store,
        loading.import_snapshots(store, inputs.snapshots),
        lookup_tables,
        RUN_PARAMS,
    )
    assert to_multiset(ledger_df, "document", "closed") == to_multiset(
        [("first", True), ("second", True), ("third", False)]
    )

    loading.expire_snapshots(store, RUN_PARAMS.on(day(32)))
    versions_before = store.snapshots.last_change(), store.ledger.last_change()
    with pytest.raises(LookupError, match=f"{day(1)} is gone"):
        backlog.correct_day(store, inputs.export, lookup_tables, RUN_PARAMS, RUN_PARAMS)
    assert (
        store.snapshots.last_change(),
        store.ledger.last_change(),
    ) == versions_before


def test_replay_can_span_more_days_than_replay_horizon(ask):
    rows = [invoice("A", on=offset) for offset in (0, 1, 32)]
    actual = ask(
        runs.replay_corrected_day,
        invoice_snapshots=rows,
        invoice_export=[exported(invoice("A", "e..."))],
    )
    withdrawn_notices = [
        (day(offset), "A", "receipt_reminder", 1, 0) for offset in (0, 1, 32)
    ]
    assert_same_rows(actual, [(DAY, "A", "ack_error", 0, 1), *withdrawn_notices])


def test_catch_up_records_audit_trail_and_step_counts(make_inputs):
    rows = [invoice("A", order_ref="111111", on=offset) for offset in (0, 1)]
    rows += [
        invoice("B", "ee.."),
        invoice("C"),
        invoice("D", supplier_id="901"),
        invoice("E", supplier_id=None),
    ]
    inputs = make_inputs(
        invoice_snapshots=[
            *rows,
            invoice("C", "e...", "other"),
            invoice("paid", "aaa."),
            invoice(None),
        ],
        notice_ledger=[entry("A", 6)],
        purchase_orders=[order("111111", "01"), order("111111", "02")],
        exception_suppliers=[listing("901", "desk@example.com")],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    backlog.catch_up(store, inputs.snapshots, directory(inputs), RUN_PARAMS)
    assert to_multiset(trail.build_invoice_trail(store)) == to_multiset(
        [
            (DAY, "A", False, 1, 0, 0, 2, 0, 0, 2, "1"),
            (DAY, "B", False, 0, 0, 2, 0, 0, 0, 2, "4"),
            (DAY, "C", False, 1, 0, 1, 0, 2, 0, 2, "3,4"),
            (DAY, "D", False, 0, 1, 0, 0, 0, 0, 1, "2"),
            (DAY, "E", False, 1, 0, 0, 0, 0, 1, 1, "5"),
            (day(1), "A", True, 0, 0, 0, 0, 0, 0, 0, None),
        ]
    )
    totals_df = store.step_counts.read().groupBy("run_date", "step").sum("row_count")
    expected_counts = {
        "routed": 7,
        "order_matches": 2,
        "supplier_matches": 2,
        "misses": 1,
        "worklist": 8,
    }
    assert to_multiset(totals_df) == to_multiset(
        (DAY, *step_count) for step_count in expected_counts.items()
    )


def test_bounced_reminder_is_reverted_once_and_restored_if_delivered(make_inputs):
    items = [
        item(1, "A"),
        item(2, "A", "aa..", route=3),
        item(3, "B"),
        item(4, "C", "...."),
        item(5, "D"),
    ]
    events = [
        event(1, 1, "delivered"),
        event(2, 1, "bounced"),
        event(3, 3, "bounced"),
        event(4, 4, "bounced"),
    ]
    events += [
        event(5, 5, "bounced"),
        event(6, 5, "deferred", "b@example.com", on=1),
        event(7, 99, "bounced"),
    ]
    events += [event(8, 2, "lost"), event(9, 3, "delivered", on=2)]
    inputs = make_inputs(
        notice_queue=items, delivery_log=events, notice_ledger=[entry("A", 2)]
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue)
    expected = [
        (DAY, "A", "receipt_reminder", FALLBACK_EMAIL, "bounced", at(0), 2, 1),
        (DAY, "A", "decision_reminder", FALLBACK_EMAIL, "unlogged", None, 2, 1),
        (DAY, "C", "manual", FALLBACK_EMAIL, "bounced", at(0), 0, 0),
        (DAY, "D", "receipt_reminder", FALLBACK_EMAIL, "deferred", at(1), 1, 0),
        (DAY, "B", "receipt_reminder", FALLBACK_EMAIL, "bounced", at(0), 0, 0),
    ]
    assert to_multiset(
        reconcile_deliveries(
            store, inputs.delivery_log.filter("event_id < 9"), RUN_PARAMS
        )
    ) == to_multiset(expected)
    assert to_multiset(
        reconcile_deliveries(store, inputs.delivery_log, RUN_PARAMS)
    ) == to_multiset(expected[:-1])
    assert ("B", False, 1, 0, at(0)) in to_multiset(store.ledger.read(), *STATE_COLUMNS)
    assert to_multiset(store.delivery_quarantine.read(), "event_id") == to_multiset(
        [(7,), (8,)]
    )
