"""Test retraction of reminders already counted by runs, and that closures persist across ledger rebuilds."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from invoice_chaser.cli import main
from invoice_chaser.operators.days import collect_distinct_days, filter_by_days
from invoice_chaser.operators.ledger import filter_by_documents
from invoice_chaser.plans import backlog, daily, loading, queue, replay, upkeep
from invoice_chaser.plans.deliveries import counted_bounces, reconcile_deliveries
from invoice_chaser.plans.passes import RunInputs, PassRunner
from invoice_chaser.queries import runs
from invoice_chaser.queries.common import directory, create_store_with_ledger
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import assert_same_rows, to_multiset, dump_store
from tests.plans import physical_plan
from tests.rows import DAY, RUN_PARAMS, at, day, entry, event, invoice, item

STATE_COLUMNS = ("document", "closed", "receipt_reminders")
LATE_EVENING_PARAMS = replace(RUN_PARAMS, run_ts=at(9, 23))


def make_run_inputs(inputs):
    return RunInputs(
        inputs.snapshots, collect_distinct_days(inputs.snapshots), directory(inputs)
    )


def build_processed_store(inputs, items, snapshots, params=RUN_PARAMS):
    store = create_store_with_ledger(inputs, params)
    queue.ingest_queue(store, items, params)
    backlog.catch_up(store, snapshots, directory(inputs), params)
    return store


@pytest.fixture
def capped_by_a_bounce(make_inputs):
    """Queue invoice A's seventh reminder between two runs, with a bounce and a later delivery in the delivery log."""
    inputs = make_inputs(
        notice_ledger=[entry("A", 5)],
        invoice_snapshots=[
            invoice(document, on=offset) for document in "AB" for offset in (0, 2, 3)
        ],
        notice_queue=[item(1, "A", queued_at=at(1))],
        delivery_log=[event(1, 1, "bounced", on=3), event(2, 1, "delivered", on=4)],
    )
    store = build_processed_store(
        inputs, inputs.queue, filter_by_days(inputs.snapshots, [day(0), day(2)])
    )
    assert to_multiset(store.ledger.read(), *STATE_COLUMNS) == to_multiset(
        [("A", True, 7), ("B", False, 2)]
    )
    return inputs, store, inputs.delivery_log.filter("event_id = 1")


def get_run_reminder_days(store, document):
    return collect_distinct_days(
        store.outbox.read().filter(
            col("item_id").isNull() & (col("document") == document)
        )
    )


def test_late_bounce_reopens_invoice_atomically_and_idempotently(
    capped_by_a_bounce, monkeypatch
):
    inputs, store, bounce = capped_by_a_bounce
    initial_state = dump_store(store, "journal", "delivery_quarantine")
    initial_files = set(store.outbox.read().inputFiles())

    def fail_publish(draft):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store.ledger, "publish", fail_publish)
        reconcile_deliveries(
            store, bounce, LATE_EVENING_PARAMS, make_run_inputs(inputs)
        )
    assert sorted(map(repr, store.ledger.read().collect())) == initial_state["ledger"]

    reconcile_deliveries(store, bounce, LATE_EVENING_PARAMS, make_run_inputs(inputs))
    assert to_multiset(
        store.ledger.read(), *STATE_COLUMNS, "updated_at"
    ) == to_multiset([("A", False, 7, at(2)), ("B", False, 2, at(2))])
    assert to_multiset(store.ledger.read(day(1)), *STATE_COLUMNS) == to_multiset(
        [("A", False, 6), ("B", False, 1)]
    )
    assert to_multiset(store.outbox.read([day(2)]), "document") == to_multiset("AB")
    assert initial_files < set(store.outbox.read().inputFiles())

    last_change = store.ledger.last_change()
    for log in (bounce.union(bounce), bounce.limit(0)):
        reconcile_deliveries(store, log, LATE_EVENING_PARAMS, make_run_inputs(inputs))
    assert store.ledger.last_change() == last_change and to_multiset(
        store.journal.retracted(), "item_id"
    ) == to_multiset([(1,)])

    reconcile_deliveries(
        store, inputs.delivery_log, LATE_EVENING_PARAMS, make_run_inputs(inputs)
    )
    assert dump_store(store, "journal", "delivery_quarantine") == initial_state
    assert to_multiset(store.journal.read(), "entry") == to_multiset(
        [("queued",), ("retracted",), ("reinstated",)]
    )


def test_retraction_is_deferred_until_next_run_with_snapshots(capped_by_a_bounce):
    inputs, store, bounce = capped_by_a_bounce
    reconcile_deliveries(store, bounce, RUN_PARAMS)
    assert get_run_reminder_days(store, "A") == [day(0)]
    assert to_multiset(
        counted_bounces(store, RUN_PARAMS), "item_id", "closed", "at_cap"
    ) == to_multiset([(1, True, True)])
    ledger = daily.advance_ledger(
        store, inputs.snapshots, directory(inputs), RUN_PARAMS.on(day(3))
    )
    assert get_run_reminder_days(store, "A") == [day(0), day(2)]
    assert to_multiset(ledger, *STATE_COLUMNS, "updated_at") == to_multiset(
        [("A", True, 7, at(2)), ("B", False, 3, at(3))]
    )
    assert counted_bounces(store, RUN_PARAMS).isEmpty()


def test_bounce_past_replay_horizon_is_reported_and_not_double_counted_on_delivery(
    make_inputs, tmp_path
):
    bounces = [event(item_id, item_id, "bounced", on=3) for item_id in (1, 2)]
    inputs = make_inputs(
        notice_queue=[
            item(item_id, document, queued_at=at(item_id - 1))
            for item_id, document in enumerate("ABC", 1)
        ],
        delivery_log=bounces
        + [event(item_id + 2, item_id, "delivered", on=4) for item_id in (1, 2)],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue)

    def reconcile(log, replayable_from):
        store.ledger.publish(store.ledger.versions().replayable_from(replayable_from))
        reconcile_deliveries(store, log, RUN_PARAMS)
        return to_multiset(store.ledger.read(), "document", "receipt_reminders")

    assert reconcile(
        inputs.delivery_log.filter("outcome = 'bounced'"), day(1)
    ) == to_multiset([("A", 1), ("C", 1)])
    main(
        [
            "counted-bounces",
            f"--store={store.root}",
            f"--at={RUN_PARAMS.run_ts}",
            f"--output={tmp_path}/counted",
        ]
    )
    report = store.spark.read.parquet(f"{tmp_path}/counted")
    assert to_multiset(
        report, "item_id", "run_date", *STATE_COLUMNS, "at_cap"
    ) == to_multiset([(1, DAY, "A", False, 1, False)])

    assert reconcile(inputs.delivery_log, day(2)) == to_multiset(
        [("A", 1), ("B", 1), ("C", 1)]
    )
    assert counted_bounces(store, RUN_PARAMS).isEmpty()


def test_reconciled_tables_match_fresh_run_without_bounced_items(spark, knotty_dir):
    inputs = InputFolder(spark, knotty_dir)
    params = replace(RUN_PARAMS, receipt_cap=2, decision_cap=1)
    store = build_processed_store(inputs, inputs.queue, inputs.snapshots, params)
    initial_worklists = to_multiset(store.worklist.read())
    reconcile_deliveries(store, inputs.delivery_log, params, make_run_inputs(inputs))
    retracted_ids = store.journal.retracted().select("item_id")
    expected_store = build_processed_store(
        inputs,
        inputs.queue.join(retracted_ids, "item_id", "left_anti"),
        inputs.snapshots,
        params,
    )

    assert to_multiset(store.worklist.read()) != initial_worklists
    tables_with_queue_rows = ("journal", "delivery_quarantine", "outbox")
    assert dump_store(store, *tables_with_queue_rows) == dump_store(
        expected_store, *tables_with_queue_rows
    )
    expected_outbox = expected_store.outbox.read()
    assert to_multiset(
        store.outbox.read().join(retracted_ids, "item_id", "left_anti"),
        *expected_outbox.columns,
    ) == to_multiset(expected_outbox)
    assert to_multiset(store.ledger.versions().changes()) == to_multiset(
        expected_store.ledger.versions().changes()
    )


@pytest.mark.parametrize("few", [True, False])
def test_replay_uses_broadcast_join_for_few_invoices_and_shuffle_join_for_many(
    make_inputs, configure, monkeypatch, few
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    if not few:
        monkeypatch.setattr(replay, "MAX_BROADCAST_BYTES", 1)
    inputs = make_inputs(notice_queue=[item(1, "A"), item(2, "B")])
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue.filter("item_id = 1"))
    captured_plans = []
    original_passes = PassRunner.passes

    def spy_on_passes(runner, *args, **kwargs):
        captured_plans.append(
            runner.only
            and physical_plan(filter_by_documents(inputs.queue, runner.only))
        )
        return original_passes(runner, *args, **kwargs)

    monkeypatch.setattr(PassRunner, "passes", spy_on_passes)
    assert to_multiset(
        queue.record_queue(store, inputs.queue), *STATE_COLUMNS
    ) == to_multiset([("A", False, 1), ("B", False, 1)])
    assert ("hashpartitioning" not in captured_plans[0]) == few


def test_closures_and_compactions_are_replayed_unless_dependent_on_retracted_item(
    make_inputs,
):
    inputs = make_inputs(
        notice_ledger=[
            entry("capped", 6),
            entry("split", 1, updated_at=at(-9)),
            entry("split", 1),
        ],
        invoice_snapshots=[
            invoice(document, "aaa.") for document in ("settled", "late", "vanishes")
        ],
        notice_queue=[
            item(1, "settled"),
            item(2, "capped"),
            item(3, "vanishes"),
            item(4, "late"),
        ],
        delivery_log=[
            event(1, 1, "delivered"),
            event(2, 2, "bounced"),
            event(3, 3, "bounced"),
        ],
    )
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    queue.record_queue(store, inputs.queue.filter("item_id < 4"))
    upkeep.close_stored_ledger(store, inputs.snapshots, RUN_PARAMS)
    upkeep.compact_stored_ledger(store)
    unchanged_rows = [("settled", True, 1), ("split", False, 2)]
    reconcile_deliveries(store, inputs.delivery_log.filter("event_id = 1"), RUN_PARAMS)
    assert to_multiset(store.ledger.read(), *STATE_COLUMNS) == to_multiset(
        [*unchanged_rows, ("capped", True, 7), ("vanishes", True, 1)]
    )

    reconcile_deliveries(store, inputs.delivery_log, RUN_PARAMS)
    expected = to_multiset([*unchanged_rows, ("capped", False, 6), ("late", True, 1)])
    assert (
        to_multiset(queue.record_queue(store, inputs.queue), *STATE_COLUMNS) == expected
    )
    assert (
        to_multiset(
            daily.advance_ledger(
                store, inputs.snapshots.limit(0), directory(inputs), RUN_PARAMS
            ),
            *STATE_COLUMNS,
        )
        == expected
    )
    assert ("settled", False, 1) in to_multiset(
        store.ledger.read(DAY, revision=0), *STATE_COLUMNS
    )


def test_replay_preserves_order_of_closure_between_two_runs(make_inputs):
    inputs = make_inputs(
        invoice_snapshots=[invoice("A", on=offset) for offset in (0, 1)]
    )
    settled_inputs = make_inputs(invoice_snapshots=[invoice("A", "aaa.")])
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    daily.advance_ledger(store, inputs.snapshots, directory(inputs), RUN_PARAMS)
    upkeep.close_stored_ledger(store, settled_inputs.snapshots, RUN_PARAMS)
    ledger = backlog.catch_up(
        store,
        loading.import_snapshots(store, inputs.snapshots),
        directory(inputs),
        RUN_PARAMS,
    )
    assert to_multiset(ledger, *STATE_COLUMNS) == to_multiset(
        [("A", True, 1)]
    ) and get_run_reminder_days(store, "A") == [DAY]


def test_reports_invoice_state_before_and_after_reconciliation(ask):
    actual = ask(
        runs.retract_late_bounces,
        notice_ledger=[
            entry("resumed", 5),
            entry("closed", 1, closed=True),
            entry("last closing", 6),
            entry("other"),
        ],
        invoice_snapshots=[invoice("resumed", on=offset) for offset in (0, 2)],
        notice_queue=[
            item(1, "resumed", queued_at=at(1)),
            item(2, "resumed", queued_at=at(1, 9)),
            item(3, "closed"),
            item(4, "last closing", queued_at=at(5)),
            item(5, "vanishes", "aa.."),
        ],
        delivery_log=[event(item_id, item_id, "bounced") for item_id in (1, 3, 4, 5)],
    )
    expected = [
        ("resumed", 2, 7, 7, 0, 0, True, True, day(2)),
        ("closed", 1, 2, 1, 0, 0, True, True, None),
        ("last closing", 1, 7, 6, 0, 0, True, False, None),
        ("vanishes", 1, 0, 0, 1, 0, False, False, None),
        ("other", 0, 0, 0, 0, 0, False, False, None),
    ]
    assert_same_rows(actual, expected)
