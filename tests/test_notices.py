"""Tests for messages and alerts, whose text and keys are not covered by the reference SQL."""

from dataclasses import replace

from invoice_chaser.operators.notices import MESSAGE_KEY_COLUMNS
from invoice_chaser.plans import queue
from invoice_chaser.queries import mail, sql, steps
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import RUN_PARAMS, at, item


def test_outbox_addresses_every_notice_with_one_key_per_distinct_message(
    spark, knotty_dir
):
    outbox = mail.write_outbox(spark, knotty_dir)
    assert_matches_sql(
        outbox.drop("message_key", "subject", "body"),
        knotty_dir,
        sql.statement("addressed_notices"),
    )
    key_counts = to_multiset(outbox, *MESSAGE_KEY_COLUMNS, "message_key")
    assert (
        len(key_counts)
        == len(to_multiset(outbox, *MESSAGE_KEY_COLUMNS))
        == len(to_multiset(outbox, "message_key"))
        < outbox.count()
    )
    assert (
        len(to_multiset(outbox, "kind", "subject"))
        == len(to_multiset(outbox, "subject"))
        == 5
    )
    assert all(row.document in row.body for row in outbox.collect())


def test_alerts_match_lookup_misses_exactly(spark, knotty_dir):
    alerts = steps.lookup_miss_alerts(spark, knotty_dir)
    assert_matches_sql(
        alerts.drop("subject", "body"), knotty_dir, sql.statement("lookup_misses")
    )


def test_manual_notice_includes_non_null_fields_and_can_be_redirected(
    make_inputs, store
):
    unknown_status_item = item(
        1, "A7", ["q1", None, "q3", "q4"], order_ref="OC 9", email="a@example.com"
    )
    inputs = make_inputs(notice_queue=[unknown_status_item])
    message = queue.write_outbox(
        store, inputs.queue, replace(RUN_PARAMS, redirect_to="trial@example.com")
    ).first()
    assert (message.kind, message.recipient) == ("manual", "trial@example.com")
    assert all(part in message.body for part in ("A7", "OC 9", "q1", "q3", "q4"))
    assert "null" not in message.body


def test_rerun_overwrites_date_partition_even_with_no_notices(make_inputs, store):
    initial_inputs = make_inputs(
        notice_queue=[item(1, "A"), item(2, "B", queued_at=at(1))]
    )
    rerun_inputs = make_inputs(notice_queue=[item(1, "A", "ax..")])
    for inputs in (initial_inputs, rerun_inputs):
        queue.write_outbox(store, inputs.queue, RUN_PARAMS)
        queue.write_audit(store, inputs.queue)
    assert to_multiset(store.outbox.read(), "document") == to_multiset([("B",)])
    assert to_multiset(store.audit.read(), "document", "outcome") == to_multiset(
        [("A", "skipped"), ("B", "receipt_reminder")]
    )
