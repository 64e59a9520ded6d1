"""Tests for snapshot ingestion: a batch is scanned once and each row is stored or quarantined exactly once."""

import pytest

from invoice_chaser.codes import RejectionReason
from invoice_chaser.plans.intake import Batch, ingest_snapshots
from invoice_chaser.queries.common import create_store_with_ledger
from tests.comparing import to_multiset
from tests.rows import DAY, RUN_PARAMS, day, invoice


@pytest.fixture
def inputs(make_inputs):
    rows = [
        invoice("A"),
        invoice("A"),
        invoice("B", on=2),
        invoice("old", on=-1),
        invoice("C", inserted_at=None),
    ]
    return make_inputs(invoice_snapshots=rows)


def assert_rows_stored_or_quarantined(store):
    assert to_multiset(store.snapshots.read(), "run_date", "document") == to_multiset(
        [(DAY, "A"), (DAY, "A"), (day(2), "B")]
    )
    quarantined = [
        (day(2), "old", RejectionReason.NO_EARLIER_LEDGER),
        (day(2), "C", RejectionReason.UNDATED),
    ]
    assert to_multiset(
        store.late_quarantine.read(), "set_aside_on", "document", "reason"
    ) == to_multiset(quarantined)


def test_batch_is_scanned_once(spark, inputs):
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    ingest_snapshots(
        store,
        inputs.snapshots.mapInArrow(count_rows, inputs.snapshots.schema),
        Batch("feed", 0),
    )
    assert_rows_stored_or_quarantined(store)
    assert rows_read.value == 5


def test_retry_after_partial_commit_does_not_duplicate_quarantined_rows(
    inputs, monkeypatch
):
    store = create_store_with_ledger(inputs, RUN_PARAMS)

    def fail_commit(**kwargs):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store.snapshots, "commit", fail_commit)
        ingest_snapshots(store, inputs.snapshots, Batch("feed", 0))
    ingest_snapshots(store, inputs.snapshots, Batch("feed", 0))
    assert_rows_stored_or_quarantined(store)
