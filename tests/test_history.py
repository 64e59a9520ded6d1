"""Tests for incremental updates to the status history."""

from pyspark.sql.functions import col

from invoice_chaser.plans import loading
from invoice_chaser.plans.upkeep import update_status_history
from invoice_chaser.queries import sql
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import DAY, RUN_PARAMS, day, exported, invoice


def test_history_is_retained_after_source_snapshots_expire(spark, knotty_dir, store):
    snapshots = InputFolder(spark, knotty_dir).snapshots
    update_status_history(store, snapshots.filter(col("run_date") <= day(0)))
    history = update_status_history(store, snapshots.filter(col("run_date") >= day(-4)))
    assert_matches_sql(history, knotty_dir, sql.statement("status_history"))


def test_history_includes_expired_days_and_reflects_reloaded_day(make_inputs, store):
    rows = [
        *(invoice("A", on=offset) for offset in range(4)),
        invoice("withdrawn", on=2),
    ]
    reloaded = [exported(invoice("A", "aaa.")), exported(invoice("B"))]
    inputs = make_inputs(invoice_snapshots=rows, invoice_export=reloaded)
    loading.import_snapshots(store, inputs.snapshots)
    loading.expire_snapshots(store, RUN_PARAMS.on(day(32)))
    assert store.snapshots.days() == [day(2), day(3)]
    update_status_history(store, store.snapshots.read())

    loading.ingest_export(store, inputs.export, RUN_PARAMS.on(day(2)))
    history = update_status_history(store, store.snapshots.read())
    assert to_multiset(
        history, "document", "valid_from", "valid_to", "last_seen", "days_seen", "stage"
    ) == to_multiset(
        [
            ("A", DAY, day(2), day(1), 2, "awaiting_receipt"),
            ("A", day(2), day(3), day(2), 1, "settled"),
            ("A", day(3), None, day(3), 1, "awaiting_receipt"),
            ("B", day(2), None, day(2), 1, "awaiting_receipt"),
        ]
    )
