"""Tests that streaming jobs match batch results regardless of arrival order, batching or crashes."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from invoice_chaser.analytics.follow_up import count_notices
from invoice_chaser.codes import RejectionReason
from invoice_chaser.operators.notices import MESSAGE_KEY_COLUMNS
from invoice_chaser.plans.backlog import catch_up
from invoice_chaser.plans.loading import expire_snapshots, import_snapshots
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.plans.queue import LiveLedger
from invoice_chaser.queries import mail, sql, streams
from invoice_chaser.queries.common import directory, create_store_with_ledger
from invoice_chaser.sources.inputs import InputFolder
from invoice_chaser.streaming import runs
from invoice_chaser.streaming.arrivals import (
    StreamRun,
    read_item_stream,
    read_order_stream,
    read_snapshot_stream,
)
from invoice_chaser.streaming.invoices import (
    CurrentInvoices,
    OverdueAlerts,
    StageCounts,
)
from invoice_chaser.streaming.order_matches import OrderMatches
from tests import knotty
from tests.comparing import assert_matches_sql, to_multiset
from tests.rows import (
    DAY,
    INPUT_SCHEMAS,
    RUN_PARAMS,
    make_arrow_table,
    at,
    day,
    entry,
    invoice,
    item,
)

TABLES = knotty.generate_tables()


class CrashingStreamRunner(StreamRun):
    """A runner that fails after writing its first micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream_df, process_batch, mode="append"):
        def process_batch_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise OSError("power cut")

        return super().start(stream_df, process_batch_and_crash, mode)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new file in a table's source directory and returns the directory."""
    file_ids = count()

    def write_source_file(table_name, rows):
        source_dir = tmp_path / table_name
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, INPUT_SCHEMAS[table_name]),
            source_dir / f"{next(file_ids)}.parquet",
        )
        return str(source_dir)

    return write_source_file


@pytest.fixture
def crash_and_resume(tmp_path):
    """Provide a function that crashes a job on input part 0, then restarts it from its checkpoint with part 1."""

    def run_with_restart(start_query):
        checkpoint_dir = str(tmp_path / "progress")
        with pytest.raises(StreamingQueryException, match="power cut"):
            start_query(0, CrashingStreamRunner(checkpoint_dir)).awaitTermination()
        start_query(1, StreamRun(checkpoint_dir)).awaitTermination()

    return run_with_restart


def get_overlapping_half(table_name, part):
    """Return one of two overlapping slices. Rows are in random order, so part 1 has many late and duplicate rows."""
    rows = TABLES[table_name]
    return rows[len(rows) // 3 :] if part else rows[: len(rows) // 2]


@pytest.mark.parametrize(
    ("table_type", "settings", "statement"),
    [
        (CurrentInvoices, [], "stream_current_invoices"),
        (StageCounts, [], "stream_stage_counts"),
        (OverdueAlerts, [RUN_PARAMS], "stream_overdue_alerts"),
    ],
)
def test_invoice_tables_match_batch_after_restart(
    spark,
    knotty_dir,
    tmp_path,
    deliver,
    crash_and_resume,
    table_type,
    settings,
    statement,
):
    def start_query(part, runner):
        source_dir = deliver(
            "invoice_snapshots", get_overlapping_half("invoice_snapshots", part)
        )
        return table_type(spark, f"{tmp_path}/table").follow(
            read_snapshot_stream(spark, source_dir), *settings, runner
        )

    crash_and_resume(start_query)
    assert_matches_sql(
        table_type(spark, f"{tmp_path}/table").read(),
        knotty_dir,
        sql.statement(statement),
    )


def test_order_matches_equal_batch_after_restart(
    spark, knotty_dir, tmp_path, deliver, crash_and_resume
):
    table = OrderMatches(spark, f"{tmp_path}/table")

    def start_query(part, runner):
        invoices_dir = deliver(
            "invoice_snapshots", get_overlapping_half("invoice_snapshots", part)
        )
        orders_dir = deliver(
            "purchase_orders", get_overlapping_half("purchase_orders", part)
        )
        return table.follow(
            read_snapshot_stream(spark, invoices_dir),
            read_order_stream(spark, orders_dir),
            runner,
        )

    crash_and_resume(start_query)
    assert_matches_sql(table.read(), knotty_dir, sql.statement("stream_order_matches"))


def test_micro_batch_between_compactions_does_not_read_ledger(
    spark, make_inputs, tmp_path
):
    inputs = make_inputs(notice_ledger=[entry("A", 1)], notice_queue=[item(1, "A")])
    ledger = LiveLedger(spark, str(tmp_path), inputs.ledger)
    original_contents = {
        file: file.read_bytes() for file in (tmp_path / "rows").rglob("*.parquet")
    }
    # Truncate the ledger files for the duration of the batch so that any read fails.
    for file in original_contents:
        file.write_bytes(b"")
    unreadable_df = inputs.ledger.filter(
        "raise_error('the opening rows were read') IS NULL"
    )
    LiveLedger(spark, str(tmp_path), unreadable_df).record(inputs.queue)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert original_contents and to_multiset(
        ledger.read(), "document", "receipt_reminders"
    ) == to_multiset([("A", 2)])


def test_outbox_matches_batch_after_restart(
    spark, knotty_dir, tmp_path, deliver, crash_and_resume
):
    outbox = runs.get_message_table(spark, f"{tmp_path}/outbox")

    def start_query(part, runner):
        source_dir = deliver("notice_queue", get_overlapping_half("notice_queue", part))
        return runs.start_outbox_stream(
            read_item_stream(spark, source_dir, files_per_batch=1),
            outbox,
            RUN_PARAMS,
            runner,
        )

    crash_and_resume(start_query)
    key_columns = (*MESSAGE_KEY_COLUMNS, "message_key")
    expected = to_multiset(
        mail.write_outbox(spark, knotty_dir).select(*key_columns).distinct()
    )
    assert (
        to_multiset(outbox.read(), *key_columns)
        == expected
        == to_multiset(streams.stream_outbox(spark, knotty_dir), *key_columns)
    )


def test_daily_runs_match_batch_after_restart(
    spark, knotty_dir, deliver, crash_and_resume
):
    inputs = InputFolder(spark, knotty_dir)
    store = create_store_with_ledger(inputs, RUN_PARAMS)

    def start_query(part, runner):
        """Start the stream on one input part. Part 0 contains only some of the first day's rows."""
        indexed_rows = enumerate(TABLES["invoice_snapshots"])
        part_rows = [
            row
            for i, row in indexed_rows
            if (row["inserted_at"] >= at(1, 0) or i % 2) == part
        ]
        stream_df = read_snapshot_stream(
            spark, deliver("invoice_snapshots", part_rows), files_per_batch=1
        )
        return runs.start_daily_run_stream(
            stream_df, store, lambda: directory(inputs), RUN_PARAMS, runner
        )

    crash_and_resume(start_query)
    assert_matches_sql(store.ledger.read(), knotty_dir, sql.statement("catch_up_runs"))
    assert_matches_sql(
        count_notices(store.audit.read()),
        knotty_dir,
        sql.statement("stream_daily_runs"),
    )
    assert to_multiset(
        store.snapshots.read(), *inputs.snapshots.columns
    ) == to_multiset(inputs.snapshots.filter(f"run_date >= '{DAY}'"))


@pytest.fixture
def worked_day(make_inputs):
    """Return a store with one day loaded and processed in batch, and a callable for the lookup tables used."""
    inputs = make_inputs(invoice_snapshots=[invoice("A", "e..."), invoice("B")])
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    catch_up(
        store, import_snapshots(store, inputs.snapshots), directory(inputs), RUN_PARAMS
    )
    return store, lambda: directory(inputs)


def test_row_streamed_into_processed_day_replays_only_its_invoice(
    spark, tmp_path, deliver, worked_day
):
    store, get_lookup_tables = worked_day
    files_before = set(store.outbox.read().inputFiles())
    stream_df = read_snapshot_stream(
        spark, deliver("invoice_snapshots", [invoice("C")])
    )
    runs.start_daily_run_stream(
        stream_df,
        store,
        get_lookup_tables,
        RUN_PARAMS,
        StreamRun(f"{tmp_path}/progress"),
    ).awaitTermination()
    assert to_multiset(store.ledger.read(), "document", "closed") == to_multiset(
        [("A", True), ("B", False), ("C", False)]
    )
    assert (
        to_multiset(store.outbox.read(), "document")
        == to_multiset(store.report.read(), "document")
        == to_multiset("ABC")
    )
    assert files_before < set(store.outbox.read().inputFiles())
    assert LedgerProgress(store).outdated_runs([DAY]) == []


def test_replace_mode_overwrites_day_once_then_appends(
    spark, deliver, crash_and_resume, worked_day
):
    store, get_lookup_tables = worked_day

    def start_query(part, runner):
        stream_df = read_snapshot_stream(
            spark, deliver("invoice_snapshots", [invoice("CD"[part])])
        )
        return runs.start_daily_run_stream(
            stream_df,
            store,
            get_lookup_tables,
            RUN_PARAMS,
            runner,
            stored_days="replace",
        )

    crash_and_resume(start_query)
    assert (
        to_multiset(store.ledger.read(), "document")
        == to_multiset(store.snapshots.read(), "document")
        == to_multiset("CD")
    )
    with pytest.raises(ValueError, match="stored_days"):
        runs.start_daily_run_stream(
            store.snapshots.read(),
            store,
            get_lookup_tables,
            RUN_PARAMS,
            StreamRun("unused"),
            stored_days="merge",
        )


def test_rows_too_late_to_process_are_quarantined_once_and_stream_continues(
    spark, make_inputs, deliver, crash_and_resume
):
    inputs = make_inputs(invoice_snapshots=[invoice("A", on=1)])
    store = create_store_with_ledger(inputs, RUN_PARAMS)
    catch_up(
        store, import_snapshots(store, inputs.snapshots), directory(inputs), RUN_PARAMS
    )
    expire_snapshots(store, RUN_PARAMS.on(day(40)))
    late_rows_by_reason = {
        RejectionReason.NO_EARLIER_LEDGER: invoice("B", on=-1),
        RejectionReason.LATER_SNAPSHOT_GONE: invoice("C"),
        RejectionReason.SNAPSHOT_GONE: invoice("D", on=1),
        RejectionReason.UNDATED: invoice("E", inserted_at=None),
    }

    def start_query(part, runner):
        rows = [invoice("A", on=2)] if part else late_rows_by_reason.values()
        stream_df = read_snapshot_stream(spark, deliver("invoice_snapshots", rows))
        return runs.start_daily_run_stream(
            stream_df, store, lambda: directory(inputs), RUN_PARAMS.on(day(-5)), runner
        )

    crash_and_resume(start_query)
    assert to_multiset(
        store.late_quarantine.read(), "reason", "document"
    ) == to_multiset(zip(late_rows_by_reason, "BCDE"))
    assert to_multiset(
        store.ledger.read(), "document", "receipt_reminders"
    ) == to_multiset([("A", 2)])
