"""End-to-end CLI tests, from store initialization to correcting a past run."""

import pytest

from invoice_chaser import schemas
from invoice_chaser.cli import main
from invoice_chaser.queries import catalog
from tests.comparing import to_multiset
from tests.rows import at, day, event, exported, invoice, item, order
from tests.workbooks import make_rows_xml, make_workbook


def test_daily_run_backfill_and_correction_end_to_end(
    make_inputs, store, tmp_path, capsys
):
    pending_inputs = make_inputs(
        invoice_export=[exported(invoice("A", "a...", "OC 123456"))],
        purchase_orders=[order("123456", "01", on=-200)],
    )
    settled_inputs = make_inputs(invoice_export=[exported(invoice("A", "aaa."))])
    sheet = make_rows_xml(
        list(schemas.WAREHOUSE_HEADERS),
        ["01", "Main", "North", "Activa", "one@example.com;"],
    )
    (tmp_path / "warehouses.xlsx").write_bytes(
        make_workbook({schemas.WAREHOUSE_SHEET: sheet})
    )
    (tmp_path / "settings.toml").write_text("order_window = { years = -1 }\n")
    lookup_options = [
        f"--orders={pending_inputs.path('purchase_orders')}",
        f"--warehouses={tmp_path}/warehouses.xlsx",
        f"--exceptions={pending_inputs.path('exception_suppliers')}",
    ]

    def run_cli(command, run_ts, *options):
        main(
            [
                command,
                f"--store={store.root}",
                f"--at={run_ts}",
                f"--settings={tmp_path}/settings.toml",
                *options,
            ]
        )

    main(["init", f"--store={store.root}", "--as-of=2024-01-14"])
    run_cli(
        "run-day",
        "2024-01-15T08:00",
        f"--export={pending_inputs.path('invoice_export')}",
        *lookup_options,
    )
    assert (
        capsys.readouterr().out.strip() == f"{store.root}/published/240115/report_08-00"
    )

    run_cli(
        "load-export",
        "2024-01-16T08:00",
        f"--export={pending_inputs.path('invoice_export')}",
    )
    run_cli("catch-up", "2024-01-15T08:00", *lookup_options)
    assert to_multiset(store.outbox.read(), "run_date", "recipient") == to_multiset(
        (day(n), "one@example.com;") for n in (0, 1)
    )

    run_cli(
        "correct-day",
        "2024-01-16T18:00",
        f"--export={settled_inputs.path('invoice_export')}",
        "--run-time=08:00",
    )
    assert to_multiset(
        store.ledger.read(), "closed", "receipt_reminders"
    ) == to_multiset([(True, 1)])

    main(["compact-ledger", f"--store={store.root}"])
    assert to_multiset(store.ledger.read(revision=1)) == to_multiset(
        store.ledger.read(revision=0)
    )
    main(["update-history", f"--store={store.root}"])
    assert to_multiset(store.status_history.read(), "stage") == to_multiset(
        [("awaiting_receipt",), ("settled",)]
    )

    queue_inputs = make_inputs(
        notice_queue=[item(1, "B", queued_at=at(2))],
        delivery_log=[event(1, 1, "bounced")],
    )
    run_cli(
        "record-queue",
        "2024-01-17T08:00",
        f"--items={queue_inputs.path('notice_queue')}",
    )
    assert to_multiset(store.ledger.read(), "document") == to_multiset(["A", "B"])
    run_cli(
        "reconcile-deliveries",
        "2024-01-17T08:00",
        f"--log={queue_inputs.path('delivery_log')}",
        f"--output={tmp_path}/lost",
    )
    assert to_multiset(store.ledger.read(), "document") == to_multiset(["A"])

    late_inputs = make_inputs(
        invoice_snapshots=[
            invoice("C", on=1),
            invoice("C", "aaa.", on=1),
            invoice("D", on=-9),
        ]
    )
    inbox = late_inputs.pattern("invoice_snapshots")
    run_cli(
        "follow-inbox",
        "2024-01-01T08:00",
        f"--inbox={inbox}",
        f"--checkpoint={tmp_path}/progress",
    )
    assert to_multiset(store.late_quarantine.read(), "document") == to_multiset(["D"])
    run_cli("close-ledger", "2024-01-16T20:00")
    main(["export-ledger", f"--store={store.root}", f"--output={tmp_path}/now"])
    assert to_multiset(
        store.spark.read.parquet(f"{tmp_path}/now"), "document", "closed"
    ) == to_multiset([("A", True), ("C", True)])
    main(
        [
            "export-ledger",
            f"--store={store.root}",
            "--changes",
            f"--output={tmp_path}/changes",
        ]
    )
    changes = store.spark.read.parquet(f"{tmp_path}/changes").filter("document = 'C'")
    assert to_multiset(
        changes, "run_date", "rows_before", "newly_closed"
    ) == to_multiset([(day(1), 0, 0), (day(2), 1, 1)])

    main(["unused-folders", f"--store={store.root}"])
    assert f"{store.root}/ledger/" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="already has a ledger"):
        main(["init", f"--store={store.root}", "--as-of=2024-01-14"])


def test_lists_queries_and_runs_query_at_given_timestamp(
    spark, knotty_dir, tmp_path, capsys
):
    main(["list-queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
    main(
        [
            "query",
            "refresh_warehouses",
            f"--data={knotty_dir}",
            "--at=2025-05-05T05:05",
            f"--output={tmp_path}/out",
        ]
    )
    assert (
        str(spark.read.parquet(f"{tmp_path}/out").first().inserted_at)
        == "2025-05-05 05:05:00"
    )
