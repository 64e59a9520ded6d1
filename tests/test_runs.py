"""End-to-end tests for multi-day runs, reruns, failure recovery and corrections."""

import csv
from dataclasses import replace
from pathlib import Path

import pytest

from invoice_chaser.operators import ledger, notices
from invoice_chaser.operators.days import filter_by_days
from invoice_chaser.operators.skew import explode_copies
from invoice_chaser.plans import backlog, daily, loading
from invoice_chaser.plans.progress import UnfinishedDayError
from invoice_chaser.plans.steps import read_step_counts
from invoice_chaser.plans.upkeep import update_status_history
from invoice_chaser.plans.worklist_plan import WorklistPlan
from invoice_chaser.queries.common import (
    directory,
    create_store,
    create_store_with_ledger,
)
from invoice_chaser.scratch import get_shared_folder
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import to_multiset, dump_store
from tests.rows import (
    DAY,
    RUN_PARAMS,
    at,
    make_contact,
    day,
    entry,
    exported,
    invoice,
    listing,
    order,
    write_tables,
)

STATE_COLUMNS = ("document", "closed", "receipt_reminders", "decision_reminders")

# Status codes for each invoice on consecutive days.
STATUS_HISTORIES = {
    "no receipt": ["a..."] * 9,
    "no decision": ["aa.."] * 5,
    "settles": ["a...", "a...", "aa..", "aaa."],
    "error clears": ["e...", "a..."],
    "falls back": ["aaa.", "aa.."],
}
EXPECTED_FINAL_STATE = [
    ("no receipt", True, 7, 0),
    ("no decision", True, 0, 3),
    ("settles", True, 2, 1),
    ("error clears", True, 0, 0),
    ("falls back", False, 0, 1),
]


@pytest.fixture(scope="module")
def courses(spark, tmp_path_factory):
    rows = [
        invoice(document, codes, on=offset)
        for document, history in STATUS_HISTORIES.items()
        for offset, codes in enumerate(history)
    ]
    corrected_export = [
        exported(invoice("no receipt", "aaa.")),
        exported(invoice("no decision", "aa..")),
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("courses"),
        invoice_snapshots=rows,
        invoice_export=corrected_export,
    )
    return InputFolder(spark, input_dir)


def make_raw_lists(inputs):
    return loading.RawLists(
        inputs.order_grid, inputs.warehouse_sheet, inputs.exception_sheet
    )


def published(report_dir):
    rows = []
    for part_file in sorted(Path(report_dir.removeprefix("file:")).glob("*.csv")):
        with part_file.open(newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_reminders_stop_at_caps_and_correction_leaves_earlier_days_unchanged(courses):
    store = create_store_with_ledger(courses, RUN_PARAMS)
    final_ledger = backlog.catch_up(
        store,
        loading.import_snapshots(store, courses.snapshots),
        directory(courses),
        RUN_PARAMS,
    )
    assert to_multiset(final_ledger, *STATE_COLUMNS) == to_multiset(
        EXPECTED_FINAL_STATE
    )
    reminders = store.outbox.read().filter("document = 'no receipt'")
    assert to_multiset(reminders, "run_date") == to_multiset(
        (day(offset),) for offset in range(7)
    )
    assert to_multiset(
        store.alerts.read().filter("document = 'no receipt'"), "run_date"
    ) == to_multiset(reminders, "run_date")
    assert [row["route"] for row in published(store.report_folder(at(6)))] == ["5"]
    assert [row["processed_at"] for row in published(store.report_folder(at(7)))] == [
        "No procesado"
    ]

    initial_files = (
        store.ledger.read(day(3)).inputFiles(),
        store.outbox.read([day(3)]).inputFiles(),
    )
    columns = update_status_history(store, store.snapshots.read()).columns
    final_ledger = backlog.correct_day(
        store, courses.export, directory(courses), RUN_PARAMS.on(day(4)), RUN_PARAMS
    )
    rebuilt_history = update_status_history(
        create_store(store.spark), store.snapshots.read()
    )
    assert to_multiset(store.status_history.read(), *columns) == to_multiset(
        rebuilt_history
    )
    assert to_multiset(final_ledger, *STATE_COLUMNS) == to_multiset(
        [("no receipt", True, 4, 0), *EXPECTED_FINAL_STATE[1:]]
    )
    assert store.outbox.days() == [day(offset) for offset in range(4)]
    assert (
        store.ledger.read(day(3)).inputFiles(),
        store.outbox.read([day(3)]).inputFiles(),
    ) == initial_files


def test_catch_up_resumes_after_failure_and_expires_versions_past_replay_horizon(
    courses, monkeypatch
):
    params = replace(RUN_PARAMS, replay_horizon_days=2)
    store = create_store_with_ledger(courses, params)
    original_publish = store.ledger.publish

    def fail_on_second_pass(draft):
        if day(5) in draft.folders:
            raise OSError("stopped")
        original_publish(draft)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(store.ledger, "publish", fail_on_second_pass)
        backlog.catch_up(
            store, courses.snapshots, directory(courses), params, days_per_pass=5
        )
    assert store.ledger.days()[-1] == day(4)
    messages = to_multiset(store.outbox.read())
    committed_files = store.outbox.read([day(4)]).inputFiles()

    assert to_multiset(
        backlog.catch_up(store, courses.snapshots, directory(courses), params),
        *STATE_COLUMNS,
    ) == to_multiset(EXPECTED_FINAL_STATE)
    assert to_multiset(store.outbox.read()) == messages
    assert store.outbox.read([day(4)]).inputFiles() == committed_files
    assert store.ledger.days() == [day(5), day(6), day(7), day(8)]
    with pytest.raises(LookupError):
        backlog.correct_day(
            store, courses.export, directory(courses), params.on(day(5)), params
        )
    assert store.snapshots.days() == []


@pytest.mark.parametrize(
    ("settings", "record"),
    [
        ({"receipt_cap": 2, "decision_cap": 2}, ledger.merge_notices),
        ({"ledger_mode": "append", "decision_cap": 1}, ledger.append_notices),
    ],
)
def test_single_pass_matches_day_by_day_processing(spark, knotty_dir, settings, record):
    inputs = InputFolder(spark, knotty_dir)
    params = replace(RUN_PARAMS, **settings)
    days = [day(0), day(1), day(2), day(3)]
    store = create_store_with_ledger(inputs, params)
    scratch_files = set(Path(get_shared_folder(spark)).glob("steps-*/*"))
    backlog.catch_up(
        store, filter_by_days(inputs.snapshots, days), directory(inputs), params
    )
    assert set(Path(get_shared_folder(spark)).glob("steps-*/*")) == scratch_files
    for run_params in map(params.on, days):
        closed_ledger = ledger.close_ledger(
            store.ledger.newest_before(run_params.run_date),
            inputs.snapshots,
            run_params,
        )
        worklist = explode_copies(
            WorklistPlan(
                inputs.snapshots, closed_ledger, directory(inputs), run_params
            ).worklist
        )
        sent_items = notices.filter_notifiable_items(
            notices.worklist_to_items(worklist, run_params)
        )
        assert to_multiset(store.worklist.read([run_params.run_date])) == to_multiset(
            worklist
        )
        assert to_multiset(store.ledger.read(run_params.run_date)) == to_multiset(
            record(closed_ledger, sent_items)
        )


def test_rerun_is_idempotent_and_overwrites_same_day_output(make_inputs, store):
    invoices = [
        invoice("late", "a...", "999999"),
        invoice("failed", "e..."),
        invoice("listed", supplier_id="901"),
    ]
    inputs = make_inputs(
        invoice_export=[
            exported(row)
            for row in (*invoices, invoice("fine", "a...", "123456"), invoice("vague"))
        ],
        invoice_snapshots=[
            invoice("expired", on=-31),
            invoice("kept", on=-30),
            invoice("replaced"),
        ],
        purchase_orders=[order("123456", "01")],
        warehouse_contacts=[make_contact("01", "one@example.com;")],
        exception_suppliers=[listing("901", "desk@example.com")],
        notice_ledger=[entry("fine", 2)],
    )
    loading.import_ledger(store, inputs.ledger, day(-3))
    loading.import_snapshots(store, inputs.snapshots)

    report = daily.run_day(store, inputs.export, make_raw_lists(inputs), RUN_PARAMS)
    expected_in_route_order = [
        ("fine", 1, 3),
        ("listed", 2, 1),
        ("vague", 3, 1),
        ("failed", 4, 0),
        ("late", 5, 1),
    ]
    assert (
        report.select("document", "route", "receipt_reminders").collect()
        == expected_in_route_order
    )
    assert store.snapshots.days() == [day(-30), DAY]
    assert to_multiset(store.alerts.read(), "document") == to_multiset([("late",)])
    first_run_state = dump_store(store)

    daily.run_day(store, inputs.export, make_raw_lists(inputs), RUN_PARAMS)
    assert dump_store(store) == first_run_state
    assert [
        row["route"] for row in published(f"{store.root}/published/240115/report_08-00")
    ] == list("12345")

    daily.run_day(
        store,
        inputs.export.filter("numero_documento = 'fine'"),
        make_raw_lists(inputs),
        RUN_PARAMS,
    )
    for table in (
        store.error_items,
        store.exception_items,
        store.supplier_matches,
        store.alerts,
    ):
        assert table.read().isEmpty(), table.path
    steps = ("routed", "order_matches", "worklist")
    assert to_multiset(read_step_counts(store)) == to_multiset(
        (DAY, step, 1, 1, 1) for step in steps
    )
    assert to_multiset(store.ledger.read(), *STATE_COLUMNS) == to_multiset(
        [("fine", False, 3, 0)]
    )
    assert to_multiset(store.ledger.read(day(-3))) == to_multiset(inputs.ledger)


def test_run_day_raises_when_earlier_day_is_unfinished(courses):
    store = create_store_with_ledger(courses, RUN_PARAMS)
    loading.ingest_export(store, courses.export, RUN_PARAMS)
    with pytest.raises(UnfinishedDayError, match=str(DAY)):
        daily.run_day(
            store, courses.export, make_raw_lists(courses), RUN_PARAMS.on(day(1))
        )
    assert store.snapshots.days() == [DAY]
