"""Tests for routing, lookups and the worklist against hand-computed expected results."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from invoice_chaser.operators.notices import render_alerts
from invoice_chaser.operators.skew import explode_copies
from invoice_chaser.queries.common import build_day_plan
from invoice_chaser.sources.inputs import InputFolder
from tests.comparing import to_multiset
from tests.rows import (
    FALLBACK_EMAIL,
    RUN_PARAMS,
    make_contact,
    entry,
    invoice,
    listing,
    order,
    write_tables,
)

EXPECTED_ITEMS = {
    "direct": [(1, "01", "one@example.com;")],
    "rescued": [(1, "01", "one@example.com;")],
    "listed with number": [(1, "01", "one@example.com;")],
    "split delivery": [(1, "02", "two@example.com;"), (1, "77", None)],
    "first day of window": [(1, "02", "two@example.com;")],
    "repeated": [(1, "01", "one@example.com;")] * 4,
    "listed": [(2, "", "desk@example.com"), (2, "", "deputy@example.com")],
    "by supplier": [(3, "01,02", "one@example.com;two@example.com;")],
    "no contact": [(3, "77", None)],
    "no warehouse": [(3, None, None)],
    "both failed": [(4, "", FALLBACK_EMAIL)] * 2,
    "order too old": [(5, "", FALLBACK_EMAIL)],
    "no supplier": [(5, "", FALLBACK_EMAIL)],
    "rescue wins": [(1, "01", "one@example.com;")],
    "listing wins": [(2, "", "desk@example.com"), (2, "", "deputy@example.com")],
    "cash": [],
    "settled": [],
    "closed": [],
    "exhausted": [],
    "yesterday": [],
    None: [],
}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("worklist"),
        invoice_snapshots=[
            invoice("direct", "a...", "123456 "),
            invoice("rescued", "aa..", "OC-123456"),
            invoice("listed with number", "a...", "123456", supplier_id="listed"),
            invoice("split delivery", "a...", "222222"),
            invoice("first day of window", "a...", "333333"),
            *[invoice("repeated", "a...", "123456")] * 2,
            invoice("listed", "a...", None, supplier_id="listed"),
            invoice("by supplier", "p...", "SIN PEDIDO"),
            invoice("no contact", supplier_id="901"),
            invoice("no warehouse", supplier_id="902"),
            invoice("both failed", "ee.."),
            invoice("order too old", "a...", "444444"),
            invoice("no supplier", supplier_id=None),
            invoice("rescue wins", "a...", "OC-123456"),
            invoice("rescue wins", "a...", "verbal", supplier_id="listed"),
            invoice("listing wins", "a...", "verbal", supplier_id="listed"),
            invoice("listing wins", "a...", ""),
            invoice("cash", payment_form="Contado"),
            invoice("settled", "aaa."),
            invoice("closed"),
            invoice("exhausted"),
            invoice("yesterday", on=-1),
            invoice(None),
        ],
        purchase_orders=[
            order("123456", "01"),
            order("222222", "02"),
            order("222222", "77", supplier="901"),
            order(None, "02"),
            order("333333", "02", on=-92),
            order("444444", "02", on=-93),
            order("555555", "03", on=-32),
            order("666666", None, supplier="902"),
            order("777777", "01", supplier=None),
        ],
        warehouse_contacts=[
            make_contact("01", "one@example.com;"),
            make_contact("02 ", "two@example.com;"),
        ],
        exception_suppliers=[
            listing("listed", "desk@example.com"),
            listing("listed", "deputy@example.com"),
        ],
        notice_ledger=[
            entry("closed"),
            entry("closed", closed=True),
            entry("exhausted", 7),
            entry("direct", 6, 2),
        ],
    )
    return InputFolder(spark, folder)


@pytest.fixture(scope="module")
def plan(inputs):
    return build_day_plan(inputs, RUN_PARAMS)


@pytest.fixture(scope="module")
def worklist(plan):
    return explode_copies(plan.worklist).collect()


@pytest.mark.parametrize("document", EXPECTED_ITEMS)
def test_invoice_produces_expected_worklist_items(worklist, document):
    items = [
        (row.route, row.warehouse, row.email)
        for row in worklist
        if row.document == document
    ]
    assert to_multiset(items) == to_multiset(EXPECTED_ITEMS[document])


def test_order_number_recovery_preserves_raw_order_ref(worklist):
    assert [row.order_ref for row in worklist if row.document == "rescued"] == [
        "OC-123456"
    ]


def test_migration_settings_change_join_key_and_email_separator(inputs):
    worklist_df = build_day_plan(
        inputs, replace(RUN_PARAMS, rejoin_on="order_no", email_separator="|")
    ).worklist
    assert to_multiset(
        worklist_df.filter(col("document").isin("direct", "rescued", "by supplier")),
        "route",
        "email",
    ) == to_multiset(
        [
            (1, "one@example.com;"),
            (5, FALLBACK_EMAIL),
            (3, "one@example.com;|two@example.com;"),
        ]
    )


def test_unmatched_lookups_generate_alerts(plan):
    alerts = {
        row.document: row for row in render_alerts(plan.misses, RUN_PARAMS).collect()
    }
    assert alerts.keys() == {"order too old", "no supplier"}
    assert {row.recipient for row in alerts.values()} == {"ops@example.com"}
    assert alerts["order too old"].subject != alerts["no supplier"].subject
    assert all(
        substring in alerts["order too old"].body
        for substring in ("order too old", "444444", "900")
    )
    assert "null" not in alerts["no supplier"].body


def test_counts_duplicates_without_join_explosion(make_inputs):
    rows = [
        invoice("numbered", "a...", "123456"),
        invoice("listed", supplier_id="901"),
        invoice("vague"),
    ]
    skewed_inputs = make_inputs(
        invoice_snapshots=rows * 20_000,
        purchase_orders=[order("123456", "01")] * 9_000,
        exception_suppliers=[listing("901", "desk@example.com")] * 5_000,
    )
    assert to_multiset(
        build_day_plan(skewed_inputs, RUN_PARAMS).worklist, "route", "copies"
    ) == to_multiset(
        [(1, 20_000 * 9_000 * 20_000), (2, 20_000 * 5_000 * 20_000), (3, 20_000)]
    )
