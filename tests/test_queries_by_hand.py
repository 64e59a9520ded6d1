"""Test the analysis queries against hand-computed results on small inputs with boundary values, nulls and ties."""

from datetime import date

from invoice_chaser.queries import (
    backlog,
    follow_up,
    history,
    mail,
    orders,
    quality,
    runs,
    steps,
    streams,
    suppliers,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    DAY,
    FALLBACK_EMAIL,
    at,
    make_contact,
    day,
    entry,
    event,
    exported,
    invoice,
    item,
    listing,
    order,
)

RECEIPT = "awaiting_receipt"
DECISION = "awaiting_decision"


def make_invoice_history(document, *statuses, **overrides):
    """Build an invoice's snapshot rows for consecutive days, skipping days whose status is None."""
    return [
        invoice(document, codes, on=offset, **overrides)
        for offset, codes in enumerate(statuses)
        if codes
    ]


def test_run_windows(ask):
    rows = [
        invoice("A", document_date=doc_date)
        for doc_date in (day(-31), day(-30), DAY, DAY, None)
    ]
    order_rows = [
        *(order("1", "01", on=offset) for offset in (-93, -92, -32, -31, 0, 0, 1)),
        order("1", "01", fecha="x"),
    ]
    actual = ask(
        history.run_windows, invoice_snapshots=rows, purchase_orders=order_rows
    )
    assert actual == [
        (DAY, date(2023, 12, 16), date(2023, 10, 15), date(2023, 12, 15), 3, 2, 5, 3)
    ]


def test_snapshot_changes(ask):
    rows = [
        invoice("same", supplier_id=None),
        invoice(" same", "A...", on=3, supplier_id=" "),
    ]
    rows += [
        invoice("gone"),
        invoice("new", "e...", on=3),
        invoice("moved", supplier_id=None),
    ]
    rows += [
        invoice("moved", "aaa.", on=3, supplier_id="2"),
        invoice("moved", "aa..", on=3, supplier_id="1"),
    ]
    expected = [
        (day(3), "gone", "removed", None, RECEIPT, None),
        (day(3), "new", "added", None, None, "error"),
        (day(3), "moved", "changed", "receipt,supplier_id", RECEIPT, DECISION),
    ]
    assert_same_rows(ask(history.snapshot_changes, invoice_snapshots=rows), expected)


def test_stage_transitions(ask):
    rows = [
        *make_invoice_history("A", "a...", "a...", None, None, "aaa."),
        invoice("A", "aa..", on=2, payment_form=None),
    ]
    rows += [
        *make_invoice_history("B", "a...", None, None, "a..."),
        invoice("B", "ppp.", on=3),
        *make_invoice_history(None, "a...", "e..."),
    ]
    expected = [
        (RECEIPT, RECEIPT, 2, 2, 2 / 3, 2.0),
        (RECEIPT, "settled", 1, 1, 1 / 3, 3.0),
    ]
    assert_same_rows(ask(history.stage_transitions, invoice_snapshots=rows), expected)


def test_status_regressions(ask):
    rows = [
        *make_invoice_history(
            "A", "aa..", ["p", None, ".", "."], "pe..", "px..", "pp..", ".p.."
        ),
        invoice("A", "pp..", on=5),
    ]
    expected = [
        ("A", "receipt", day(2), "e", DAY, day(4)),
        ("A", "ack", day(5), ".", day(4), None),
    ]
    assert_same_rows(ask(history.status_regressions, invoice_snapshots=rows), expected)


def test_late_arrivals(ask):
    rows = [
        invoice("first"),
        invoice("weekend", on=3, document_date=DAY),
        invoice("undated", on=4, document_date=None),
    ]
    rows += [
        invoice("late", on=4, document_date=day(-1), supplier_id=supplier)
        for supplier in ("2", "1", None)
    ]
    assert ask(history.late_arrivals, invoice_snapshots=rows) == [
        ("late", "1", day(-1), day(4), 5, 2)
    ]


def test_aged_out_invoices(ask):
    rows = [
        invoice("old", document_date=day(-29)),
        invoice("edge", document_date=day(-28)),
        invoice("edge", "aaa."),
    ]
    rows += [
        invoice("undated", "e...", document_date=None),
        invoice("paid", "aaa."),
        invoice("stays", on=2),
    ]
    ledger = [entry("old"), entry("old", updated_at=at(-2), closed=True)]
    expected = [
        ("old", "900", day(-29), DAY, RECEIPT, "aged_out", at(-2)),
        ("edge", "900", day(-28), DAY, RECEIPT, "withdrawn", None),
        ("undated", "900", None, DAY, "error", "undated", None),
    ]
    assert_same_rows(
        ask(history.aged_out_invoices, invoice_snapshots=rows, notice_ledger=ledger),
        expected,
    )


def test_settlement_curve(ask):
    final_states = {"A": ("aaa.", 2), "B": ("a...", 2), "C": ("aa.a", 3)}
    rows = [
        invoice(document, codes, on=offset, document_date=DAY)
        for document, (codes, offset) in final_states.items()
    ]
    rows += [invoice("D", document_date=day(-1)), invoice("E", document_date=None)]
    rows += [invoice("F", order_ref="123456", document_date=DAY)]
    expected = [
        ("none", 2, 3, 1, 1, 2 / 3),
        ("none", 3, 1, 1, 0, 0.0),
        ("direct", 0, 1, 0, 1, 1.0),
    ]
    assert_same_rows(ask(history.settlement_curve, invoice_snapshots=rows), expected)


def test_backlog_flow(ask):
    next_statuses = {"A": "aaa.", "B": "e...", "C": None, "D": None, "E": "aa.."}
    rows = [
        row
        for document, codes in next_statuses.items()
        for row in make_invoice_history(document, "a...", codes)
    ]
    rows += [
        invoice("D", on=1, payment_form=None),
        invoice("F", on=1),
        invoice("F", "aaa.", on=1),
    ]
    expected = [(DAY, 0, 5, 0, 0, 0, 0, 5), (day(1), 5, 1, 1, 1, 1, 1, 2)]
    assert_same_rows(ask(backlog.backlog_flow, invoice_snapshots=rows), expected)


def test_backlog_ageing(ask):
    rows = [
        invoice(f"aged {age}", document_date=day(-age), buyer_city="X")
        for age in (-1, 3, 3, 4, 7, 8, 14, 15)
    ]
    rows += [invoice("undated", "e...", document_date=None), invoice("paid", "aaa.")]
    expected = [
        (DAY, "stage", "X", RECEIPT, 7, 2, 2, 2, 1, 0),
        (DAY, "city", "X", None, 7, 2, 2, 2, 1, 0),
        (DAY, "stage", None, "error", 1, 0, 0, 0, 0, 1),
        (DAY, "city", None, None, 1, 0, 0, 0, 0, 1),
        (DAY, "day", None, None, 8, 2, 2, 2, 1, 1),
    ]
    assert_same_rows(ask(backlog.backlog_ageing, invoice_snapshots=rows), expected)


def test_top_backlog_suppliers(ask):
    rows = [
        invoice(supplier, supplier_id=supplier, document_date=None)
        for supplier in "kjihgfedcba"
    ]
    rows += [invoice("second", supplier_id="k"), invoice("nobody's", supplier_id=None)]
    tied_rows = [
        (DAY, rank, supplier, 1, 1 / 13, None)
        for rank, supplier in enumerate("abcdefghi", 2)
    ]
    actual = ask(backlog.top_backlog_suppliers, invoice_snapshots=rows)
    assert_same_rows(actual, [(DAY, 1, "k", 2, 2 / 13, day(-3)), *tied_rows])


def test_due_date_risk(ask):
    due_dates = {
        "edge": "2024/01/22",
        "later": "2024/01/23",
        "overdue": "2024/01/10",
        "unreal": "2023/02/30",
        "none": None,
    }
    rows = [
        *(
            invoice(document, due_date=due_date)
            for document, due_date in due_dates.items()
        ),
        invoice("edge", due_date="2024/01/30"),
    ]
    expected = [
        ("edge", "900", RECEIPT, day(7), 7, True),
        ("overdue", "900", RECEIPT, day(-5), -5, False),
    ]
    actual = ask(
        follow_up.due_date_risk,
        invoice_snapshots=rows,
        notice_ledger=[entry("overdue", 7)],
    )
    assert_same_rows(actual, expected)


def test_suppressed_invoices(ask):
    ledger = [
        entry("A", 7, 3),
        entry("B", 7),
        entry("B", 7),
        entry("C", closed=True),
        entry("C", 1, updated_at=at(-1)),
    ]
    ledger += [entry("D", 1, closed=True), entry("E", 6, 2)]
    rows = [invoice(document, supplier_id=None) for document in "ABCDEF"]
    reasons = {
        "A": "tacit_acceptance",
        "B": "reminders_exhausted",
        "C": "terminal_notice",
        "D": "other",
    }
    expected = [
        (document, None, RECEIPT, reason, at(-3))
        for document, reason in reasons.items()
    ]
    assert_same_rows(
        ask(follow_up.silenced_invoices, invoice_snapshots=rows, notice_ledger=ledger),
        expected,
    )


def test_invoices_near_reminder_cap(ask):
    rows = [
        *map(invoice, "ABC"),
        invoice("D", "aa..", supplier_id=None),
        invoice("E", "aa.."),
    ]
    ledger = [
        entry("A", 5),
        entry("A", 1),
        entry("B", 4),
        entry("C", 7),
        entry("D", 0, 2),
    ]
    actual = ask(
        follow_up.last_chance_invoices, invoice_snapshots=rows, notice_ledger=ledger
    )
    assert_same_rows(actual, [("A", "900", RECEIPT, 2), ("D", None, DECISION, 1)])


def test_ledger_drift(ask):
    ledger = [
        *map(entry, "ABCDEF"),
        entry("D", statuses="aa.."),
        entry("F", closed=True, updated_at=at(-9)),
    ]
    rows = [
        invoice("B", "aaa.", "new"),
        invoice("C", "aa..", "new"),
        invoice("D", "aa.."),
        invoice("E", "p...", None),
    ]
    expected = [
        ("A", "absent", RECEIPT, None, 3),
        ("B", "settled", RECEIPT, "settled", 3),
        ("C", "reference_changed", RECEIPT, DECISION, 3),
        ("D", "stage_changed", RECEIPT, DECISION, 3),
    ]
    assert_same_rows(
        ask(follow_up.ledger_drift, invoice_snapshots=rows, notice_ledger=ledger),
        expected,
    )


def test_reminder_effectiveness(ask):
    ledger = [
        *(entry(document, updated_at=at(0)) for document in "AABC"),
        entry("D", statuses="aa..", route=3),
    ]
    rows = [
        invoice("A", "aa..", on=7),
        invoice("B", "aaa."),
        invoice("B", "aaa.", on=8),
    ]
    rows += make_invoice_history("C", None, "a...", "aaa.")
    actual = ask(
        follow_up.reminder_effectiveness, invoice_snapshots=rows, notice_ledger=ledger
    )
    assert_same_rows(actual, [(1, RECEIPT, 3, 2, 1, 0.5), (3, DECISION, 1, 0, 0, None)])


def test_warehouse_workload(ask):
    actual = ask(
        follow_up.warehouse_workload,
        invoice_snapshots=[
            invoice("A", order_ref="111111"),
            invoice("B"),
            invoice("C", order_ref="333333"),
        ],
        purchase_orders=[
            order("111111", "01"),
            order("111111", "01"),
            order("222222", "02"),
            order("333333", None),
        ],
        warehouse_contacts=[make_contact("01", None)],
    )
    assert_same_rows(actual, [("01", True, 1, 1, 2, 1.5), ("02", False, 0, 1, 1, 0.5)])


def test_migration_differences(ask):
    rows = [
        invoice("rescued", order_ref="OC 111111"),
        invoice("direct", order_ref="111111"),
    ]
    actual = ask(
        follow_up.migration_differences,
        invoice_snapshots=rows,
        purchase_orders=[order("111111", "01")] * 2,
    )
    assert_same_rows(
        actual, [("rescued", 1, None, True), ("rescued", 5, FALLBACK_EMAIL, False)]
    )


def test_recipient_digest(ask):
    email_x = "x@example.com"
    email_y = "y@example.com"
    items = [
        item(1, "B", email=f"{email_x.upper()}; {email_y};"),
        item(2, "A", email=email_x),
        item(3, "A", email=email_x),
    ]
    items += [
        item(4, "C", "aa..", email=email_x),
        item(5, "D", email=email_x + email_y),
        item(6, "E"),
    ]
    expected = [
        (DAY, email_x, 1, 3, "decision_reminder", "C"),
        (DAY, email_x, 2, 3, "receipt_reminder", "A"),
        (DAY, email_x, 3, 3, "receipt_reminder", "B"),
        (DAY, email_y, 1, 1, "receipt_reminder", "B"),
        (DAY, FALLBACK_EMAIL, 1, 2, "receipt_reminder", "D"),
        (DAY, FALLBACK_EMAIL, 2, 2, "receipt_reminder", "E"),
    ]
    assert_same_rows(ask(mail.recipient_digest, notice_queue=items), expected)


def test_report_backfill(ask):
    rows = [
        invoice("A", on=-4),
        *(invoice(document, on=-3) for document in ("A", "A", "B", None)),
        invoice("A"),
    ]
    expected = [
        (day(-4), 6, 1, 1, 1.0),
        (day(-3), 1, 2, 1, 0.5),
        (day(-3), 6, 2, 1, 0.5),
    ]
    assert_same_rows(
        ask(steps.report_backfill, invoice_snapshots=rows, notice_ledger=[entry("A")]),
        expected,
    )


def test_run_row_counts(ask):
    rows = [
        invoice("A", order_ref="111111"),
        invoice("B", order_ref="999999"),
        invoice("C"),
        invoice("D", "ee.."),
    ]
    order_rows = [
        order("111111", "01"),
        order("111111", "01", on=-92),
        order("999999", "01", on=-93),
    ]
    expected = [
        *[("routed", 1, 2, 2), ("routed", 3, 1, 1), ("routed", 4, 2, 1)],
        *[
            ("order_matches", 1, 2, 1),
            ("supplier_matches", 3, 1, 1),
            ("misses", 1, 1, 1),
        ],
        *[
            ("worklist", 1, 2, 1),
            ("worklist", 3, 1, 1),
            ("worklist", 4, 2, 1),
            ("worklist", 5, 1, 1),
        ],
    ]
    actual = ask(
        steps.run_row_counts,
        invoice_snapshots=[*rows, invoice(None)],
        purchase_orders=order_rows,
    )
    assert_same_rows(actual, expected)


def test_duplicate_warehouses(ask):
    rows = [invoice("A", order_ref="verbal"), invoice("A", order_ref="n/a")]
    order_rows = [
        *(order("1", warehouse) for warehouse in ("01", "02", None, None)),
        order("2", "02", on=-31),
    ]
    order_rows += [order("3", "01", on=-32)]
    assert ask(
        steps.repeated_warehouses, invoice_snapshots=rows, purchase_orders=order_rows
    ) == [("A", "02", 2)]


def test_trial_run(ask):
    rows = [
        *(invoice(document, supplier_id=None) for document in "CBA"),
        invoice("D", "ee.."),
        invoice("E", "e..."),
    ]
    rows += [invoice("F", order_ref="111111")]
    expected = [
        (1, 1, "F", "111111", "01", None, "receipt_reminder"),
        (1, 2, "F", "111111", None, None, "receipt_reminder"),
        (4, 1, "D", "", "", FALLBACK_EMAIL, "ack_error"),
        (4, 2, "D", "", "", FALLBACK_EMAIL, "ack_error"),
        (5, 1, "A", "", "", FALLBACK_EMAIL, "receipt_reminder"),
        (5, 2, "B", "", "", FALLBACK_EMAIL, "receipt_reminder"),
    ]
    actual = ask(
        runs.trial_run,
        invoice_snapshots=rows,
        purchase_orders=[order("111111", None), order("111111", "01")],
    )
    assert_same_rows(actual, [(*row, "trial@example.com") for row in expected])


def test_supplier_contact_lists(ask):
    order_rows = [
        order("1", "02", on=-31),
        order("1", "03", on=-32),
        order("1", "01"),
        order("1", "01"),
        order("1", None),
    ]
    contacts = [
        make_contact("01", "B@example.com; a@example.com;"),
        make_contact("01", "a@example.com"),
        make_contact("02", " ; "),
    ]
    order_rows += [order("1", "09", "901"), order("1", "09", None)]
    actual = ask(
        orders.supplier_contact_lists,
        purchase_orders=order_rows,
        warehouse_contacts=contacts,
    )
    assert_same_rows(
        actual,
        [("900", "01,02", "a@example.com;b@example.com", 1), ("901", "09", None, 1)],
    )


def test_lookup_window_coverage(ask):
    rows = [
        invoice("A", order_ref="111111"),
        invoice("A", order_ref="111111"),
        invoice("B", order_ref="999999"),
    ]
    order_rows = [
        order("111111", None, fecha="2023/11/15"),
        *[order("111111", "01", fecha="2023/10/14")] * 2,
    ]
    expected = [
        (1, 1, 2, 0, None),
        (1, 2, 2, 1, 0.0),
        (1, 3, 2, 1, 0.0),
        (1, 6, 2, 1, 1.0),
        (1, 12, 2, 1, 1.0),
    ]
    assert_same_rows(
        ask(
            orders.lookup_window_coverage,
            invoice_snapshots=rows,
            purchase_orders=order_rows,
        ),
        expected,
    )


def test_order_supplier_mismatches(ask):
    suppliers_by_order = {
        "111111": ("7", "10", "10", None),
        "222222": ("9.00-1", "7"),
        "333333": (None,),
        "444444": (),
    }
    rows = [
        invoice(f"cites {order_no}", order_ref=order_no)
        for order_no in suppliers_by_order
    ]
    order_rows = [
        order(order_no, "01", supplier)
        for order_no in suppliers_by_order
        for supplier in suppliers_by_order[order_no]
    ]
    actual = ask(
        orders.order_supplier_mismatches,
        invoice_snapshots=rows,
        purchase_orders=order_rows,
    )
    assert actual == [("cites 111111", "900", "111111", "10", 2)]


def test_export_quality_profile(ask):
    payment_forms = ("Credito", " Credito", "credito", "Crédito", " ", None)
    rows = [
        exported(invoice("A", payment_form=form, due_date="2023/02/29"))
        for form in payment_forms
    ]
    profile = {
        column: metrics
        for column, *metrics in ask(quality.export_quality_profile, invoice_export=rows)
    }
    assert len(profile) == 18
    assert profile["forma_pago"] == [6, 1, 1, 1, 3, 8, 1]
    assert profile["vence_documento"] == [6, 0, 0, 0, 1, 10, 6]
    assert profile["cufe"] == [6, 6, 0, 0, 0, None, 0]


def test_export_load_summary(ask):
    rows = [
        invoice("A", document_date=doc_date)
        for doc_date in (day(-31), day(-30), day(1), None)
    ]
    rows += [invoice("A", "aaa.", document_date=DAY), invoice(None)]
    expected = [
        ("too_old", 1, 1, 1),
        ("loaded", 3, 1, 2),
        ("too_new", 1, 1, 1),
        ("quarantined", 1, 1, 1),
    ]
    assert_same_rows(
        ask(quality.export_load_summary, invoice_export=list(map(exported, rows))),
        expected,
    )


def test_document_number_collisions(ask):
    rows = [
        *make_invoice_history("A", "a...", "aaa."),
        *[invoice("A", on=1, supplier_id="901")] * 2,
    ]
    rows += [invoice("B"), invoice("B", supplier_id=None)]
    actual = ask(
        quality.document_number_collisions,
        invoice_snapshots=rows,
        notice_ledger=[entry("A", closed=True)],
    )
    assert_same_rows(
        actual,
        [
            ("A", "900", 2, DAY, day(1), True, True),
            ("A", "901", 2, day(1), day(1), False, True),
        ],
    )


def test_refiled_invoices(ask):
    rows = [
        invoice("B", invoice_uid="AB", source_id="9"),
        invoice("A", "aaa.", on=1, invoice_uid="ab", source_id="9"),
    ]
    rows += [
        invoice(None, invoice_uid="ab", source_id="10"),
        invoice("C", invoice_uid="cd"),
    ]
    rows += make_invoice_history("C", "a...", "a...", invoice_uid="cd", source_id="1")
    expected = [
        ("ab", "9", "A", DAY, 2, False, True),
        ("ab", "10", None, DAY, 2, True, False),
    ]
    assert_same_rows(ask(quality.refiled_invoices, invoice_snapshots=rows), expected)


def test_contact_gaps(ask):
    order_rows = [
        order("1", "8", on=-92),
        order("1", "8", None),
        order("1", "7", on=-93),
    ]
    contacts = [
        make_contact("08", "a@example.com;"),
        make_contact("02", None, estado="INACTIVA"),
        make_contact("02", " "),
    ]
    actual = ask(
        quality.contact_gaps,
        purchase_orders=order_rows,
        warehouse_contacts=[*contacts, make_contact("03", "b")],
    )
    warehouse_02_gaps = [
        ("02", problem, 0, 0) for problem in ("listed_twice", "no_email", "inactive")
    ]
    assert_same_rows(
        actual,
        [("8", "unlisted", 2, 1), ("03", "no_separator", 0, 0), *warehouse_02_gaps],
    )


def test_supplier_scorecard(ask):
    rows = [
        *make_invoice_history("A", "e...", "aaa.", order_ref="123456"),
        invoice("B", "aa.a", on=4),
        invoice("D"),
    ]
    rows += [invoice("C", "aaa.", document_date=None), invoice("E", supplier_id=None)]
    rows += [invoice("F", supplier_id="901"), invoice("F", supplier_id="902")]
    expected = [("900", 4, 0.25, 1, 3, 1, 5.5), ("901", 1, 0.0, 0, 0, 0, None)]
    assert_same_rows(
        ask(suppliers.supplier_scorecard, invoice_snapshots=rows), expected
    )


def test_supplier_error_spikes(ask):
    rows = []
    for supplier, baseline_count, offset in [
        ("900", 20, -14),
        ("901", 20, -15),
        ("902", 19, -1),
        (None, 20, -1),
    ]:
        rows += [
            invoice(f"{supplier}/{invoice_no}", on=offset, supplier_id=supplier)
            for invoice_no in range(baseline_count)
        ]
        rows += [
            invoice(f"{supplier}/{invoice_no}", "e...", supplier_id=supplier)
            for invoice_no in (0, 1, 2, 2)
        ]
    actual = ask(suppliers.supplier_error_spikes, invoice_snapshots=rows)
    assert_same_rows(actual, [("900", DAY, 3, 3, 1 / 22, 63**0.5)])


def test_settlement_probability(ask):
    rows = [
        *make_invoice_history("A", "a...", "a...", "aaa.", "a..."),
        *make_invoice_history("B", "e...", "...."),
        invoice("B", "aaa.", on=1),
    ]
    rows += make_invoice_history("C", "a...", "aaa.", supplier_id=None)
    expected = [("900", RECEIPT, 2, 1 - 0.5**10), ("900", "error", 1, 0.0)]
    assert_same_rows(ask(suppliers.settlement_odds, invoice_snapshots=rows), expected)


def test_exception_list_near_misses(ask):
    rows = [
        invoice(document, supplier_id="9.00-1", supplier_name="Ñandú S.A.")
        for document in ("A", "A", "B", None)
    ]
    rows += [
        invoice("C", supplier_id="555", supplier_name="nandu sa"),
        invoice("D", supplier_name="nandu sa"),
    ]
    rows += [invoice("E", supplier_id="-1", supplier_name="...")]
    exception_rows = [
        listing("900", None, nombre="NANDU SA"),
        listing("-2", None, nombre="!!"),
    ]
    actual = ask(
        suppliers.exception_list_near_misses,
        invoice_snapshots=rows,
        exception_suppliers=exception_rows,
    )
    assert_same_rows(
        actual, [("9.00-1", "900", True, True, 2), ("555", "900", False, True, 1)]
    )


def test_stream_current_invoices(ask):
    rows = [
        invoice("A", "pa..", on=2, supplier_id=None),
        invoice("A", "aa..", on=2, supplier_id=None),
        invoice("A"),
    ]
    actual = ask(
        streams.stream_current_invoices, invoice_snapshots=[*rows, invoice(None)]
    )
    assert actual == [
        ("A", DAY, day(2), None, "credito", "", "a", "a", ".", ".", DECISION)
    ]


def test_stream_stage_counts(ask):
    rows = [
        invoice("A"),
        invoice("A"),
        invoice("A", "aa..", buyer_city="X"),
        invoice("B", inserted_at=at(0, 23)),
    ]
    actual = ask(
        streams.stream_stage_counts,
        invoice_snapshots=[*rows, invoice(None), invoice("C", payment_form=None)],
    )
    assert_same_rows(
        actual, [(DAY, None, RECEIPT, 2, at(0, 23)), (DAY, "X", DECISION, 1, at(0))]
    )


def test_stream_overdue_alerts(ask):
    rows = [
        *make_invoice_history("A", "aa..", None, "aa..", "aa..", "aaa."),
        invoice("A", "aaa.", on=3),
        *make_invoice_history("B", *["a..."] * 7),
    ]
    rows += [
        *make_invoice_history("C", *["a..."] * 6),
        invoice("C"),
        *make_invoice_history(None, *["aa.."] * 3),
    ]
    expected = [("A", DECISION, DAY, day(3), day(4)), ("B", RECEIPT, DAY, day(6), None)]
    assert_same_rows(
        ask(streams.stream_overdue_alerts, invoice_snapshots=rows), expected
    )


def test_stream_order_matches(ask):
    rows = [
        invoice("A", order_ref="111111", document_date=doc_date)
        for doc_date in (DAY, DAY, None, date.min, date.max)
    ]
    order_rows = [
        *(order("111111", "01", on=offset) for offset in (-91, -90, -90, 30, 31)),
        order("111111", None),
    ]
    order_rows += [
        order("111111", "01", fecha=placeholder)
        for placeholder in ("0001/01/01", "9999/12/31")
    ]
    date_pairs = [
        (DAY, day(-90)),
        (DAY, day(30)),
        (date.min, date.min),
        (date.max, date.max),
    ]
    actual = ask(
        streams.stream_order_matches, invoice_snapshots=rows, purchase_orders=order_rows
    )
    assert_same_rows(
        actual,
        [
            ("A", doc_date, "111111", "01", order_date)
            for doc_date, order_date in date_pairs
        ],
    )


def test_bouncing_addresses(ask):
    log = [
        event(1, 1, "bounced"),
        event(2, 2, "delivered"),
        event(3, 3, "bounced"),
        event(4, 4, "deferred", on=1),
    ]
    log += [
        event(5, 5, "delivered", on=1),
        event(6, 5, "Bounced", " A@example.com", on=1),
    ]
    log += [
        event(7, 6, "bounced", on=2),
        *(event(item_id, item_id, "bounced", "b@example.com") for item_id in (8, 9, 9)),
    ]
    contacts = [
        make_contact("02", "b@example.com; A@example.com"),
        make_contact("01", "a@example.com"),
    ]
    contacts += [make_contact(None, "a@example.com")]
    actual = ask(mail.dead_mailboxes, delivery_log=log, warehouse_contacts=contacts)
    assert actual == [("a@example.com", 3, at(0), at(0), "01,02", 0)]
