"""Edge-case tests for order analytics."""

from decimal import Decimal

from invoice_chaser.analytics.orders import (
    suggest_order_numbers,
    compute_pending_order_value,
)
from tests.comparing import to_multiset
from tests.rows import RUN_PARAMS, invoice, order


def test_outstanding_amounts_sum_without_precision_loss(make_inputs):
    max_order = order("123456", "01", vr_pendiente="$ 999,999,999,999,999.99")
    inputs = make_inputs(
        invoice_snapshots=[
            invoice("A", "a...", "123456"),
            invoice("B", "a...", "OC 123456"),
        ],
        purchase_orders=[
            max_order,
            max_order,
            max_order | {"observaciones": ""},
            order("123456", "01", vr_pendiente="n/a"),
        ],
    )
    totals = compute_pending_order_value(
        inputs.snapshots, inputs.order_grid, RUN_PARAMS
    )
    assert to_multiset(totals) == to_multiset(
        [("01", 3, 1, 1, Decimal("1999999999999999.98"))]
    )


def test_suggests_order_number_for_each_typo_type(make_inputs):
    expected = {
        "110-001": ("110001", 0, 1),
        "11001": ("110001", 1, 1),
        "1100001": ("110001", 1, 1),
        "110009": ("110001", 1, 2),
    }
    inputs = make_inputs(
        invoice_snapshots=[
            invoice("A", "a...", order_ref)
            for order_ref in (*expected, "OC 110001", "110099", "555554")
        ],
        purchase_orders=[
            order("110001", "01"),
            order("110002", "01"),
            order("555555", "01", supplier="another"),
        ],
    )
    suggestions = suggest_order_numbers(inputs.snapshots, inputs.orders, RUN_PARAMS)
    assert {row.order_ref: row[3:] for row in suggestions.collect()} == expected
