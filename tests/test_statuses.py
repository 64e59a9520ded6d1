"""Tests for the stage and notice kind derived from every combination of status codes."""

from itertools import product

from invoice_chaser.functions import statuses
from invoice_chaser.schemas import STATUS_FIELDS
from tests.rows import make_df

STATUS_CODES = ("a", "p", "e", ".", "x", None)
DONE_CODES = ("a", "p")


def expected_stage(ack, receipt, acceptance, claim):
    if "e" in (ack, receipt):
        return "error"
    if ack in DONE_CODES and receipt == ".":
        return "awaiting_receipt"
    if (
        ack in DONE_CODES
        and receipt in DONE_CODES
        and (acceptance, claim) == (".", ".")
    ):
        return "awaiting_decision"
    if (
        ack in DONE_CODES
        and receipt in DONE_CODES
        and (acceptance in DONE_CODES or claim in DONE_CODES)
    ):
        return "settled"
    return "other"


def expected_kind(route, ack, receipt):
    if route == 4 and "e" in (ack, receipt):
        return "ack_error" if ack == "e" else "receipt_error"
    if ack not in DONE_CODES:
        return "manual"
    return {
        ".": "receipt_reminder",
        "a": "decision_reminder",
        "p": "decision_reminder",
    }.get(receipt)


def test_derives_stage_for_every_status_combination(spark):
    df = make_df(spark, product(STATUS_CODES, repeat=4), STATUS_FIELDS)
    classified_rows = df.select(
        "*", statuses.stage(), statuses.is_pending(), statuses.needs_action()
    ).collect()
    assert len(classified_rows) == 6**4
    for *codes, stage, is_pending, needs_action in classified_rows:
        assert stage == expected_stage(*codes), codes
        assert bool(is_pending) == stage.startswith("awaiting"), codes
        assert bool(needs_action) == (bool(is_pending) or stage == "error"), codes


def test_derives_notice_kind_for_every_route_and_status_combination(spark):
    df = make_df(
        spark, product(range(1, 6), *[STATUS_CODES] * 4), f"route int, {STATUS_FIELDS}"
    )
    for route, ack, receipt, *_, kind in df.select(
        "*", statuses.derive_notice_kind()
    ).collect():
        assert kind == expected_kind(route, ack, receipt), (route, ack, receipt)
