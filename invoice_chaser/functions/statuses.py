"""Predicates and derived columns based on the four statuses and payment form of a cleaned row.

Null or unknown codes match no status check. Predicates may therefore evaluate to null, which filters
treat as false. Compare against `stage()` when a non-null result is required.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from invoice_chaser.codes import NoticeKind, Route, Stage

# Lowercased status codes and payment forms from the invoice grid.
DONE_CODES = ("a", "p")
NOT_ISSUED = "."
FAILED = "e"
KNOWN_CODES = (*DONE_CODES, NOT_ISSUED, FAILED)
CREDIT = "credito"
CASH = "contado"


def is_done(status_col: str) -> Column:
    return col(status_col).isin(*DONE_CODES)


def is_not_issued(status_col: str) -> Column:
    return col(status_col) == NOT_ISSUED


def has_failed(status_col: str) -> Column:
    return col(status_col) == FAILED


def is_credit() -> Column:
    return col("payment_form") == CREDIT


def has_error() -> Column:
    """Return whether the acknowledgement or goods receipt failed. Acceptance and claim errors are ignored."""
    return has_failed("ack") | has_failed("receipt")


def is_received() -> Column:
    """Return whether both the invoice acknowledgement and the goods receipt are complete."""
    return is_done("ack") & is_done("receipt")


def awaits_receipt() -> Column:
    return is_done("ack") & is_not_issued("receipt")


def awaits_decision() -> Column:
    return is_received() & is_not_issued("acceptance") & is_not_issued("claim")


def is_settled() -> Column:
    return is_received() & (is_done("acceptance") | is_done("claim"))


def is_pending() -> Column:
    return awaits_receipt() | awaits_decision()


def needs_action() -> Column:
    return has_error() | is_pending()


def stage() -> Column:
    """Derive the row's `Stage`. The result is never null."""
    return (
        when(has_error(), Stage.ERROR)
        .when(awaits_receipt(), Stage.AWAITING_RECEIPT)
        .when(awaits_decision(), Stage.AWAITING_DECISION)
        .when(is_settled(), Stage.SETTLED)
        .otherwise(Stage.OTHER)
    )


def has_advanced(from_stage_col: str, to_stage_col: str) -> Column:
    """Return whether the stage in `to_stage_col` is further along than the pending stage in `from_stage_col`."""
    was_received = (col(from_stage_col) == Stage.AWAITING_RECEIPT) & (
        col(to_stage_col) == Stage.AWAITING_DECISION
    )
    return was_received | (col(to_stage_col) == Stage.SETTLED)


def derive_notice_kind() -> Column:
    """Derive the `NoticeKind` from a work item's route and statuses, or null if no notice is required."""
    is_error_route = col("route") == Route.STATUS_ERROR
    return (
        when(is_error_route & has_failed("ack"), NoticeKind.ACK_ERROR)
        .when(is_error_route & has_failed("receipt"), NoticeKind.RECEIPT_ERROR)
        .when(awaits_receipt(), NoticeKind.RECEIPT_REMINDER)
        .when(is_received(), NoticeKind.DECISION_REMINDER)
        .when(is_done("ack"), None)
        .otherwise(NoticeKind.MANUAL)
    )
