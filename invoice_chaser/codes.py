"""Enums for the codes used in stored tables and query results."""

from enum import IntEnum, StrEnum


class Route(IntEnum):
    """Lookup strategy used to resolve an invoice's contact."""

    BY_ORDER = 1
    LISTED_SUPPLIER = 2
    BY_SUPPLIER = 3
    STATUS_ERROR = 4
    UNRESOLVED = 5
    NOT_HANDLED = 6


class Stage(StrEnum):
    """Lifecycle stage of an invoice, derived from its four status columns."""

    ERROR = "error"
    AWAITING_RECEIPT = "awaiting_receipt"
    AWAITING_DECISION = "awaiting_decision"
    SETTLED = "settled"
    OTHER = "other"


class NoticeKind(StrEnum):
    """Type of notice required for a work item."""

    ACK_ERROR = "ack_error"
    RECEIPT_ERROR = "receipt_error"
    RECEIPT_REMINDER = "receipt_reminder"
    DECISION_REMINDER = "decision_reminder"
    MANUAL = "manual"


class ExtractionMethod(StrEnum):
    """Method used to extract an order number from an invoice's order reference."""

    DIRECT = "direct"
    RESCUED = "rescued"
    NONE = "none"


class DeliveryStatus(StrEnum):
    """Delivery status of an email according to the mailer's log."""

    DELIVERED = "delivered"
    DEFERRED = "deferred"
    BOUNCED = "bounced"
    UNLOGGED = "unlogged"


class RejectionReason(StrEnum):
    """Reason a snapshot row cannot be processed for its run date."""

    UNDATED = "undated"
    NO_EARLIER_LEDGER = "no_earlier_ledger"
    SNAPSHOT_GONE = "snapshot_gone"
    LATER_SNAPSHOT_GONE = "later_snapshot_gone"
