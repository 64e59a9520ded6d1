"""Build messages, alerts and audit records from work items. A separate mailer handles delivery."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    min_by,
    regexp_count,
    sha2,
    struct,
    to_date,
    to_json,
    when,
)

from invoice_chaser.codes import NoticeKind, Route
from invoice_chaser.functions.dates import combine_date_and_time
from invoice_chaser.functions.statuses import derive_notice_kind
from invoice_chaser.functions.text import fill_template, null_if_empty, split_addresses
from invoice_chaser.operators.skew import number_rows, aggregate_per_key
from invoice_chaser.params import RunParams

SKIPPED = "skipped"
MESSAGE_KEY_COLUMNS = ("run_date", "document", "kind", "recipient")


class Template(NamedTuple):
    """A message template. Each `{name}` placeholder is filled from the column of that name."""

    subject: str
    body: str


NOTICE_TEMPLATES = {
    NoticeKind.ACK_ERROR: Template(
        "Invoice acknowledgement failed",
        "The acknowledgement of invoice {document} ended in an error. Please issue it again.",
    ),
    NoticeKind.RECEIPT_ERROR: Template(
        "Goods receipt failed",
        "The goods receipt for invoice {document} ended in an error. Please issue it again.",
    ),
    NoticeKind.RECEIPT_REMINDER: Template(
        "Goods receipt outstanding",
        "Invoice {document} has no goods receipt yet. Please confirm whether the goods arrived.",
    ),
    NoticeKind.DECISION_REMINDER: Template(
        "Acceptance or claim outstanding",
        "The goods of invoice {document} have arrived. Please accept the invoice or raise a claim.",
    ),
    NoticeKind.MANUAL: Template(
        "Invoice needs a manual check",
        "No rule covers invoice {document} with order reference '{order_ref}'. Acknowledgement: "
        "'{ack}', receipt: '{receipt}', acceptance: '{acceptance}', claim: '{claim}'.",
    ),
}

ALERT_TEMPLATES = {
    Route.BY_ORDER: Template(
        "Lookup by order number found nothing",
        "Invoice {document} of supplier '{supplier_id}' cites order {order_no}, "
        "which is not among the recent orders.",
    ),
    Route.BY_SUPPLIER: Template(
        "Lookup by supplier found nothing",
        "Invoice {document} has no usable order number ('{order_ref}'), "
        "and supplier '{supplier_id}' has no recent orders.",
    ),
}


def deduplicate_queue(queue: DataFrame) -> DataFrame:
    """Deduplicate the cleaned queue, adding each item's `run_date`, `kind` and `deliveries` count.

    Retries appear as identical rows. `kind` is null for items without a document.
    """
    items = queue.groupBy(*queue.columns).agg(count("*").alias("deliveries"))
    return _classify(items)


def worklist_to_items(worklist: DataFrame, params: RunParams) -> DataFrame:
    """Convert worklist rows to items queued on their `run_date` at the run's time of day, with a null `item_id`."""
    queue_cols = {
        "item_id": lit(None).cast("bigint"),
        "warehouse": null_if_empty("warehouse"),
        "queued_at": combine_date_and_time("run_date", params.run_ts.time()),
        "deliveries": lit(1).cast("bigint"),
    }
    return _classify(worklist.withColumns(queue_cols))


def _kind() -> Column:
    return when(col("document").isNotNull(), derive_notice_kind())


def _classify(items: DataFrame) -> DataFrame:
    return items.withColumns({"run_date": to_date("queued_at"), "kind": _kind()})


def filter_notifiable_items(items: DataFrame) -> DataFrame:
    """Return the items that require a notice."""
    return items.filter(col("kind").isNotNull())


def get_queue_notices(queue: DataFrame) -> DataFrame:
    """Return the cleaned queue rows that require a notice, including retries. Does not shuffle."""
    return filter_notifiable_items(_classify(queue))


def kind_or_skipped() -> Column:
    return coalesce(_kind(), lit(SKIPPED))


def build_audit_rows(items: DataFrame) -> DataFrame:
    """Add an `outcome` to each item: its notice kind, or 'skipped'."""
    return items.withColumn("outcome", kind_or_skipped())


def recipient(params: RunParams) -> Column:
    """Return the first non-null of the redirect address, the item's contact and the fallback mailbox."""
    return coalesce(lit(params.redirect_to), "email", lit(params.fallback_email))


def _render_template_columns(
    selector_col: str,
    templates: Mapping[NoticeKind, Template] | Mapping[Route, Template],
) -> dict[str, Column]:
    def render_field(field: str) -> Column:
        return coalesce(
            *(
                when(col(selector_col) == code, fill_template(getattr(template, field)))
                for code, template in templates.items()
            )
        )

    return {field: render_field(field) for field in Template._fields}


def render_messages(
    notices: DataFrame,
    params: RunParams,
    templates: Mapping[NoticeKind, Template] = NOTICE_TEMPLATES,
) -> DataFrame:
    """Add `recipient`, `subject`, `body` and `message_key` to each notice.

    The key depends only on the run date, invoice, kind and recipient, so a mailer can use it to
    deduplicate messages, even across reruns.
    """
    with_recipient = notices.withColumn("recipient", recipient(params))
    message_key = sha2(to_json(struct(*MESSAGE_KEY_COLUMNS)), 256)
    return with_recipient.withColumns(
        {"message_key": message_key, **_render_template_columns("kind", templates)}
    )


def render_distinct_messages(queue: DataFrame, params: RunParams) -> DataFrame:
    """Render one message per run date, invoice, kind and recipient, from the cleaned queue row with the lowest `item_id`."""
    notices = get_queue_notices(queue).withColumn("recipient", recipient(params))
    non_key_cols = [name for name in queue.columns if name not in MESSAGE_KEY_COLUMNS]
    first_items = aggregate_per_key(
        notices,
        MESSAGE_KEY_COLUMNS,
        min_by(struct(*non_key_cols), "item_id").alias("item"),
    )
    return render_messages(first_items.select(*MESSAGE_KEY_COLUMNS, "item.*"), params)


def render_alerts(misses: DataFrame, params: RunParams) -> DataFrame:
    """Add an alert's `recipient`, `subject` and `body` to each lookup miss."""
    address = lit(params.redirect_to or params.ops_email)
    return misses.withColumns(
        {"recipient": address, **_render_template_columns("route", ALERT_TEMPLATES)}
    )


def build_recipient_digest(messages: DataFrame, fallback_email: str) -> DataFrame:
    """Build a numbered list of notices per run date and individual address.

    An entry in a recipient list is valid if it contains exactly one '@'. Messages with no valid address go
    to the fallback mailbox. That key is heavily skewed, so row numbering is distributed across tasks.
    """
    valid_addresses = F.filter(
        split_addresses("recipient"),
        lambda address: regexp_count(address, lit("@")) == 1,
    )
    lines = (
        messages.select(
            "run_date",
            "kind",
            "document",
            explode_outer(valid_addresses).alias("address"),
        )
        .fillna({"address": fallback_email})
        .distinct()
    )
    numbered = number_rows(
        lines, group=["run_date", "address"], order=["kind", "document"]
    )
    return numbered.select(
        "run_date", "address", "line", "line_count", "kind", "document"
    )
