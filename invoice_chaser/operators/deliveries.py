"""Derive message outcomes and bouncing addresses from the mailer's cleaned delivery log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from invoice_chaser.codes import DeliveryStatus
from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.functions.text import null_if_empty, split_addresses
from invoice_chaser.operators.notices import MESSAGE_KEY_COLUMNS
from invoice_chaser.operators.skew import aggregate_per_key


def is_valid_event() -> Column:
    """Return whether a log row has an item ID, an address and a known outcome. Never null."""
    is_known_outcome = col("outcome").isin(
        DeliveryStatus.DELIVERED, DeliveryStatus.DEFERRED, DeliveryStatus.BOUNCED
    )
    return (
        col("item_id").isNotNull()
        & col("address").isNotNull()
        & coalesce(is_known_outcome, lit(False))
    )


def _last_event() -> Column:
    return F.max(struct("logged_at", "event_id", "outcome")).alias("event")


def compute_message_outcomes(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Return each message's `status` and latest event time, given `messages` with one row per item.

    Only the latest event per address counts. A message is delivered if it reached any address, and
    bounced if it bounced at all of them.
    """
    events = messages.select("item_id", *MESSAGE_KEY_COLUMNS).join(
        log.filter(is_valid_event()), "item_id", "left"
    )
    outcome = col("event.outcome")
    status_priority = (
        DeliveryStatus.DELIVERED,
        DeliveryStatus.DEFERRED,
        DeliveryStatus.BOUNCED,
    )
    status = coalesce(
        *(when(any_row(outcome == name), name) for name in status_priority),
        lit(DeliveryStatus.UNLOGGED)
    )
    latest_events = events.groupBy(*MESSAGE_KEY_COLUMNS, "address").agg(_last_event())
    last_event_at = F.max("event.logged_at").alias("last_event_at")
    return aggregate_per_key(
        latest_events, MESSAGE_KEY_COLUMNS, status.alias("status"), last_event_at
    )


def find_unmatched_events(messages: DataFrame, log: DataFrame) -> DataFrame:
    """Return the log rows that are invalid or match no message."""
    return log.filter(~is_valid_event()).unionByName(
        log.filter(is_valid_event()).join(messages, "item_id", "left_anti")
    )


def find_bouncing_addresses(
    log: DataFrame,
    warehouses: DataFrame,
    exception_suppliers: DataFrame,
    min_bounces: int = 3,
) -> DataFrame:
    """Return addresses with at least `min_bounces` bounces since their last successful delivery, if any.

    Each row includes the warehouses and the number of suppliers that use the address. Only the latest
    event per email counts, and emails that are still deferred are ignored. Consecutive bounces are found
    with aggregations and a join, since a window would sort the high-volume fallback mailbox in one task.
    """
    latest_events = aggregate_per_key(
        log.filter(is_valid_event()), ["address", "item_id"], _last_event()
    )
    outcome = col("event.outcome")
    last_delivered = aggregate_per_key(
        latest_events.filter(outcome == DeliveryStatus.DELIVERED),
        ["address"],
        F.max("event").alias("delivered"),
    )
    bounced = latest_events.filter(outcome == DeliveryStatus.BOUNCED).join(
        last_delivered, "address", "left"
    )
    consecutive_bounces = aggregate_per_key(
        bounced.filter(col("delivered").isNull() | (col("event") > col("delivered"))),
        ["address"],
        count("*").alias("bounces"),
        F.min("event.logged_at").alias("failing_since"),
        F.max("delivered.logged_at").alias("last_delivered_at"),
    )

    def aggregate_by_address(sheet: DataFrame, agg_expr: Column) -> DataFrame:
        return aggregate_per_key(
            sheet.withColumn("address", explode(split_addresses("email"))),
            ["address"],
            agg_expr,
        )

    warehouse_codes = null_if_empty(
        array_join(sort_array(collect_set("warehouse")), ",")
    )
    return (
        consecutive_bounces.filter(col("bounces") >= min_bounces)
        .join(
            aggregate_by_address(warehouses, warehouse_codes.alias("warehouses")),
            "address",
            "left",
        )
        .join(
            aggregate_by_address(
                exception_suppliers, count_distinct("supplier_id").alias("suppliers")
            ),
            "address",
            "left",
        )
        .fillna({"suppliers": 0})
    )
