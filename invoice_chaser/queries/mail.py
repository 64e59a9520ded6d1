"""Queries on notice queue processing and delivery outcomes."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.operators import deliveries, notices
from invoice_chaser.params import RunParams
from invoice_chaser.plans import queue, upkeep
from invoice_chaser.plans.deliveries import reconcile_deliveries
from invoice_chaser.queries.common import (
    MORNING_RUN,
    create_store,
    open_inputs,
    create_store_with_ledger,
)


def _move_item_id_first(df: DataFrame) -> DataFrame:
    return df.select("item_id", *df.drop("item_id").columns)


def write_outbox(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Store and return a message for each work item that requires a notice. No email is sent."""
    return _move_item_id_first(
        queue.write_outbox(
            create_store(spark), open_inputs(spark, data_dir).queue, params
        )
    )


def notice_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each work item's audit record: its outcome, contact and occurrence count."""
    return _move_item_id_first(
        queue.write_audit(create_store(spark), open_inputs(spark, data_dir).queue)
    )


def recipient_digest(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Aggregate queued notices into one numbered digest per day and address, instead of one email per notice."""
    messages = notices.render_messages(
        notices.get_queue_notices(open_inputs(spark, data_dir).queue), params
    )
    return notices.build_recipient_digest(messages, params.fallback_email)


def undelivered_notices(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Return queued messages that reached no recipient, with the counters after retracting bounced reminders."""
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    store.journal.add(inputs.queue)
    return reconcile_deliveries(store, inputs.delivery_log, params)


def closings_after_bounces(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Return the stored ledger after recording the queue, running the day's ledger close and retracting bounces.

    Entries stay closed unless their closure depended on a bounced reminder.
    """
    inputs = open_inputs(spark, data_dir)
    store = create_store_with_ledger(inputs, params)
    queue.record_queue(store, inputs.queue)
    upkeep.close_stored_ledger(store, inputs.snapshots, params)
    reconcile_deliveries(store, inputs.delivery_log, params)
    return store.ledger.read()


def dead_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that bounce repeatedly, with their associated warehouses and supplier count."""
    inputs = open_inputs(spark, data_dir)
    return deliveries.find_bouncing_addresses(
        inputs.delivery_log, inputs.warehouses, inputs.exception_suppliers
    )
