"""Jobs that reconcile queued messages against the mailer's delivery log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from invoice_chaser.codes import DeliveryStatus
from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.operators.deliveries import (
    compute_message_outcomes,
    find_unmatched_events,
)
from invoice_chaser.operators.ledger import REMINDER_COUNTERS, at_cap, is_reminder
from invoice_chaser.operators.notices import MESSAGE_KEY_COLUMNS, recipient
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.params import RunParams
from invoice_chaser.plans.backlog import apply_journal, load_stored_inputs
from invoice_chaser.plans.passes import RunInputs
from invoice_chaser.plans.progress import LedgerProgress
from invoice_chaser.scratch import materialized
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.store import Store


def reconcile_deliveries(
    store: Store,
    delivery_log: DataFrame,
    params: RunParams,
    inputs: RunInputs | None = None,
) -> DataFrame:
    """Retract bounced reminders from the ledger and return the journal's undelivered messages.

    The items of a bounced reminder are retracted in the journal, and reinstated if it is later reported
    as delivered. Only the affected invoices are replayed from that day on, through any runs that counted
    those items, so a follow-up that they had ended resumes. The replay uses `inputs`, which defaults to
    the stored inputs. A reminder past the replay horizon remains counted, once, and is reported by
    `counted_bounces`. If no item is retracted or reinstated, the ledger is left unchanged.

    The cleaned `delivery_log` must contain all events for the messages it mentions; other messages are unaffected.
    Unmatched log rows are quarantined. Each returned message includes its invoice's maximum corrected counters.
    """
    messages = store.journal.notices().withColumn("recipient", recipient(params))
    status = col("status")
    outcomes = materialized(compute_message_outcomes(messages, delivery_log))
    logged_reminders = messages.join(
        outcomes.filter(is_reminder() & (status != DeliveryStatus.UNLOGGED)),
        list(MESSAGE_KEY_COLUMNS),
    )
    run_concurrently(
        store.spark,
        lambda: store.journal.revise(
            logged_reminders.select(
                "item_id", (status != DeliveryStatus.BOUNCED).alias("counts")
            )
        ),
        lambda: store.delivery_quarantine.replace(
            params.run_date, find_unmatched_events(messages, delivery_log)
        ),
    )
    apply_journal(store, params, inputs or load_stored_inputs(store))
    undelivered = outcomes.filter(status != DeliveryStatus.DELIVERED)
    ledger_rows = store.ledger.versions().rows_of(undelivered)
    counters = aggregate_per_key(
        ledger_rows,
        ["document"],
        *(F.max(name).alias(name) for name in REMINDER_COUNTERS),
    )
    return (
        undelivered.join(counters, "document", "left")
        .select(*undelivered.columns, *REMINDER_COUNTERS)
        .fillna(0)
    )


def counted_bounces(store: Store, params: RunParams) -> DataFrame:
    """Return the bounced reminder items that no replay has reverted, for manual review.

    Either their day is past the replay horizon or a later run's snapshot is missing. Each includes its invoice's maximum
    counters and its `closed` and `at_cap` flags. If the invoice is at a cap, the bounce may have ended its follow-up.
    """
    progress = LedgerProgress(store)
    items = materialized(store.journal.overcounted(progress.journal_seen))
    invoice_states = aggregate_per_key(
        progress.ledger.rows_of(items),
        ["document"],
        *(F.max(name).alias(name) for name in REMINDER_COUNTERS),
        any_row(col("closed")).alias("closed"),
        any_row(at_cap(params)).alias("at_cap"),
    )
    enriched_items = items.withColumn("recipient", recipient(params)).join(
        invoice_states, "document"
    )
    return enriched_items.select(
        "item_id", *MESSAGE_KEY_COLUMNS, *REMINDER_COUNTERS, "closed", "at_cap"
    )
