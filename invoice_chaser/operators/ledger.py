"""Maintain the ledger, which records the notices sent for each invoice and whether its follow-up has ended.

Invoices are identified by number alone, so two suppliers that use the same number share ledger
rows. An invoice can have several rows; any closed row ends its follow-up. The closed row added by
an error or manual notice is marked `sealed`: later reminders are never merged into it.

Jobs that update a stored ledger work on *keyed* rows (see `to_keyed_ledger`). These have a `sealed`
flag and use an empty string for a null `document`, so it can serve as a grouping and join key.
Cleaned documents are never empty, so the placeholder matches no snapshot row or notice.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from invoice_chaser.codes import NoticeKind
from invoice_chaser.functions.aggregates import (
    any_row,
    first_row_by,
    descending_time_key,
)
from invoice_chaser.functions.statuses import is_settled
from invoice_chaser.functions.text import null_if_empty
from invoice_chaser.operators.days import filter_by_day
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.operators.states import drop_null_documents
from invoice_chaser.params import RunParams
from invoice_chaser.schemas import LEDGER, STATUSES, column_names

LEDGER_COLUMNS = column_names(LEDGER)
REMINDER_COUNTERS = {
    "receipt_reminders": NoticeKind.RECEIPT_REMINDER,
    "decision_reminders": NoticeKind.DECISION_REMINDER,
}
CHANGE_KEY = ["document", "changed_on", "revision"]

# Columns that a notice writes to the ledger. Ties between notices are broken by these columns, ascending.
NOTICE_VALUE_COLUMNS = ("route", "email", "order_ref", *STATUSES, "updated_at")


def is_tacitly_accepted(params: RunParams) -> Column:
    return col("decision_reminders") >= params.decision_cap


def reminders_exhausted(params: RunParams) -> Column:
    return col("receipt_reminders") >= params.receipt_cap


def at_cap(params: RunParams, counters: Mapping[str, Column] | None = None) -> Column:
    """Return whether either reminder counter has reached its cap. `counters` overrides the row's own columns."""
    if counters is None:
        return is_tacitly_accepted(params) | reminders_exhausted(params)
    receipt_reminders = counters["receipt_reminders"]
    decision_reminders = counters["decision_reminders"]
    return (decision_reminders >= params.decision_cap) | (
        receipt_reminders >= params.receipt_cap
    )


def get_settled_documents(snapshots: DataFrame, day: date) -> DataFrame:
    """Return `document` and a `settled` flag for each settled snapshot row on `day`, regardless of payment form."""
    return (
        filter_by_day(snapshots, day)
        .filter(is_settled())
        .select("document", lit(True).alias("settled"))
    )


def close_ledger(
    ledger: DataFrame, snapshots: DataFrame, params: RunParams
) -> DataFrame:
    """Close rows that have reached a reminder cap or whose invoice is settled on the run date."""
    return close_rows(ledger, get_settled_documents(snapshots, params.run_date), params)


def close_rows(ledger: DataFrame, settled: DataFrame, params: RunParams) -> DataFrame:
    """Close rows that have reached a cap or whose document is in `settled`. No rows are added, dropped or reopened."""
    flagged = ledger.join(
        aggregate_per_key(settled, ["document"]).withColumn("settled", lit(True)),
        "document",
        "left",
    )
    is_closed = col("closed") | at_cap(params) | col("settled").isNotNull()
    return flagged.withColumn("closed", is_closed).select(*ledger.columns)


def compute_closing_changes(
    ledger: DataFrame, settled: DataFrame, params: RunParams
) -> DataFrame:
    """Apply `close_rows` to a keyed ledger and return all rows of invoices with a newly closed row."""
    updated = close_rows(ledger.withColumn("was_open", ~col("closed")), settled, params)
    changed_documents = aggregate_per_key(
        updated.filter(col("was_open") & col("closed")), ["document"]
    )
    return updated.join(changed_documents, "document", "left_semi").select(
        *ledger.columns
    )


def get_closed_documents(ledger: DataFrame) -> DataFrame:
    """Return the distinct documents whose follow-up has ended."""
    return aggregate_per_key(drop_null_documents(ledger).filter("closed"), ["document"])


def get_closed_by_run_day(
    ledger: DataFrame, snapshots: DataFrame, params: RunParams
) -> DataFrame:
    """Compute `get_closed_documents(close_ledger(...))` in one aggregation, without shuffling ledger rows."""
    closed_flags = ledger.select(
        "document", (col("closed") | at_cap(params)).alias("closed")
    )
    all_flags = closed_flags.unionByName(
        get_settled_documents(snapshots, params.run_date), allowMissingColumns=True
    )
    has_ended = any_row(col("closed")) | (
        any_row(col("settled")) & (count("closed") > 0)
    )
    return (
        aggregate_per_key(
            drop_null_documents(all_flags), ["document"], has_ended.alias("ended")
        )
        .filter("ended")
        .select("document")
    )


def mark_closed(df: DataFrame, closed_documents: DataFrame) -> DataFrame:
    """Add a `ledger_closed` flag indicating whether the row's invoice is in `closed_documents`."""
    flagged = df.join(
        closed_documents.withColumn("ledger_closed", lit(True)), "document", "left"
    )
    return flagged.fillna({"ledger_closed": False})


def get_last_notice_day(ledger: DataFrame) -> date | None:
    """Return the date of the ledger's latest `updated_at`, or None if there is none."""
    return ledger.agg(F.max("updated_at").cast("date")).first()[0]


def is_reminder() -> Column:
    return col("kind").isin(*REMINDER_COUNTERS.values())


def with_sealed_flag(ledger: DataFrame) -> DataFrame:
    """Ensure the ledger has a non-null `sealed` column, defaulting to false for rows from other sources."""
    return (
        ledger.fillna({"sealed": False})
        if "sealed" in ledger.columns
        else ledger.withColumn("sealed", lit(False))
    )


def to_keyed_ledger(ledger: DataFrame) -> DataFrame:
    return with_sealed_flag(ledger).fillna({"document": ""})


def from_keyed_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("document", null_if_empty("document")).select(
        *LEDGER_COLUMNS
    )


def filter_by_documents(
    df: DataFrame, documents: DataFrame | None, how: str = "left_semi"
) -> DataFrame:
    """Filter rows with a null-safe join to `documents` on `document`. Return all rows if `documents` is None."""
    if documents is None:
        return df
    return df.join(
        documents.select(col("document").alias("_listed")),
        expr("document <=> _listed"),
        how,
    )


def to_ledger_entries(notices: DataFrame) -> DataFrame:
    """Add the columns that make each notice a standalone ledger row.

    A reminder's row is open, with its counter set to one. An error or manual notice is sent only
    once, so its row is created closed.
    """
    counters = {
        name: (col("kind") == kind).cast("int")
        for name, kind in REMINDER_COUNTERS.items()
    }
    return notices.withColumns(
        {"updated_at": col("queued_at"), "closed": ~is_reminder(), **counters}
    )


def append_notices(ledger: DataFrame, notices: DataFrame) -> DataFrame:
    """Append one ledger row per notice without updating existing rows."""
    return ledger.unionByName(to_ledger_entries(notices).select(*LEDGER_COLUMNS))


def merge_notices(ledger: DataFrame, notices: DataFrame) -> DataFrame:
    """Upsert notices from any number of days into the ledger.

    Reminders are deduplicated per invoice and day. Each existing row of an invoice has its counters
    incremented and takes the latest reminder's values; an invoice without rows gets a new open
    row. Each error or manual notice appends a closed row. If the ledger has a `sealed` column,
    sealed rows are neither matched nor updated, and the column is retained in the result.
    """
    entries = to_ledger_entries(notices).withColumn("sealed", col("closed"))
    reminders = entries.filter(~col("closed"))
    existing_rows = with_sealed_flag(ledger)
    existing_documents = aggregate_per_key(
        existing_rows.filter(~col("sealed")), ["document"]
    )
    new_documents = aggregate_per_key(reminders, ["document"]).join(
        existing_documents, "document", "left_anti"
    )
    all_rows = existing_rows.unionByName(
        with_sealed_flag(init_ledger_rows(new_documents)), allowMissingColumns=True
    )
    joined = all_rows.join(_aggregate_reminders(reminders), "document", "left")
    joined = joined.withColumns(
        {name: when(~col("sealed"), col(name)) for name in ("sent", "latest")}
    )
    counts = {
        name: col(name) + coalesce(f"sent.{name}", lit(0)) for name in REMINDER_COUNTERS
    }
    updated = apply_latest_values(joined).withColumns(counts)
    return updated.select(*ledger.columns).union(
        entries.filter("closed").select(*ledger.columns)
    )


def init_ledger_rows(invoices: DataFrame) -> DataFrame:
    """Create open rows with zeroed counters, so an invoice's first reminder is merged like any later one."""
    return invoices.withColumns(
        {"closed": lit(False), **dict.fromkeys(REMINDER_COUNTERS, lit(0))}
    )


def _aggregate_reminders(reminders: DataFrame) -> DataFrame:
    """Deduplicate reminders per invoice and day, then return each invoice's `sent` counts and `latest` reminder."""
    deduplicated = aggregate_per_key(
        reminders,
        ["document", "run_date"],
        first_row_by(*NOTICE_VALUE_COLUMNS, *REMINDER_COUNTERS).alias("reminder"),
    )
    sent_counts = [
        F.sum(f"reminder.{name}").cast("int").alias(name) for name in REMINDER_COUNTERS
    ]
    return aggregate_per_key(
        deduplicated,
        ["document"],
        max_by("reminder", "run_date").alias("latest"),
        struct(*sent_counts).alias("sent"),
    )


def apply_latest_values(df: DataFrame) -> DataFrame:
    """Overwrite each ledger row's notice columns from its `latest` reminder struct, if that is not null."""
    has_reminder = col("latest").isNotNull()
    return df.withColumns(
        {
            name: when(has_reminder, col(f"latest.{name}")).otherwise(col(name))
            for name in NOTICE_VALUE_COLUMNS
        }
    )


def compact_ledger(ledger: DataFrame) -> DataFrame:
    """Compact the ledger to one row per invoice, with the original row count in `source_rows`.

    Counters are the sum of each day's maximum, so a reminder recorded twice in a day counts once.
    Other values come from the latest row, and the result is closed if any source row was.
    """
    daily = aggregate_per_key(
        drop_null_documents(ledger).withColumn("day", to_date("updated_at")),
        ["document", "day"],
        first_row_by(descending_time_key("updated_at"), *NOTICE_VALUE_COLUMNS).alias(
            "latest"
        ),
        bool_or("closed").alias("closed"),
        *(F.max(name).alias(name) for name in REMINDER_COUNTERS),
        count("*").alias("source_rows"),
    )
    compacted = daily.groupBy("document").agg(
        F.min("latest").alias("latest"),
        bool_or("closed").alias("closed"),
        *(F.sum(name).cast("int").alias(name) for name in REMINDER_COUNTERS),
        F.sum("source_rows").alias("source_rows"),
    )
    return compacted.select("*", "latest.*").select(*LEDGER_COLUMNS, "source_rows")


def compute_compaction_changes(ledger: DataFrame) -> DataFrame:
    """Apply `compact_ledger` to a keyed ledger and return only the changed rows.

    Rows without a document yield a single row with an empty `document` and nulls in all other columns.
    """
    needs_compaction = (count("*") > 1) | any_row(
        col("sealed") | (col("document") == "")
    )
    changed_documents = (
        aggregate_per_key(ledger, ["document"], needs_compaction.alias("uneven"))
        .filter("uneven")
        .select("document")
    )
    compacted = with_sealed_flag(
        compact_ledger(
            from_keyed_ledger(ledger.join(changed_documents, "document", "left_semi"))
        )
    )
    return changed_documents.join(compacted, "document", "left").select(*ledger.columns)
