"""Build the daily reconciliation report of invoices that needed action and how they were handled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, date_format, lit

from invoice_chaser.codes import Route
from invoice_chaser.functions.dates import GRID_DATE_FORMAT, format_local_time
from invoice_chaser.functions.statuses import is_credit, needs_action
from invoice_chaser.operators.ledger import REMINDER_COUNTERS
from invoice_chaser.operators.skew import salted_join
from invoice_chaser.schemas import REPORT, column_names
from invoice_chaser.scratch import Scratch

# Default report values for an invoice with no matching ledger row on the run date.
NOT_HANDLED = {
    "processed_at": "No procesado",
    "route": Route.NOT_HANDLED.value,
    "receipt_reminders": 0,
    "decision_reminders": 0,
}


def reconcile(
    snapshots: DataFrame, ledger: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return the report rows for every `run_date` in `snapshots`.

    Credit rows that need action are left-joined to the ledger rows updated that day, on document
    and order reference. Unmatched rows appear once as not handled, including invoices whose
    follow-up ended earlier.
    """
    join_keys = ["run_date", "document", "order_ref"]
    dated_ledger = ledger.withColumn("run_date", col("updated_at").cast("date"))
    handled = dated_ledger.select(
        *join_keys,
        format_local_time("updated_at").alias("processed_at"),
        "route",
        *REMINDER_COUNTERS
    )
    issued_at = concat(
        date_format("document_date", GRID_DATE_FORMAT), lit(" "), "document_time"
    )
    actionable = snapshots.filter(is_credit() & needs_action()).withColumn(
        "document_datetime", issued_at
    )
    report = salted_join(actionable, handled, join_keys, "left", scratch).fillna(
        NOT_HANDLED
    )
    return report.select("run_date", *column_names(REPORT))


def summarize_by_route(report: DataFrame) -> DataFrame:
    """Return the row count, distinct invoice count and share of daily rows per run date and route."""
    totals = report.groupBy("run_date", "route").agg(
        count("*").alias("report_rows"), count_distinct("document").alias("documents")
    )
    day_total = F.sum("report_rows").over(Window.partitionBy("run_date"))
    return totals.withColumn("share", col("report_rows") / day_total)


def order_by_route(stored_report: DataFrame) -> DataFrame:
    """Sort rows read from a stored table by run date, route and invoice.

    The file row index breaks ties, so rows with equal sort keys can be spread across partitions.
    """
    return stored_report.orderBy("run_date", "route", "document", "_metadata.row_index")
