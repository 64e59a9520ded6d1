"""Data quality checks for input issues that cause missed, misrouted or duplicate notices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    lower,
    struct,
    trim,
    when,
)

from invoice_chaser.functions.aggregates import any_row
from invoice_chaser.functions.dates import GRID_DATE_FORMAT, parse_date
from invoice_chaser.functions.statuses import (
    CASH,
    CREDIT,
    KNOWN_CODES,
    is_credit,
    is_settled,
    needs_action,
)
from invoice_chaser.operators.conform import clean_export
from invoice_chaser.operators.ledger import get_closed_documents, mark_closed
from invoice_chaser.operators.skew import aggregate_per_key
from invoice_chaser.params import RunParams
from invoice_chaser.schemas import EXPORT_HEADERS, STATUSES
from invoice_chaser.scratch import materialized

# Lowercased `state` value that marks an inactive warehouse in the contact sheet.
INACTIVE = "inactiva"


def profile_export(export: DataFrame, date_format: str = GRID_DATE_FORMAT) -> DataFrame:
    """Profile each raw export column: null, blank, padded, distinct and invalid counts, and maximum length.

    All columns are profiled in a single scan, and each validation rule runs once per distinct value.
    """
    value = col("value")
    raw_value = col("raw")
    row_count = col("rows")
    value_counts = (
        export.unpivot([], list(EXPORT_HEADERS), "column_name", "raw")
        .withColumn("value", trim(raw_value))
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("rows"),
            count_if(raw_value != value).alias("padded"),
            F.max(length(raw_value)).alias("max_length"),
        )
    )
    # Placeholder rows ensure every column appears even for an empty export, without affecting the counts.
    exploded_headers = explode(lit(list(EXPORT_HEADERS))).alias("column_name")
    placeholder_rows = export.sparkSession.range(1, numPartitions=1).select(
        exploded_headers
    )

    def is_column_in(*column_names: str) -> Column:
        return col("column_name").isin(
            [header for header, name in EXPORT_HEADERS.items() if name in column_names]
        )

    def sum_if(amount: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, amount)), lit(0))

    is_non_blank = value != ""
    is_invalid = (
        when(
            is_column_in("document_date", "due_date", "order_date"),
            parse_date(value, date_format).isNull(),
        )
        .when(is_column_in(*STATUSES), ~lower(value).isin(*KNOWN_CODES))
        .when(is_column_in("payment_form"), ~lower(value).isin(CREDIT, CASH))
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_if(row_count, lit(True)).alias("row_count"),
            sum_if(row_count, value.isNull()).alias("null_values"),
            sum_if(row_count, ~is_non_blank).alias("blank_values"),
            sum_if(col("padded"), is_non_blank).alias("padded_values"),
            count_if(is_non_blank).alias("distinct_values"),
            F.max("max_length").alias("max_length"),
            sum_if(row_count, is_non_blank & is_invalid).alias("invalid_values"),
        )
    )


def summarize_export_load(export: DataFrame, params: RunParams) -> DataFrame:
    """Count the raw export's rows, invoices and rows needing action by expected load outcome."""
    document_date = col("document_date")
    window = params.invoice_window
    outcome = (
        when(document_date.isNull(), "quarantined")
        .when(document_date < window.start(params.run_date), "too_old")
        .when(document_date > window.end(params.run_date), "too_new")
        .otherwise("loaded")
    )
    return (
        clean_export(export, params.date_format)
        .groupBy(outcome.alias("outcome"))
        .agg(
            count("*").alias("export_rows"),
            count_distinct("document").alias("documents"),
            count_if(is_credit() & needs_action()).alias("rows_needing_action"),
        )
    )


def find_document_number_collisions(
    snapshots: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find invoice numbers used by multiple suppliers, returning one row per invoice number and supplier."""
    document_suppliers = materialized(
        snapshots.dropna(subset=["document", "supplier_id"])
        .groupBy("document", "supplier_id")
        .agg(
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
            any_row(is_settled()).alias("ever_settled"),
        )
    )
    collisions = aggregate_per_key(
        document_suppliers, ["document"], count("*").alias("suppliers")
    ).filter(col("suppliers") > 1)
    return mark_closed(
        document_suppliers.join(collisions, "document"), get_closed_documents(ledger)
    ).select(
        "document",
        "supplier_id",
        "suppliers",
        "first_seen",
        "last_seen",
        "ever_settled",
        "ledger_closed",
    )


def find_refiled_invoices(snapshots: DataFrame) -> DataFrame:
    """Return all filings of electronic invoices filed more than once, flagging the earliest as the original."""
    # Group by document first to deduplicate daily rows with a hash aggregate, since `min` on strings needs a sort.
    filings = materialized(
        snapshots.dropna(subset=["invoice_uid", "source_id"])
        .groupBy("invoice_uid", "source_id", "document")
        .agg(
            F.min("run_date").alias("first_seen"),
            any_row(is_settled()).alias("ever_settled"),
        )
        .groupBy("invoice_uid", "source_id")
        .agg(
            F.min("document").alias("document"),
            F.min("first_seen").alias("first_seen"),
            bool_or("ever_settled").alias("ever_settled"),
        )
    )
    sort_key = struct("first_seen", "source_id")
    filing_stats = aggregate_per_key(
        filings,
        ["invoice_uid"],
        count("*").alias("filings"),
        F.min(sort_key).alias("earliest"),
    )
    is_original = (col("source_id") == col("earliest.source_id")).alias("original")
    return filings.join(filing_stats.filter(col("filings") > 1), "invoice_uid").select(
        "invoice_uid",
        "source_id",
        "document",
        "first_seen",
        "filings",
        is_original,
        "ever_settled",
    )


def find_contact_gaps(
    orders: DataFrame, warehouses: DataFrame, params: RunParams
) -> DataFrame:
    """List contact problems for each warehouse in the contact sheet or recent orders, with affected order counts."""
    contact_stats = warehouses.groupBy("warehouse").agg(
        count("*").alias("contacts"),
        count("email").alias("emails"),
        any_row(~col("email").endswith(";")).alias("unterminated"),
        any_row(lower("state") == INACTIVE).alias("inactive"),
    )
    order_stats = (
        orders.filter(params.order_window.covers("order_date", params.run_date))
        .groupBy("warehouse")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("supplier_id").alias("suppliers"),
        )
    )
    problem_conditions = {
        "unlisted": col("contacts").isNull(),
        "listed_twice": col("contacts") > 1,
        "no_email": col("emails") == 0,
        "no_separator": col("unterminated"),
        "inactive": col("inactive"),
    }
    problem = explode(
        array_compact(
            array(
                *(
                    when(condition, name)
                    for name, condition in problem_conditions.items()
                )
            )
        )
    )
    return (
        contact_stats.join(order_stats, "warehouse", "full")
        .filter(col("warehouse").isNotNull())
        .select("warehouse", problem.alias("problem"), "order_rows", "suppliers")
        .fillna(0)
    )
