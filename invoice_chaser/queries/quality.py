"""Data quality checks for the export, snapshots and contact sheet."""

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser.analytics import quality
from invoice_chaser.params import RunParams
from invoice_chaser.queries.common import MORNING_RUN, open_inputs


def export_quality_profile(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Profile every column of the raw export for review before ingestion."""
    return quality.profile_export(
        open_inputs(spark, data_dir).export, params.date_format
    )


def export_load_summary(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Count the export rows that a load would accept, quarantine or filter out, and how many need action."""
    return quality.summarize_export_load(open_inputs(spark, data_dir).export, params)


def document_number_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice numbers shared by several suppliers; closing one such invoice suppresses notices for the others."""
    inputs = open_inputs(spark, data_dir)
    return quality.find_document_number_collisions(inputs.snapshots, inputs.ledger)


def refiled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find electronic invoices filed more than once, which risk duplicate follow-up or payment."""
    return quality.find_refiled_invoices(open_inputs(spark, data_dir).snapshots)


def contact_gaps(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Find warehouses with missing or invalid contacts, and count the recent orders affected."""
    inputs = open_inputs(spark, data_dir)
    return quality.find_contact_gaps(inputs.orders, inputs.warehouses, params)
