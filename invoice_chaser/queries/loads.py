"""Queries that ingest exports and sheets and maintain the snapshot history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from invoice_chaser import schemas
from invoice_chaser.analytics.history import compute_snapshot_sizes
from invoice_chaser.params import RunParams
from invoice_chaser.plans import loading
from invoice_chaser.queries.common import (
    EVENING_RUN,
    MORNING_RUN,
    create_store,
    open_inputs,
)
from invoice_chaser.scratch import materialized
from invoice_chaser.sources.workbooks import read_sheets


def ingest_invoice_export(
    spark: SparkSession, data_dir: str, params: RunParams = EVENING_RUN
) -> DataFrame:
    """Ingest the export as the day's snapshot: rename columns, clean, filter to the invoice window and timestamp."""
    return loading.ingest_export(
        create_store(spark), open_inputs(spark, data_dir).export, params
    ).drop("run_date")


def refresh_warehouses(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Run a full refresh of the warehouse contacts from their sheet and return the stored table."""
    return loading.refresh_warehouses(
        create_store(spark), open_inputs(spark, data_dir).warehouse_sheet, params
    )


def refresh_exception_suppliers(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Run a full refresh of the exception suppliers from their sheet and return the stored table."""
    return loading.refresh_exception_suppliers(
        create_store(spark), open_inputs(spark, data_dir).exception_sheet, params
    )


def read_contact_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read supplier contacts from all workbooks submitted by branches, and report unusable files.

    Here the workbooks are rows of an input table; `scan_workbooks` produces the same rows from a directory.
    """
    workbooks = open_inputs(spark, data_dir).raw(
        "contact_workbooks", "file_path string, content binary"
    )
    return read_sheets(workbooks, schemas.EXCEPTION_SHEET, schemas.EXCEPTION_HEADERS)


def replace_snapshot_day(
    spark: SparkSession, data_dir: str, params: RunParams = EVENING_RUN
) -> DataFrame:
    """Overwrite the day's snapshot with the export twice, to exercise idempotency, and return each day's size."""
    inputs = open_inputs(spark, data_dir)
    store = create_store(spark)
    loading.import_snapshots(store, inputs.snapshots)
    for _ in range(2):
        loading.ingest_export(store, inputs.export, params)
    return compute_snapshot_sizes(store.snapshots.read())


def expire_snapshots(
    spark: SparkSession, data_dir: str, params: RunParams = MORNING_RUN
) -> DataFrame:
    """Return each day's stored row count before and after applying the retention policy."""
    store = create_store(spark)
    snapshots = loading.import_snapshots(store, open_inputs(spark, data_dir).snapshots)
    counts_before = materialized(
        snapshots.groupBy("run_date").agg(count("*").alias("rows_before"))
    )
    loading.expire_snapshots(store, params)
    counts_after = (
        store.snapshots.read().groupBy("run_date").agg(count("*").alias("rows_after"))
    )
    is_expired = col("run_date") <= loading.retention_cutoff(params)
    return (
        counts_before.join(counts_after, "run_date", "left")
        .fillna(0)
        .withColumn("expired", is_expired)
    )
