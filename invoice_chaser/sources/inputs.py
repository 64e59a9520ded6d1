"""Read the follow-up pipeline's input tables from a directory, each stored as `<name>.parquet`."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from invoice_chaser import schemas
from invoice_chaser.operators import conform
from invoice_chaser.sources.files import read_grid


class InputFolder:
    """Accessors for the input tables. The export, order grid and two sheets are raw; the rest are cleaned."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def pattern(self, name: str) -> str:
        """Return the table's path as a glob, which a file stream source accepts even for a single file."""
        return f"{self.folder}/{{{name}}}.parquet"

    def raw(self, name: str, schema: str | None = None) -> DataFrame:
        return self.spark.read.load(self.path(name), "parquet", schema)

    @cached_property
    def snapshots(self) -> DataFrame:
        return conform.clean_snapshots(self.raw("invoice_snapshots", schemas.SNAPSHOT))

    @cached_property
    def ledger(self) -> DataFrame:
        return conform.clean_rows(self.raw("notice_ledger", schemas.LEDGER))

    @cached_property
    def queue(self) -> DataFrame:
        return conform.clean_rows(self.raw("notice_queue", schemas.QUEUE))

    @cached_property
    def delivery_log(self) -> DataFrame:
        return conform.clean_rows(self.raw("delivery_log", schemas.DELIVERY_LOG))

    @cached_property
    def reminder_trial(self) -> DataFrame:
        return conform.clean_rows(self.raw("reminder_trial", schemas.REMINDER_TRIAL))

    @cached_property
    def export(self) -> DataFrame:
        return read_grid(
            self.spark, self.path("invoice_export"), schemas.EXPORT_HEADERS, "parquet"
        )

    @cached_property
    def order_grid(self) -> DataFrame:
        return self.raw("purchase_orders", schemas.ORDER_GRID)

    @cached_property
    def orders(self) -> DataFrame:
        return conform.clean_orders(self.order_grid)

    @cached_property
    def warehouse_sheet(self) -> DataFrame:
        return self.raw("warehouse_contacts")

    @cached_property
    def warehouses(self) -> DataFrame:
        return conform.clean_warehouses(
            self.raw("warehouse_contacts", schemas.WAREHOUSE_GRID)
        )

    @cached_property
    def exception_sheet(self) -> DataFrame:
        return self.raw("exception_suppliers")

    @cached_property
    def exception_suppliers(self) -> DataFrame:
        return conform.clean_exception_suppliers(
            self.raw("exception_suppliers", schemas.EXCEPTION_GRID)
        )
