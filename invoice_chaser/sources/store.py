"""Tables persisted between runs of the daily follow-up job."""

from datetime import datetime

from pyspark.sql import SparkSession

from invoice_chaser import schemas
from invoice_chaser.sources.journal import Journal
from invoice_chaser.sources.ledger import Ledger
from invoice_chaser.sources.published import PublishedReports
from invoice_chaser.sources.tables import DatePartitionedTable, Table, FullRefreshTable


class Store:
    """Persistent tables under one root folder, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self.snapshots = DatePartitionedTable(
            spark, f"{root}/snapshots", schemas.SNAPSHOT
        )
        self.export_quarantine = DatePartitionedTable(
            spark, f"{root}/export_quarantine", schemas.EXPORT_GRID
        )
        self.late_quarantine = DatePartitionedTable(
            spark, f"{root}/late_quarantine", schemas.LATE_ROWS, "set_aside_on"
        )
        self.orders = FullRefreshTable(spark, f"{root}/orders", schemas.ORDERS)
        self.order_quarantine = FullRefreshTable(
            spark, f"{root}/order_quarantine", schemas.ORDER_GRID
        )
        self.warehouses = FullRefreshTable(
            spark, f"{root}/warehouses", schemas.WAREHOUSES
        )
        self.exception_suppliers = FullRefreshTable(
            spark, f"{root}/exception_suppliers", schemas.EXCEPTION_SUPPLIERS
        )

        self.lookup_requests = DatePartitionedTable(
            spark, f"{root}/lookup_requests", schemas.LOOKUP_REQUESTS
        )
        self.exception_items = DatePartitionedTable(
            spark, f"{root}/exception_items", schemas.ROUTED
        )
        self.error_items = DatePartitionedTable(
            spark, f"{root}/error_items", schemas.ROUTED
        )
        self.order_matches = DatePartitionedTable(
            spark, f"{root}/order_matches", schemas.ORDER_MATCHES
        )
        self.supplier_matches = DatePartitionedTable(
            spark, f"{root}/supplier_matches", schemas.SUPPLIER_MATCHES
        )
        self.worklist = DatePartitionedTable(
            spark, f"{root}/worklist", schemas.WORKLIST
        )
        self.step_counts = DatePartitionedTable(
            spark, f"{root}/step_counts", schemas.STEP_COUNTS
        )

        self.journal = Journal(spark, f"{root}/journal")
        self.settlements = DatePartitionedTable(
            spark, f"{root}/settlements", schemas.SETTLEMENTS
        )
        self.delivery_quarantine = FullRefreshTable(
            spark, f"{root}/delivery_quarantine", schemas.DELIVERY_LOG
        )

        self.outbox = DatePartitionedTable(
            spark, f"{root}/outbox/notices", schemas.OUTBOX
        )
        self.alerts = DatePartitionedTable(
            spark, f"{root}/outbox/alerts", schemas.ALERTS
        )
        self.audit = DatePartitionedTable(spark, f"{root}/audit", schemas.AUDIT)
        self.ledger = Ledger(spark, f"{root}/ledger")
        self.report = DatePartitionedTable(spark, f"{root}/report", schemas.REPORT)
        self.published = PublishedReports(spark, f"{root}/published")
        self.status_history = DatePartitionedTable(
            spark,
            f"{root}/status_history",
            f"{schemas.STATUS_HISTORY}, seen array<date>",
            "first_month",
        )

    def report_folder(self, run_ts: datetime) -> str:
        """Return the path of a run's published report, organized by day and then by run time."""
        return self.published.folder(run_ts)

    def unused_folders(self) -> list[str]:
        """Return the folders that no table references, for cleanup."""
        tables = [member for member in vars(self).values() if isinstance(member, Table)]
        return [folder for table in tables for folder in table.unused_folders()]
