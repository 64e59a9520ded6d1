"""Jobs that publish the reconciliation report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from invoice_chaser.operators.days import collect_distinct_days, filter_by_days
from invoice_chaser.operators.ledger import get_last_notice_day
from invoice_chaser.operators.report import order_by_route, reconcile
from invoice_chaser.params import RunParams
from invoice_chaser.scratch import Scratch
from invoice_chaser.sources.merges import replace_invoices
from invoice_chaser.sources.store import Store


def publish_reports(
    store: Store,
    snapshots: DataFrame,
    ledger: DataFrame,
    days: Sequence[date],
    params: RunParams,
    document_filter: DataFrame | None = None,
) -> DataFrame:
    """Write and return the reports for `days`, updating only the invoices in `document_filter` if it is given.

    Each report is also exported for end users, sorted by route, under a name that ends with the run time
    from `params`. All days share a single join and a single sort.
    """
    handled_df = filter_by_days(
        ledger.withColumn("run_date", to_date("updated_at")), days
    )
    with Scratch(store.spark) as scratch:
        report_df = reconcile(filter_by_days(snapshots, days), handled_df, scratch)
        if document_filter is None:
            store.report.replace_days(days, report_df)
        else:
            replace_invoices(
                store.report,
                days,
                document_filter,
                report_df.withColumn("copies", lit(1)),
            )
    stored_df = store.report.read(days)
    store.published.replace(
        order_by_route(stored_df), [params.on(day).run_ts for day in days]
    )
    return stored_df


def backfill_reports(
    store: Store, snapshots: DataFrame, ledger: DataFrame, params: RunParams
) -> DataFrame:
    """Publish and return the reports for all snapshot days up to the ledger's last notice."""
    processed_days = collect_distinct_days(
        snapshots.filter(col("run_date") <= get_last_notice_day(ledger))
    )
    return publish_reports(store, snapshots, ledger, processed_days, params)


def read_report(store: Store, day: date) -> DataFrame:
    """Return the stored report for `day`, sorted by route."""
    return order_by_route(store.report.read([day])).drop("run_date")
