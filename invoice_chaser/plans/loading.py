"""Jobs that load exports, sheets and historical data into the store, and expire old partitions."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from invoice_chaser.functions.dates import subtract_months
from invoice_chaser.operators import conform
from invoice_chaser.params import RunParams
from invoice_chaser.plans.upkeep import merge_into_history
from invoice_chaser.plans.worklist_plan import ContactDirectory
from invoice_chaser.session import run_concurrently
from invoice_chaser.sources.quarantine import stage_with_quarantine
from invoice_chaser.sources.store import Store


class EmptyPeriodError(ValueError):
    """Raised when an export has no invoices in the invoice window, which indicates a faulty export."""


class RawLists(NamedTuple):
    """The raw order grid and the two contact sheets, with their source column names."""

    order_grid: DataFrame
    warehouse_sheet: DataFrame
    exception_sheet: DataFrame


def import_snapshots(store: Store, snapshots: DataFrame) -> DataFrame:
    """Write cleaned snapshot rows, overwriting the partitions for the dates they cover."""
    return store.snapshots.replace_days_of(snapshots, in_place=True)


def import_ledger(store: Store, ledger: DataFrame, as_of: date) -> None:
    """Store a cleaned ledger as the initial version for the first run after `as_of`."""
    store.ledger.start(as_of, ledger)


def ingest_export(store: Store, export: DataFrame, params: RunParams) -> DataFrame:
    """Store the exported invoices as the run date's snapshot and return it, reading the export once.

    Rows with an unparseable date are written unchanged to that date's quarantine. If no row falls in
    the invoice window, raise `EmptyPeriodError` and leave both tables unchanged.
    """
    day = params.run_date
    snapshot, rejected = stage_with_quarantine(
        store.snapshots,
        store.export_quarantine,
        day,
        conform.validate_export(export, params),
    )
    if not snapshot:
        raise EmptyPeriodError(f"the export holds no invoice in the window of {day}")
    store.export_quarantine.commit(drop=[day], add=rejected)
    store.snapshots.commit(drop=[day], add=snapshot)
    return store.snapshots.read([day])


def load_orders(store: Store, grid: DataFrame, params: RunParams) -> DataFrame:
    """Overwrite the stored orders from the grid in one pass, keeping all states. Quarantine rows with unparseable dates."""
    validated_df = conform.validate_orders(grid, params.date_format)
    orders, rejected = stage_with_quarantine(
        store.orders, store.order_quarantine, params.run_date, validated_df
    )
    store.order_quarantine.commit(drop=store.order_quarantine.days(), add=rejected)
    store.orders.commit(drop=store.orders.days(), add=orders)
    return store.orders.read()


def refresh_warehouses(store: Store, sheet: DataFrame, params: RunParams) -> DataFrame:
    """Overwrite the stored warehouse contacts with the sheet's rows and return them."""
    return store.warehouses.replace(
        params.run_date, conform.clean_warehouses(sheet, params.run_ts)
    )


def refresh_exception_suppliers(
    store: Store, sheet: DataFrame, params: RunParams
) -> DataFrame:
    """Overwrite the stored exception suppliers with the sheet's rows and return them."""
    return store.exception_suppliers.replace(
        params.run_date, conform.clean_exception_suppliers(sheet)
    )


def load_directory(
    store: Store, raw_directory: RawLists, params: RunParams
) -> ContactDirectory:
    """Run a full refresh of the orders and both contact lists, and return the stored tables."""
    run_concurrently(
        store.spark,
        lambda: load_orders(store, raw_directory.order_grid, params),
        lambda: refresh_warehouses(store, raw_directory.warehouse_sheet, params),
        lambda: refresh_exception_suppliers(
            store, raw_directory.exception_sheet, params
        ),
    )
    return stored_directory(store)


def stored_directory(store: Store) -> ContactDirectory:
    """Return the most recently loaded orders and contact lists."""
    tables = (store.orders, store.warehouses, store.exception_suppliers)
    for table in tables:
        if not table.last_change():
            raise LookupError(f"{table.path} has never been loaded")
    return ContactDirectory(*(table.read() for table in tables))


def retention_cutoff(params: RunParams) -> date:
    """Return the latest snapshot date outside the retention period."""
    return subtract_months(params.run_date, params.retention_months)


def expire_snapshots(store: Store, params: RunParams) -> None:
    """Drop the snapshot and quarantine partitions dated on or before the retention cutoff.

    Expiring snapshots that are missing from the status history are merged into it first.
    """
    cutoff = retention_cutoff(params)
    expired_days = [day for day in store.snapshots.days() if day <= cutoff]
    merge_into_history(store, store.snapshots.read(expired_days), expired_days)
    for table in (store.snapshots, store.export_quarantine, store.late_quarantine):
        table.drop_days([day for day in table.days() if day <= cutoff])
