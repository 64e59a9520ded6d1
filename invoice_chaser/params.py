"""Run configuration. The library never reads the system clock, so every run is reproducible."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, date_add, lit

from invoice_chaser.functions.dates import GRID_DATE_FORMAT


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range defined by signed offsets from a run day.

    The window ends `end_days` after the run day. The start is computed from the end by adding
    `days`, then `months`, then `years`; each step is clamped to the end of its month.
    """

    days: int = 0
    months: int = 0
    years: int = 0
    end_days: int = 0

    def end(self, run_day: Column | date) -> Column:
        return date_add(lit(run_day), self.end_days)

    def start(self, run_day: Column | date) -> Column:
        shifted = date_add(self.end(run_day), self.days)
        return add_months(add_months(shifted, self.months), 12 * self.years)

    def covers(self, column: str, run_day: Column | date) -> Column:
        return col(column).between(self.start(run_day), self.end(run_day))


@dataclass(frozen=True)
class RunParams:
    """All parameters that determine the result of a daily run.

    Attributes:
        run_ts: Local time of the run, used to timestamp snapshots, notices and ledger rows.
        invoice_window: Invoice dates to include in the daily snapshot.
        order_window: Order dates searched for a referenced order number.
        supplier_window: Order dates searched for a supplier's warehouses.
        date_format: Date format of the export and the order grid.
        receipt_cap: Number of receipt reminders after which the follow-up ends.
        decision_cap: Number of decision reminders after which an invoice is considered tacitly accepted.
        fallback_email: Recipient of error notices and notices without a contact.
        ops_email: Recipient of alerts for lookups that found no order.
        redirect_to: If set, receives all email instead of the real recipients.
        email_separator: Separator between the addresses of multiple warehouses. Addresses in the
            contact sheet normally already end with ';'.
        ledger_mode: 'upsert' increments the reminder counters on an invoice's rows. 'append' adds a row
            per notice, so the caps are never reached; it is meant for parallel runs during a migration.
        rejoin_on: Column of a route-1 item that is joined to its invoice's `order_ref`. With 'order_no',
            invoices whose order number had to be recovered end up unresolved; also meant for migrations.
        retention_months: Snapshots this old or older are expired.
        replay_horizon_days: How far back a day can be corrected; older ledger versions are
            dropped. None retains all versions.
    """

    run_ts: datetime
    invoice_window: DateWindow = DateWindow(days=-30)
    order_window: DateWindow = DateWindow(months=-3)
    supplier_window: DateWindow = DateWindow(months=-1)
    date_format: str = GRID_DATE_FORMAT
    receipt_cap: int = 7
    decision_cap: int = 3
    fallback_email: str = "fallback@example.com"
    ops_email: str = "ops@example.com"
    redirect_to: str | None = None
    email_separator: str = ""
    ledger_mode: Literal["upsert", "append"] = "upsert"
    rejoin_on: Literal["order_ref", "order_no"] = "order_ref"
    retention_months: int = 1
    replay_horizon_days: int | None = 30

    def __post_init__(self) -> None:
        if self.run_ts.tzinfo is not None:
            raise ValueError("run_ts must be a local time without a zone")
        if self.ledger_mode not in ("upsert", "append"):
            raise ValueError(f"unknown ledger_mode: {self.ledger_mode!r}")
        if self.rejoin_on not in ("order_ref", "order_no"):
            raise ValueError(f"unknown rejoin_on: {self.rejoin_on!r}")
        if min(self.receipt_cap, self.decision_cap, self.retention_months) < 1:
            raise ValueError(
                "the reminder caps and retention_months must be at least 1"
            )
        if self.replay_horizon_days is not None and self.replay_horizon_days < 0:
            raise ValueError("replay_horizon_days must not be negative")

    @classmethod
    def from_settings(cls, run_ts: datetime, settings: Mapping[str, Any]) -> RunParams:
        """Build params from a mapping of attribute names to values. Each window is a mapping of its offsets."""
        windows = {
            name: DateWindow(**offsets)
            for name, offsets in settings.items()
            if name.endswith("_window")
        }
        return cls(run_ts, **{**settings, **windows})

    @property
    def run_date(self) -> date:
        return self.run_ts.date()

    def on(self, day: date) -> RunParams:
        """Return a copy of these params for a run at the same time on `day`."""
        return replace(self, run_ts=datetime.combine(day, self.run_ts.time()))
