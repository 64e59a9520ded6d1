"""Follow-up of electronic supplier invoices on Apache Spark."""

from invoice_chaser.params import DateWindow, RunParams

__all__ = ["DateWindow", "RunParams"]
