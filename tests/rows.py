"""Builders for test input rows. All invoices, suppliers and addresses are fictional."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from invoice_chaser import RunParams, schemas

DAY = date(2024, 1, 15)
RUN_PARAMS = RunParams(datetime(2024, 1, 15, 8))
FALLBACK_EMAIL = RUN_PARAMS.fallback_email

INPUT_SCHEMAS = {
    "invoice_snapshots": schemas.SNAPSHOT,
    "invoice_export": schemas.EXPORT_GRID,
    "purchase_orders": schemas.ORDER_GRID,
    "warehouse_contacts": schemas.text_schema(
        "bodega", "nombre", "sucursal", "estado", "email"
    ),
    "exception_suppliers": schemas.text_schema("nit", "nombre", "correo"),
    "notice_ledger": schemas.LEDGER,
    "notice_queue": schemas.QUEUE,
    "delivery_log": schemas.DELIVERY_LOG,
    "reminder_trial": schemas.REMINDER_TRIAL,
    "contact_workbooks": "file_path string, modified_at timestamp_ntz, content binary",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def at(offset: int, hour: int = 8) -> datetime:
    return datetime.combine(day(offset), time(hour))


def invoice(
    document: str | None,
    statuses: Sequence = "a...",
    order_ref: str | None = "",
    on: int = 0,
    **other,
) -> dict:
    """Build an invoice snapshot row loaded `on` days after `DAY`."""
    defaults = {
        "document_date": day(-3),
        "document_time": "09:30:00",
        "payment_form": "Credito",
        "supplier_id": "900",
        "inserted_at": at(on),
    }
    return {
        "document": document,
        "order_ref": order_ref,
        **dict(zip(schemas.STATUSES, statuses)),
        **defaults,
        **other,
    }


def exported(row: dict, **other) -> dict:
    """Convert a snapshot row to the invoice grid export format."""
    values = {
        **row,
        "document_date": row["document_date"] and f"{row['document_date']:%Y/%m/%d}",
    }
    return {
        header: values.get(name) for header, name in schemas.EXPORT_HEADERS.items()
    } | other


def order(
    order_number: str | None,
    warehouse: str | None,
    supplier: str | None = "900",
    on: int = -5,
    **other,
) -> dict:
    return {
        "fecha": f"{day(on):%Y/%m/%d}",
        "numero": order_number,
        "nit": supplier,
        "bodega": warehouse,
        **other,
    }


def make_contact(warehouse: str | None, email: str | None, **other) -> dict:
    return {"bodega": warehouse, "email": email, **other}


def listing(supplier: str | None, email: str | None, **other) -> dict:
    return {"nit": supplier, "correo": email, **other}


def entry(
    document: str,
    receipts: int = 0,
    decisions: int = 0,
    statuses: Sequence = "a...",
    **other,
) -> dict:
    """Build a notice ledger row."""
    defaults = {"order_ref": "", "route": 1, "updated_at": at(-3), "closed": False}
    counters = {"receipt_reminders": receipts, "decision_reminders": decisions}
    return {
        "document": document,
        **dict(zip(schemas.STATUSES, statuses)),
        **defaults,
        **counters,
        **other,
    }


def item(
    item_id: int, document: str | None, statuses: Sequence = "a...", **other
) -> dict:
    """Build a notice queue row."""
    defaults = {"order_ref": "", "route": 1, "queued_at": at(0)}
    return {
        "item_id": item_id,
        "document": document,
        **dict(zip(schemas.STATUSES, statuses)),
        **defaults,
        **other,
    }


def event(
    event_id: int,
    item_id: int | None,
    outcome: str,
    address: str | None = "a@example.com",
    on: int = 0,
) -> dict:
    """Build a delivery log row."""
    return {
        "event_id": event_id,
        "item_id": item_id,
        "address": address,
        "outcome": outcome,
        "logged_at": at(on),
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
