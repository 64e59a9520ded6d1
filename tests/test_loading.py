"""Tests for loading invoice exports and purchase orders from files. Edge-case values are synthetic."""

import csv
import json

import pyarrow.parquet as pq
import pytest

from invoice_chaser import schemas
from invoice_chaser.operators.conform import MissingColumnsError
from invoice_chaser.plans import loading
from invoice_chaser.sources.files import read_grid
from tests.comparing import to_multiset
from tests.rows import (
    RUN_PARAMS,
    make_arrow_table,
    day,
    exported,
    make_df,
    invoice,
    order,
)

EDGE_CASE_VALUES = [
    'say "hi", twice',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    '\\"',
    "NULL",
    "007",
    "#año",
    "\ttab",
]
FORMATS = ["csv", "json", "parquet"]


def write_grid(path, rows, headers, file_format):
    table = make_arrow_table(rows, schemas.text_schema(*headers))
    if file_format == "parquet":
        pq.write_table(table, path)
    elif file_format == "json":
        path.write_text("\n".join(map(json.dumps, table.to_pylist())))
    else:
        with path.open("w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows(
                [headers, *(row.values() for row in table.to_pylist())]
            )
    return str(path)


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_loads_identically_from_every_format(
    spark, store, tmp_path, file_format
):
    rows = [
        *(
            exported(invoice(" 01 ", order_ref=text, document_date=day(-30)))
            for text in EDGE_CASE_VALUES
        ),
        exported(invoice("too old", document_date=day(-31))),
        exported(invoice("future", document_date=day(1))),
        exported(invoice("unreadable "), fecha_documento="15/01/2024"),
        exported(invoice("undated", document_date=None)),
    ]
    path = write_grid(
        tmp_path / "export",
        rows,
        ["extra", *reversed(schemas.EXPORT_HEADERS)],
        file_format,
    )
    snapshot = loading.ingest_export(
        store, read_grid(spark, path, schemas.EXPORT_HEADERS, file_format), RUN_PARAMS
    )
    assert to_multiset(
        snapshot, "document", "order_ref", "payment_form", "inserted_at"
    ) == to_multiset(
        ("01", text, "credito", RUN_PARAMS.run_ts) for text in EDGE_CASE_VALUES
    )
    assert to_multiset(
        store.export_quarantine.read(), "numero_documento"
    ) == to_multiset([("unreadable ",), ("undated",)])


@pytest.mark.parametrize("file_format", FORMATS)
def test_rejects_export_missing_required_column(spark, tmp_path, file_format):
    headers = [header for header in schemas.EXPORT_HEADERS if header != "pedido"]
    path = write_grid(
        tmp_path / "export", [exported(invoice("A"))], headers, file_format
    )
    with pytest.raises(MissingColumnsError, match="pedido"):
        read_grid(spark, path, schemas.EXPORT_HEADERS, file_format)


def test_export_with_no_rows_in_window_leaves_snapshot_unchanged(make_inputs, store):
    postdated = exported(invoice("B", document_date=day(1)))
    inputs = make_inputs(invoice_snapshots=[invoice("A")], invoice_export=[postdated])
    loading.import_snapshots(store, inputs.snapshots)
    with pytest.raises(loading.EmptyPeriodError):
        loading.ingest_export(store, inputs.export, RUN_PARAMS)
    assert to_multiset(store.snapshots.read(), "document") == to_multiset([("A",)])


def test_orders_load_from_csv_with_special_characters_in_notes(spark, store, tmp_path):
    rows = [
        *(order(" 012345", " ", observaciones=text) for text in EDGE_CASE_VALUES),
        order("bad", "01", fecha="2024/02/30"),
    ]
    path = write_grid(tmp_path / "orders", rows, schemas.ORDER_HEADERS, "csv")
    orders = loading.load_orders(
        store, read_grid(spark, path, schemas.ORDER_HEADERS, "csv"), RUN_PARAMS
    )
    assert to_multiset(orders) == to_multiset(
        [(day(-5), "012345", "900", None)] * len(EDGE_CASE_VALUES)
    )
    assert to_multiset(store.order_quarantine.read(), "numero") == to_multiset(
        [("bad",)]
    )


@pytest.mark.parametrize("kind", ["export", "orders"])
def test_splits_valid_and_quarantined_rows_in_single_scan(
    spark, make_inputs, store, kind
):
    inputs = make_inputs(
        invoice_export=[
            exported(invoice("A")),
            exported(invoice("B", document_date=None)),
        ],
        purchase_orders=[order("1", "01"), order("2", "01", fecha="soon")],
    )
    load, raw_df, quarantine = {
        "export": (loading.ingest_export, inputs.export, store.export_quarantine),
        "orders": (loading.load_orders, inputs.order_grid, store.order_quarantine),
    }[kind]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        load(store, raw_df.mapInArrow(count_rows, raw_df.schema), RUN_PARAMS).count()
        == 1
    )
    assert rows_read.value == 2
    assert to_multiset(quarantine.read(), *raw_df.columns) == to_multiset(
        raw_df.tail(1)
    )
    load(store, raw_df.limit(1), RUN_PARAMS)
    assert quarantine.read().isEmpty()


@pytest.mark.parametrize(
    "refresh", [loading.refresh_warehouses, loading.refresh_exception_suppliers]
)
def test_rejects_contact_sheet_missing_required_column(spark, store, refresh):
    with pytest.raises(MissingColumnsError):
        refresh(
            store,
            make_df(spark, [], schemas.text_schema("bodega", "nit", "nombre")),
            RUN_PARAMS,
        )
