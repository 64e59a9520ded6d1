"""Tests for reading a sheet from a folder of workbooks, using synthetic valid and corrupt files."""

import pytest
from hypothesis import given, settings
from hypothesis.strategies import characters, lists, text
from pyspark.sql.functions import substring_index

from invoice_chaser.queries.loads import read_contact_workbooks
from invoice_chaser.schemas import EXCEPTION_HEADERS, EXCEPTION_SHEET
from invoice_chaser.sources import xlsx
from invoice_chaser.sources.workbooks import (
    read_sheet_strict,
    read_sheets,
    scan_workbooks,
)
from tests.comparing import to_multiset
from tests.workbooks import make_rows_xml, make_workbook

HEADERS = list(EXCEPTION_HEADERS)
VALID_WORKBOOK = make_workbook(
    {
        "first": make_rows_xml(["x"]),
        EXCEPTION_SHEET: make_rows_xml(HEADERS, [" 007 ", "A & B", "a@example.com"]),
    }
)


def read(rows_xml, shared_strings=""):
    return xlsx.read_table(
        make_workbook({EXCEPTION_SHEET: rows_xml}, shared_strings),
        EXCEPTION_SHEET,
        HEADERS,
    )


def test_resolves_columns_by_leftmost_matching_header():
    rows_xml = make_rows_xml(
        ["Correo", "Notas", "NIT", "Nombre", "NIT"],
        ["c", "x", "1", " ", "2"],
        ["", "only a note"],
    )
    assert read(rows_xml) == [(2, "1", None, "c", None)]


def test_parses_numbers_shared_strings_and_sparse_rows():
    shared_strings = (
        "<si><r><t>Two </t></r><r><t>styles_x000D_</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="4"><c r="A4"><v>9.001234E9</v></c><c r="AB4"><v>5</v></c></row>'
        '<row r="9"><c r="B9" t="s"><v>0</v></c><c t="s"/></row>'
        '<row><c r="A10"><v>1200.0</v></c></row>'
    )
    assert read(make_rows_xml(HEADERS) + rows_xml, shared_strings) == [
        (4, "9001234000", None, None, None),
        (9, None, "Two styles\r", None, None),
        (10, "1200", None, None, None),
    ]


@settings(database=None, deadline=None)
@given(
    lists(
        lists(
            text(characters(categories=["L", "N", "P", "S", "Zs"]), max_size=6),
            min_size=3,
            max_size=3,
        )
    )
)
def test_trims_cells_and_skips_blank_rows(table):
    cleaned = [[value.strip(" ") or None for value in row] for row in table]
    expected = [
        (row_number, *row, None)
        for row_number, row in enumerate(cleaned, start=2)
        if any(row)
    ]
    assert read(make_rows_xml(HEADERS, *table)) == expected


def test_malformed_sheet_returns_no_partial_rows():
    assert read(make_rows_xml(HEADERS, *[["1"]] * 5000) + "<row>") == [
        (0, None, None, None, "unreadable")
    ]


def test_truncated_workbook_is_reported_as_unreadable():
    errors = {
        xlsx.read_table(VALID_WORKBOOK[:length], EXCEPTION_SHEET, HEADERS)[0][-1]
        for length in range(len(VALID_WORKBOOK))
    }
    assert errors == {"unreadable"}


def test_single_byte_corruption_does_not_raise():
    for offset in range(len(VALID_WORKBOOK)):
        corrupted = (
            VALID_WORKBOOK[:offset]
            + bytes([VALID_WORKBOOK[offset] ^ 0xFF])
            + VALID_WORKBOOK[offset + 1 :]
        )
        assert len(xlsx.read_table(corrupted, EXCEPTION_SHEET, HEADERS)) == 1


def test_reads_all_workbooks_in_folder_and_reports_invalid_files(spark, tmp_path):
    files = {
        "good.xlsx": VALID_WORKBOOK,
        "empty.xlsx": b"",
        "cut.xlsx": VALID_WORKBOOK[:200],
        "other.xlsx": make_workbook({EXCEPTION_SHEET.lower(): make_rows_xml(HEADERS)}),
        "renamed.xlsx": make_workbook(
            {EXCEPTION_SHEET: make_rows_xml(["NIT", "Nombre", "E-mail"])}
        ),
        "headers.xlsx": make_workbook({EXCEPTION_SHEET: make_rows_xml(HEADERS)}),
        "notes.txt": b"not a workbook",
    }
    (tmp_path / "sede año").mkdir()
    for name, content in files.items():
        (tmp_path / "sede año" / name).write_bytes(content)
    sheets_df = read_sheets(
        scan_workbooks(spark, str(tmp_path)), EXCEPTION_SHEET, EXCEPTION_HEADERS
    )
    assert to_multiset(
        sheets_df.withColumn("file_path", substring_index("file_path", "/", -1))
    ) == to_multiset(
        [
            ("good.xlsx", 2, "007", "A & B", "a@example.com", None),
            ("empty.xlsx", 0, None, None, None, "unreadable"),
            ("cut.xlsx", 0, None, None, None, "unreadable"),
            ("other.xlsx", 0, None, None, None, "no_sheet"),
            ("renamed.xlsx", 0, None, None, None, "no_header"),
        ]
    )
    with pytest.raises(ValueError, match="no_header"):
        read_sheet_strict(
            spark, str(tmp_path / "sede año" / "renamed.xlsx"), EXCEPTION_SHEET, HEADERS
        )


def test_lists_many_directories_on_executors_without_collecting_paths(
    spark, tmp_path, monkeypatch
):
    for branch in range(40):
        (tmp_path / f"branch {branch}").mkdir()
        (tmp_path / f"branch {branch}" / "contacts.xlsx").write_bytes(
            VALID_WORKBOOK if branch % 2 else b""
        )
    monkeypatch.setattr(type(spark.range(0)), "inputFiles", None)
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    workbooks_df = scan_workbooks(spark, str(tmp_path))
    assert set(tracker.getJobIdsForGroup()) - job_ids_before
    assert to_multiset(workbooks_df, "content") == {(VALID_WORKBOOK,): 20, (b"",): 20}


def test_each_sample_workbook_returns_contacts_or_one_error_row(spark, data_root):
    rows = read_contact_workbooks(spark, str(data_root / "sf0.01")).collect()
    assert len({(row.file_path, row.sheet_row) for row in rows}) == len(rows)
    assert all(
        (row.problem is None) == any([row.supplier_id, row.name, row.email])
        for row in rows
    )
    failed_files, parsed_files = (
        {row.file_path for row in rows if bool(row.problem) == has_error}
        for has_error in (True, False)
    )
    assert (
        failed_files
        and len(parsed_files) > len(failed_files)
        and not failed_files & parsed_files
    )
