"""Parse tabular data from one sheet of an .xlsx file, which is a zip archive of XML parts."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised by the zip, XML and number parsers on a corrupt or non-XLSX file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class _UnreadableWorkbookError(Exception):
    """Raised when a workbook can't be read. `problem` holds the error code."""

    def __init__(self, problem: str):
        super().__init__(problem)
        self.problem = problem


def read_table(content: bytes, sheet_name: str, headers: Sequence[str]) -> list[tuple]:
    """Return `(row_number, *values, None)` for each row with a value in at least one of the `headers` columns.

    An invalid file returns only `(0, *nulls, problem)`, even if the corruption is found partway through.
    """
    try:
        return [
            (row_number, *values, None)
            for row_number, values in _iter_data_rows(content, sheet_name, headers)
        ]
    except _UnreadableWorkbookError as error:
        return [(0, *[None] * len(headers), error.problem)]


def _iter_data_rows(
    content: bytes, sheet_name: str, headers: Sequence[str]
) -> Iterator[tuple[int, list]]:
    rows = _iter_sheet_rows(content, sheet_name)
    first_row_number, header_cells = next(rows, (0, {}))
    first_column_by_header = {
        header: column for column, header in sorted(header_cells.items(), reverse=True)
    }
    if first_row_number != 1 or not first_column_by_header.keys() >= set(headers):
        raise _UnreadableWorkbookError("no_header")
    for row_number, cell_values in rows:
        values = [
            cell_values.get(first_column_by_header[header], "").strip(" ") or None
            for header in headers
        ]
        if any(values):
            yield row_number, values


def _iter_sheet_rows(
    content: bytes, sheet_name: str
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield `(row_number, {column_number: text})` for each row stored in the named sheet."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_part, string_parts = _find_parts(archive, sheet_name)
            shared_strings = [
                _parse_string_item(item)
                for part in string_parts
                for item in _iter_elements(archive, part, "si")
            ]
            row_number = 0
            for row in _iter_elements(archive, sheet_part, "row"):
                row_number = int(row.get("r", row_number + 1))
                yield row_number, _parse_row(row, shared_strings)
    except _CORRUPT_FILE_ERRORS as error:
        raise _UnreadableWorkbookError("unreadable") from error


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements matching `tag`, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _qualify_tag(element: Element, name: str) -> str:
    """Qualify `name` with the namespace of `element`, which differs between Strict and Transitional OOXML."""
    return element.tag[: element.tag.rfind("}") + 1] + name


def _find_parts(archive: zipfile.ZipFile, sheet_name: str) -> tuple[str, list[str]]:
    """Return the archive paths of the worksheet part and the shared string parts."""
    parts_by_id, string_parts = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            string_parts.append(part)
    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet"):
        attributes = {
            name.rpartition("}")[2]: value for name, value in sheet.attrib.items()
        }
        if attributes["name"] == sheet_name:
            return parts_by_id[attributes["id"]], string_parts
    raise _UnreadableWorkbookError("no_sheet")


def _parse_row(row: Element, shared_strings: list[str]) -> dict[int, str]:
    cell_values, column = {}, 0
    for cell in row.findall(_qualify_tag(row, "c")):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_values[column] = _parse_cell(cell, shared_strings)
    return cell_values


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for 'A7', 27 for 'AA7', or 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_cell(cell: Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    value = cell.findtext(_qualify_tag(cell, "v"), "")
    if cell_type == "inlineStr":
        return "".join(map(_parse_string_item, cell.findall(_qualify_tag(cell, "is"))))
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "n":
        return format(Decimal(value).normalize(), "f")
    return value


def _parse_string_item(item: Element) -> str:
    """Concatenate a string item's plain text and rich text runs, and decode `_x000D_`-style escapes."""
    text = "".join(
        run.findtext(_qualify_tag(item, "t"), "")
        for run in (item, *item.findall(_qualify_tag(item, "r")))
    )
    return re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
