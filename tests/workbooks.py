"""Helpers for building minimal .xlsx files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def make_rows_xml(*rows: list[str]) -> str:
    """Build sheet XML for rows of inline strings, omitting row numbers and cell references."""
    cell_template = '<c t="inlineStr"><is><t>{}</t></is></c>'
    return "".join(
        f"<row>{''.join(cell_template.format(escape(text)) for text in row)}</row>"
        for row in rows
    )


def make_workbook(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build .xlsx bytes from a mapping of sheet names to row XML, plus optional shared strings XML."""
    sheet_entries = ""
    relationships = f'<Relationship Id="s" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for index, (name, rows_xml) in enumerate(sheets.items()):
            sheet_entries += f'<sheet name="{name}" r:id="w{index}"/>'
            relationships += f'<Relationship Id="w{index}" Type="{RELATIONSHIPS_NS}/worksheet" Target="w{index}.xml"/>'
            sheet_xml = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/w{index}.xml", sheet_xml)
        workbook_xml = f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheet_entries}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>'
        )
    return buffer.getvalue()
