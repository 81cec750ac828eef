"""Helpers for building minimal in-memory XLSX workbooks in tests."""

import io
import zipfile
from collections.abc import Sequence
from datetime import datetime, timedelta
from string import ascii_uppercase
from xml.sax.saxutils import escape

from pairwell.sources.workbooks import DEFAULT_SHEET, HEADERS

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def build_sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows to worksheet XML.

    Each value may be a string, a number, a datetime, None to omit the cell, or a
    ``(cell_type, content)`` tuple giving the cell's type and raw inner XML.
    """
    row_elements = []
    for row_number, row in enumerate(rows, start=1):
        cells = "".join(
            _build_cell_xml(f"{column}{row_number}", value)
            for column, value in zip(ascii_uppercase, row)
        )
        row_elements.append(f'<row r="{row_number}">{cells}</row>')
    return "".join(row_elements)


def workbook(sheets: dict[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX workbook from a mapping of sheet names to row XML and optional shared string XML fragments."""
    numbered_sheets = list(enumerate(sheets, start=1))
    sheets_xml = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for n, name in numbered_sheets
    )
    rel_attrs = [
        f'Id="rId{n}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="worksheets/part{n}.xml"'
        for n, _ in numbered_sheets
    ]
    rel_attrs.append(
        f'Id="strings" Type="{DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/strings.xml"'
    )
    relationships = "".join(f"<Relationship {attrs}/>" for attrs in rel_attrs)
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE_RELS_NS}">{relationships}</Relationships>',
        "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(f"<si>{item}</si>" for item in shared_strings)}</sst>',
    }
    for n, name in numbered_sheets:
        content = f"<sheetData>{sheets[name]}</sheetData>"
        parts[f"xl/worksheets/part{n}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}">{content}</worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, content in parts.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def build_retail_workbook(invoice_lines: Sequence[tuple]) -> bytes:
    """Build an XLSX workbook with a header row and the invoice lines on the default sheet."""
    return workbook({DEFAULT_SHEET: build_sheet_xml([HEADERS, *invoice_lines])})


def _build_cell_xml(address: str, value: object) -> str:
    if value is None:
        return ""
    if isinstance(value, datetime):
        value = (value - datetime(1899, 12, 30)) / timedelta(days=1)
    if isinstance(value, str):
        value = "inlineStr", f'<is><t xml:space="preserve">{escape(value)}</t></is>'
    cell_type, content = value if isinstance(value, tuple) else ("n", f"<v>{value}</v>")
    return f'<c r="{address}" t="{cell_type}">{content}</c>'
