"""Read cell values from an XLSX worksheet. Spark has no built-in XLSX reader, so tasks call this per file."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

# A non-empty cell is (text, None) or (None, raw numeric string).
Cell = tuple[str | None, str | None]
EMPTY_CELL: Cell = (None, None)

CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class SkippedWorkbookError(Exception):
    """Raised when a workbook must be skipped. The message is the reason code."""


def read_sheet(
    content: bytes, sheet: str, headers: Sequence[str]
) -> list[tuple[int, list[Cell]]]:
    """Return the row number and cells of each non-empty data row, with cells in the order of ``headers``."""
    if not content:
        raise SkippedWorkbookError("empty_file")
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = _iter_non_empty_rows(archive, sheet)
            _, header_row = next(rows, (0, {}))
            column_by_header = {
                text: column for column, (text, _) in reversed(header_row.items())
            }
            if not column_by_header.keys() >= set(headers):
                raise SkippedWorkbookError("missing_column")
            return [
                (
                    row_no,
                    [cells.get(column_by_header[name], EMPTY_CELL) for name in headers],
                )
                for row_no, cells in rows
            ]
    except CORRUPT_FILE_ERRORS as error:
        raise SkippedWorkbookError("unreadable") from error


def _iter_non_empty_rows(
    archive: zipfile.ZipFile, sheet: str
) -> Iterator[tuple[int, dict[int, Cell]]]:
    relationships = [
        dict(rel.attrib)
        for rel in _elements(archive, "_rels/workbook.xml.rels", "Relationship")
    ]
    part_by_rel_id = {rel["Id"]: rel["Target"] for rel in relationships}
    rel_id_by_sheet = {
        entry.get("name"): rel_id
        for entry in _elements(archive, "workbook.xml", "sheet")
        for attribute, rel_id in entry.items()
        if attribute.endswith("}id")
    }
    if sheet not in rel_id_by_sheet:
        raise SkippedWorkbookError("missing_sheet")
    string_parts = [
        rel["Target"] for rel in relationships if rel["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_text(item)
        for part in string_parts
        for item in _elements(archive, part, "si")
    ]

    row_no = 0
    for row in _elements(archive, part_by_rel_id[rel_id_by_sheet[sheet]], "row"):
        row_no = int(row.get("r", row_no + 1))
        column, cells = 0, {}
        for element in row.iterfind("{*}c"):
            column = _parse_column_number(element.get("r", "")) or column + 1
            if cell := _parse_cell(element, shared_strings):
                cells[column] = cell
        if cells:
            yield row_no, cells


def _elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching ``tag`` from an XML part, whose path is absolute or relative to the workbook."""
    with archive.open(
        posixpath.normpath(posixpath.join("/xl", part)).lstrip("/")
    ) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_cell(element: ElementTree.Element, shared_strings: list[str]) -> Cell | None:
    """Return the cell value, ``EMPTY_CELL`` for an error cell, or None for a blank cell."""
    cell_type = element.get("t", "n")
    value = element.findtext("{*}v")
    if cell_type == "e":
        return EMPTY_CELL
    if cell_type == "n":
        return (None, value) if value else None
    if cell_type == "inlineStr":
        value = "".join(_extract_text(item) for item in element.iterfind("{*}is"))
    elif cell_type == "s" and value:
        value = shared_strings[int(value)]
    return (value, None) if value else None


def _extract_text(item: ElementTree.Element) -> str:
    return "".join(
        text.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for text in item.iterfind(path)
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in re.match("[A-Z]*", address).group():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
