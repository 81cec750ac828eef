"""Tests for parsing incoming Excel workbooks. The malformed files are synthetic test data."""

from datetime import datetime
from pairwell.plans.transactions_sql import WITH_VALID_LINES
from pairwell.sources.workbooks import (
    DEFAULT_SHEET,
    HEADERS,
    parse_workbooks,
    workbook_lines,
)
from tests.support import day, line, rows, run_duckdb_query
from tests.workbook_builder import build_retail_workbook, build_sheet_xml, workbook


def parse(frame, content):
    parsed = parse_workbooks(frame([("a.xlsx", day(0), content)], "retail_workbooks"))
    return rows(workbook_lines(parsed).drop("file_name"))


def test_workbook_round_trip_preserves_lines(frame, small_data_dir):
    query = f"{WITH_VALID_LINES} SELECT * REPLACE (nullif(description, '') AS description) FROM lines"
    lines = rows(run_duckdb_query(small_data_dir, query))
    assert parse(frame, build_retail_workbook(lines)) == [
        (row_number, *record) for row_number, record in enumerate(lines, start=2)
    ]


def test_cells_are_cast_to_column_type(frame):
    error_cell, rich_text_cell, empty_cell = (
        ("e", "<v>#N/A</v>"),
        ("s", "<v>0</v>"),
        ("s", "<v>1</v>"),
    )
    shared_strings = [
        '<r><t>RED</t></r><r><rPr/><t xml:space="preserve"> MUG </t></r><rPh><t>sound</t></rPh>',
        "<t/>",
    ]
    records = [
        HEADERS,
        (
            500211.0,
            "72620A",
            rich_text_cell,
            6.0,
            40513.351388888885,
            3,
            2**62 + 1,
            ("str", "<f>A1</f><v>Peru</v>"),
        ),
        (None,) * 8,
        (
            ("n", "<v>5.36E+5</v>"),
            1.5,
            error_cell,
            2.5,
            "yesterday",
            "3.5",
            "17",
            empty_cell,
        ),
        ("", empty_cell, None, None, None, None, None, None),
        (None, None, None, 1e30, 1e30, error_cell, 0.5, None),
    ]
    reordered_sheet = build_sheet_xml([record[::-1] for record in records])
    sheets = {
        "Year 2009-2010": build_sheet_xml([HEADERS, line("1", "other year")]),
        DEFAULT_SHEET: reordered_sheet,
    }
    assert parse(frame, workbook(sheets, shared_strings)) == [
        (
            2,
            "500211",
            "72620A",
            "RED MUG ",
            6,
            datetime(2010, 12, 1, 8, 26),
            3.0,
            2**62 + 1,
            "Peru",
        ),
        (4, "536000", "1.5", None, None, None, None, None, None),
        (6, None, None, None, None, None, None, None, None),
    ]


def test_parses_rows_and_cells_without_reference_attributes(frame):
    cells = (
        "".join(f"<c><v>{number}</v></c>" for number in (1, 2, 3, 4))
        + '<c r="AB2"><v>9</v></c>'
    )
    content = workbook(
        {DEFAULT_SHEET: f"{build_sheet_xml([HEADERS])}<row>{cells}</row>"}
    )
    assert parse(frame, content) == [(2, "1", "2", "3", 4, None, None, None, None)]
