"""Tests for invoice line cleaning, product descriptions and basket building."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairwell.operators.baskets import build_baskets, country_baskets
from pairwell.operators.products import get_first_descriptions
from pairwell.operators.profiling import find_rows_occurring_once
from pairwell.plans.inputs import read_clean_lines
from pairwell.plans.transactions import clean_transactions, cleaning_funnel
from pairwell.sources.sinks import read_result
from pairwell.sources.tables import SchemaError
from tests.support import NAN, assert_same_rows, day, line, rows


def test_rejected_lines_report_only_first_failed_rule(spark, inputs, output):
    invalid_by_reason = {
        "postage": [line("C1", "POST", price=None)],
        "incomplete": [
            line(None, "a"),
            line("C2", None),
            line("3", "a", price=NAN),
            line("4", "a", customer=None),
        ],
        "cancelled": [line("C5", "a", price=0.0), line("6C", "a")],
        "unpriced": [line("7", "a", price=0.0), line("8", "a", price=-1.0)],
    }
    valid_lines = [
        line("c9", "post"),
        line("10", "POST ", description=""),
        line("11", "a", 0),
        line("12", "a", -3),
    ]
    inputs.add(retail_lines=sum(invalid_by_reason.values(), valid_lines))

    assert rows(cleaning_funnel(spark, inputs.path, output_dir=output)) == [
        (1, "postage", 13, 1, 12),
        (2, "incomplete", 12, 4, 8),
        (3, "cancelled", 8, 2, 6),
        (4, "unpriced", 6, 2, 4),
    ]
    expected = [
        (*record, reason)
        for reason, records in invalid_by_reason.items()
        for record in records
    ]
    assert_same_rows(read_result(spark, output, "rejected_lines"), expected)
    assert_same_rows(clean_transactions(spark, inputs.path), valid_lines)


def test_schema_mismatch_raises_schema_error(spark, tmp_path):
    pq.write_table(
        pa.table({"invoice": [1], "price": [2.5]}), tmp_path / "retail_lines.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="invoice should be string but is bigint; stock_code .* is missing",
    ):
        clean_transactions(spark, str(tmp_path))


def test_cleaning_and_country_filters_are_pushed_down_to_parquet_scan(
    spark, small_data_dir, capsys
):
    country_baskets(read_clean_lines(spark, small_data_dir), "France").explain(
        "formatted"
    )
    pushed_filters = next(
        text
        for text in capsys.readouterr().out.splitlines()
        if text.startswith("PushedFilters")
    )
    assert "GreaterThan(price,0.0)" in pushed_filters
    assert "EqualTo(country,France)" in pushed_filters


def test_first_description_orders_by_date_then_invoice_string(frame):
    lines = [
        line("1", "a", description="later", at=day(2)),
        line("9", "a", description="invoice nine"),
        line("10", "a", description="untrimmed "),
        line("10", "b", description="x"),
        line("10", "b", description=""),
    ]
    descriptions_df = get_first_descriptions(frame(lines, "retail_lines"))
    assert rows(descriptions_df) == [
        ("a", "untrimmed ", day(0), 3),
        ("b", "", day(0), 2),
    ]


def test_build_baskets_uses_net_quantity_and_keeps_empty_baskets(frame):
    lines = [
        line("1", "b"),
        line("1", "b"),
        line("1", "B"),
        line("1", None),
        line("2", "d", 2),
        line("2", "d", -2),
    ]
    baskets_df = build_baskets(frame(lines, "retail_lines")).select(
        "invoice", "items", "n_lines"
    )
    assert rows(baskets_df) == [("1", ["B", "b"], 3), ("2", [], 2)]


def test_rows_occurring_once_excludes_duplicates_within_one_table(frame):
    left_df = frame([(1,), (1,), (2,), (None,)], "x int")
    right_df = frame([(None,), (3,)], "x int")
    assert rows(find_rows_occurring_once(left_df, right_df)) == [(2,), (3,)]
