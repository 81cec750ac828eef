"""Tests for the retail jobs, using datasets small enough to verify by hand."""

import pytest

from pairwell.plans import baskets, mining, shop, transactions
from pairwell.sources.sinks import read_result
from pairwell.sources.workbooks import HEADERS
from tests.support import assert_same_rows, make_basket_lines, day, line, rows
from tests.workbook_builder import build_sheet_xml, workbook

LATER = day(400)
# Support counts over 200 baskets: a=40, b=25, c=20, ab=20, ac=10, bc=5. Every basket with b and c also contains a.
BASKETS = (
    ["abc"] * 5
    + ["ab"] * 15
    + ["ac"] * 5
    + ["a"] * 15
    + ["b"] * 5
    + ["c"] * 10
    + ["z"] * 144
    + ["xy"]
)


def test_cart_recommendations_use_highest_lift_of_matching_rules(spark, inputs):
    carts = [
        (1, "a", None, "Peru"),
        (2, "b", None, None),
        (2, "c", None, None),
        (2, "c", None, None),
    ]
    inputs.add(
        retail_lines=make_basket_lines(BASKETS),
        cart_lines=[*carts, (3, "z", None, None)],
    )
    # The rule a -> {b, c} has lift 5, higher than a -> b (4) or a -> c (2.5). The rule b -> {a, c} has lift 4.
    expected = [
        (1, 1, "Germany", "b", 5.0),
        (1, 2, "Germany", "c", 5.0),
        (2, 1, "Germany", "a", 5.0),
    ]
    assert_same_rows(shop.recommend_for_carts(spark, inputs.path), expected)


def test_distinct_suggestions_keep_best_rule_per_recommended_code(spark, inputs):
    result = shop.distinct_product_suggestions(
        spark, inputs.add(retail_lines=make_basket_lines(BASKETS))
    )
    assert rows(result.where("stock_code = 'a'")) == [
        ("a", 1, "b", 5.0, 3),
        ("a", 2, "c", 2.5, 2),
    ]


def test_bought_together_has_no_min_support(spark, inputs):
    result = baskets.bought_together(
        spark, inputs.add(retail_lines=make_basket_lines(BASKETS))
    )
    expected = [
        ("a", 1, "b", 20, 0.5, 4.0),
        ("a", 2, "c", 10, 0.25, 2.5),
        ("x", 1, "y", 1, 1.0, 200.0),
    ]
    assert_same_rows(result.where("stock_code IN ('a', 'x', 'z')"), expected)


def test_higher_min_support_yields_fewer_itemsets(spark, inputs):
    result = mining.support_threshold_sweep(
        spark, inputs.add(retail_lines=make_basket_lines(BASKETS))
    )
    assert rows(result) == [
        (5, 11, 3, 14, 5),
        (10, 8, 3, 12, 3),
        (20, 8, 3, 12, 3),
        (50, 6, 2, 4, 3),
    ]


def test_rule_holdout_trains_on_first_year_and_evaluates_on_second(spark, inputs):
    # For antecedent a, consequent b has the highest confidence and support, and c has the highest lift.
    training_lines = make_basket_lines(["ab", "ab", "ac", "b", "b"])
    inputs.add(
        retail_lines=training_lines
        + make_basket_lines(["ab", "a", "q"], "new", at=LATER)
    )
    expected = [
        ("confidence", 4, 3, 2, 2 / 3),
        ("lift", 4, 3, 1, 1 / 3),
        ("support", 4, 3, 2, 2 / 3),
    ]
    assert_same_rows(shop.rule_holdout_hit_rate(spark, inputs.path), expected)


def test_rule_drift_labels_rules_as_kept_lost_or_new(spark, inputs):
    inputs.add(
        retail_lines=make_basket_lines(["ab", "cd"])
        + make_basket_lines(["ab", "a", "a", "ef"], "new", at=LATER)
    )
    assert_same_rows(
        mining.rule_drift(spark, inputs.path).where("antecedent < consequent"),
        [
            ("a", "b", "kept", 0.5, 0.25, 2.0, 4 / 3),
            ("c", "d", "lost", 0.5, None, 2.0, None),
            ("e", "f", "new", None, 0.25, None, 4.0),
        ],
    )


def test_reports_conflicting_code_and_description_mappings(spark, inputs):
    records = [
        ("a", "Cup", day(1)),
        ("a", "Cup", day(3)),
        ("a", "Cup ", day(2)),
        ("b", "Cup", day(4)),
        ("c", "", day(5)),
    ]
    lines = [
        line("1", code, description=description, at=timestamp)
        for code, description, timestamp in records
    ]
    inputs.add(retail_lines=[*lines, line("C2", "c", description="Cancelled")])
    assert rows(transactions.description_conflicts(spark, inputs.path)) == [
        ("a", "Cup", 2, 2, 2, day(1), day(3)),
        ("a", "Cup ", 2, 1, 1, day(2), day(2)),
        ("b", "Cup", 1, 2, 1, day(4), day(4)),
    ]


def test_next_purchase_rules_require_strictly_later_visit_and_count_distinct_customers(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr("pairwell.operators.follow_ups.PRODUCTS_PER_BLOCK", 1)
    visits = [
        (1, 0, "a"),
        (1, 1, "ab"),
        (1, 2, "b"),
        (2, 0, "a"),
        (2, 0, "b"),
        (3, 5, "b"),
    ]
    lines = [
        line(str(n), code, customer=customer, at=day(offset))
        for n, (customer, offset, codes) in enumerate(visits)
        for code in codes
    ]
    inputs.add(
        retail_lines=[
            *lines,
            line("5", "a", customer=3, at=day(9)),
            line("9", "a", -1, customer=4),
        ]
    )
    expected = [
        (antecedent, consequent, 1, 0.25, 1 / 3, 4 / 9)
        for antecedent, consequent in ("aa", "ab", "bb")
    ]
    assert_same_rows(mining.next_purchase_rules(spark, inputs.path), expected)


def test_fences_use_configured_percentiles(spark, inputs):
    inputs.add(
        retail_lines=[line("1", "a", quantity) for quantity in (1, 2, 3, 4, 1000)]
    )
    quartiles = {"low_percentile": 25, "high_percentile": 75}
    assert rows(transactions.outlier_fences(spark, inputs.path, **quartiles))[1] == (
        "quantity",
        2,
        4,
        -1,
        7,
        0,
        1,
    )
    assert rows(
        transactions.clean_transactions(spark, inputs.path, **quartiles).select(
            "quantity"
        )
    )[-1] == (7,)
    with pytest.raises(ValueError, match="percentiles"):
        transactions.outlier_fences(
            spark, inputs.path, low_percentile=80, high_percentile=20
        )


def test_wide_matrix_can_be_keyed_by_description(spark, inputs, output):
    inputs.add(
        retail_lines=[
            line("1", "a", description="Cup"),
            line("2", "b", description="Cup"),
            line("2", "c"),
        ]
    )
    wide_matrix = baskets.basket_matrix_wide(
        spark, inputs.path, output_dir=output, key="description"
    )
    assert rows(wide_matrix) == [("1", [1, 0], 1), ("2", [1, 1], 2)]
    assert rows(read_result(spark, output, "basket_matrix_columns")) == [
        ("Cup", 0, "c0"),
        ("name of c", 1, "c1"),
    ]


@pytest.fixture
def two_sheets(tmp_path):
    sheet_a_lines = [
        line("1", "a"),
        line("1", "c"),
        line("2", "b", -1),
        line("3", "x", country="Peru"),
        line("4", "POST"),
    ]
    # Without capping, the net quantity of b would be negative. Both quartiles of this sheet are 2, as are its fences.
    sheet_b_lines = [*(line("1", code, 2) for code in "bbbd"), line("1", "b", -900)]
    path = tmp_path / "sales.xlsx"
    path.write_bytes(
        workbook(
            {
                "A": build_sheet_xml([HEADERS, *sheet_a_lines]),
                "B": build_sheet_xml([HEADERS, *sheet_b_lines]),
            }
        )
    )
    return str(path)
