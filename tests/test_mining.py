"""Tests for frequent itemsets, association rules and product suggestions."""

import random

import pytest
from pyspark.errors import SparkRuntimeException

from pairwell.operators.itemsets import ITEMSET_SCHEMA, frequent_itemsets, min_count
from pairwell.operators.rules import (
    RULE_SIDES,
    generate_association_rules,
    filter_rules,
    rank_rules,
    format_rule_sides,
)
from pairwell.operators.segment_itemsets import (
    expand_closed_itemsets,
    mine_closed_itemsets,
    segment_itemsets,
)
from pairwell.operators.suggestions import select_top_rules, suggest_for_products
from pairwell.plans.baskets_sql import WITH_BASKETS
from pairwell.plans.mining import approx_frequent_itemsets
from pairwell.plans.mining_sql import ITEMSET_CTES
from pairwell.workspace import materialize
from tests.brute_force import find_frequent_itemsets, count_itemsets
from tests.support import assert_same_rows, make_basket_lines, rows, run_duckdb_query

BASKET_SCHEMA = "segment string, invoice string, items array<string>"


def make_basket_df(frame, **segments):
    return frame(
        [
            (name, str(n), sorted(items))
            for name, baskets in segments.items()
            for n, items in enumerate(baskets)
        ],
        BASKET_SCHEMA,
    )


def make_random_baskets(seed, n_baskets):
    rng = random.Random(seed)
    return [
        set(rng.choices("abcdefghi", range(9, 0, -1), k=rng.randrange(7)))
        for _ in range(n_baskets)
    ]


@pytest.fixture(scope="module")
def rules(frame):
    baskets = make_basket_df(frame, shop=["abc", "abc", "ab", "ad", ""])
    return materialize(
        generate_association_rules(materialize(frequent_itemsets(baskets, 0.4)))
    )


def test_itemsets_match_brute_force(frame):
    baskets = make_random_baskets(1, 200)
    expected = [
        (list(items), count, 200)
        for items, count in find_frequent_itemsets(baskets, 0.03).items()
    ]
    assert_same_rows(
        frequent_itemsets(make_basket_df(frame, shop=baskets), 0.03), expected
    )


def test_min_support_is_inclusive(frame):
    baskets = make_basket_df(frame, shop=["a"] * 7 + ["b"] * 6 + [""] * 87)
    assert rows(frequent_itemsets(baskets, 0.07)) == [(["a"], 7, 100)]
    assert rows(segment_itemsets(baskets, 0.07)) == [("shop", ["a"], 7, 100)]


@pytest.mark.parametrize("baskets_per_task", [40, 10_000])
def test_segment_itemsets_match_brute_force_regardless_of_partitioning(
    frame, monkeypatch, baskets_per_task
):
    monkeypatch.setattr(
        "pairwell.operators.segment_itemsets.BASKETS_PER_TASK", baskets_per_task
    )
    segments = {
        "large": make_random_baskets(2, 300),
        "small": make_random_baskets(3, 35),
        "void": [""] * 20,
    }
    closed_itemsets = mine_closed_itemsets(
        make_basket_df(frame, **segments, tiny=["abc"]), 0.05, min_baskets=2
    )
    expected_all, expected_closed = [], []
    for name, baskets in segments.items():
        counts = find_frequent_itemsets(baskets, 0.05)
        for items, count in counts.items():
            superset_counts = [
                counts[other] for other in counts if set(items) < set(other)
            ]
            expected_all.append((name, list(items), count, len(baskets)))
            expected_closed += [(*expected_all[-1], not superset_counts)] * (
                count not in superset_counts
            )
    assert len(expected_closed) < len(expected_all)
    assert_same_rows(closed_itemsets, expected_closed)
    assert_same_rows(expand_closed_itemsets(closed_itemsets), expected_all)


def test_approx_itemsets_across_all_countries_match_exact_result(spark, data_dir):
    exact_sql = f"""{WITH_BASKETS}, mined AS (SELECT 0 AS segment, 10 AS permille, codes FROM baskets), {ITEMSET_CTES}
        SELECT itemset, n_codes, support AS support_estimate FROM itemsets"""
    assert_same_rows(
        approx_frequent_itemsets(spark, data_dir), run_duckdb_query(data_dir, exact_sql)
    )


def test_rules_include_multi_item_consequents(rules):
    rule_metrics = {
        (lhs, rhs): metrics for lhs, rhs, _, *metrics in rows(format_rule_sides(rules))
    }
    assert len(rule_metrics) == 12
    assert rule_metrics["a", "b"] == pytest.approx(
        [0.8, 0.6, 0.6, 0.75, 1.25, 0.12, 1.6]
    )
    assert rule_metrics["c", "a,b"] == pytest.approx(
        [0.4, 0.6, 0.4, 1.0, 5 / 3, 0.16, None]
    )
    assert all(
        metrics[4] == rule_metrics[rhs, lhs][4]
        for (lhs, rhs), metrics in rule_metrics.items()
    )


def test_leverage_is_exactly_zero_under_independence(frame):
    itemsets = frame(
        [(["a"], 10, 100), (["b"], 70, 100), (["a", "b"], 7, 100)], ITEMSET_SCHEMA
    )
    assert (
        rows(generate_association_rules(itemsets).select("leverage", "lift"))
        == [(0.0, 1.0)] * 2
    )


def test_generates_each_rule_once_across_mask_chunks(frame, monkeypatch):
    monkeypatch.setattr("pairwell.operators.itemsets.MASKS_PER_CHUNK", 7)
    itemsets = frame(
        [(list(items), 1, 1) for items in count_itemsets(["abcde"])], ITEMSET_SCHEMA
    )
    rule_sides = rows(
        format_rule_sides(generate_association_rules(itemsets)).select(*RULE_SIDES)
    )
    assert len(rule_sides) == len(set(rule_sides)) == 3**5 - 2 * 2**5 + 1


def test_rule_generation_rejects_oversized_itemset(frame):
    with pytest.raises(SparkRuntimeException, match="raise the minimum support"):
        generate_association_rules(
            frame([([str(n) for n in range(70)], 1, 1)], ITEMSET_SCHEMA)
        ).collect()


def test_mining_fails_fast_when_all_subsets_of_large_basket_are_frequent(frame):
    baskets = make_basket_df(frame, shop=[[str(n) for n in range(70)]] * 2)
    with pytest.raises(SparkRuntimeException, match="raise the minimum support"):
        segment_itemsets(baskets).collect()


def test_product_gets_one_suggestion_per_matching_rule(rules):
    matches = format_rule_sides(select_top_rules(rules, ["lift"], 10)).where(
        "stock_code = 'c'"
    )
    assert rows(matches.select("rank", *RULE_SIDES, "recommended_code")) == [
        (1, "a,c", "b", "b"),
        (2, "c", "a,b", "a"),
        (3, "c", "b", "b"),
        (4, "b,c", "a", "a"),
        (5, "c", "a", "a"),
    ]


def test_suggestions_are_ranked_and_include_descriptions(frame, rules):
    products = frame([("a",), ("a",), ("d",), (None,)], "stock_code string")
    suggestions = suggest_for_products(
        rules,
        frame(make_basket_lines(["abcd"]), "retail_lines"),
        products,
        "confidence",
        2,
    )
    assert suggestions.columns[2::3] == ["rank", "confidence"]
    assert rows(suggestions) == [
        ("a", "name of a", 1, "b", "name of b", 1.0),
        ("a", "name of a", 2, "b", "name of b", 0.75),
    ]


def test_rule_with_full_confidence_ranks_first_by_conviction(rules):
    ranked = rows(
        rank_rules(filter_rules(rules, "conviction", 1.5), "conviction").select(
            "rank", "conviction"
        )
    )
    assert [rank for rank, _ in ranked] == list(range(1, len(ranked) + 1))
    assert (ranked[0][1], ranked[-1][1]) == (None, 1.6)


def test_rejects_invalid_metric_limit_and_min_support(rules):
    with pytest.raises(ValueError, match="unknown metric"):
        select_top_rules(rules, ["charm"], 1)
    with pytest.raises(ValueError, match="at least 1"):
        select_top_rules(rules, ["lift"], 0)
    with pytest.raises(ValueError, match="min_support"):
        min_count(10, 0)
