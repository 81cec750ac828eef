"""Tests for pair aggregation, correlation and graph algorithms against brute-force references."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from pairwell.functions.scores import moment_sums, pearson, reaches, round_score
from pairwell.operators.cooccurrence import aggregate_pairs
from pairwell.operators.graphs import connected_components, page_rank
from tests.support import NAN, assert_same_rows, rows

CELL_SCHEMA = "group bigint, member bigint, value double, passive boolean"


def make_skewed_cells():
    """Generate skewed cells: one group has all members, and member 0 is in every group, sometimes alone."""
    rng = random.Random(3)
    groups = [
        range(-20, 20),
        *({0, *rng.sample(range(-20, 20), rng.randrange(12))} for _ in range(80)),
    ]
    return [
        (group, member, rng.randint(-2, 10) / 2, rng.random() < 0.6)
        for group, members in enumerate(groups)
        for member in sorted(members)
    ]


def brute_force_pair_sums(cells, skip_passive):
    sums = defaultdict(lambda: np.zeros(6))
    for (group_a, a, x, passive_a), (group_b, b, y, passive_b) in combinations(
        cells, 2
    ):
        if group_a == group_b and not (skip_passive and passive_a and passive_b):
            sums[a, b] += 1, x, y, x * x, y * y, x * y
    return [(*pair, *moments.tolist()) for pair, moments in sums.items()]


@pytest.mark.parametrize("members_per_block", [7, 1000])
@pytest.mark.parametrize("skip_passive", [False, True])
def test_pair_sums_match_brute_force_for_any_block_size(
    frame, monkeypatch, members_per_block, skip_passive
):
    monkeypatch.setattr("pairwell.operators.cooccurrence.CELLS_PER_TASK", (50, 120))
    monkeypatch.setattr("pairwell.operators.sparse.PRODUCTS_PER_STRIPE", 40)
    cells_df = frame(make_skewed_cells(), CELL_SCHEMA)
    result_df = aggregate_pairs(
        cells_df if skip_passive else cells_df.drop("passive"), members_per_block
    )
    assert_same_rows(
        result_df, brute_force_pair_sums(make_skewed_cells(), skip_passive)
    )


def test_string_members_are_ordered_by_code_point(frame):
    members = ["", "B", "a", "a ", chr(0xFFEE), chr(0x1F381)]
    cells_df = frame(
        [(1, member) for member in members] + [(2, "alone")],
        "group bigint, member string",
    )
    assert_same_rows(
        aggregate_pairs(cells_df, 2), [(a, b, 1) for a, b in combinations(members, 2)]
    )


def test_correlation_is_null_when_undefined(frame):
    series = {
        "constant thirds": [(10 / 3, float(y)) for y in range(7)],
        "constant zero": [(1.0, 0.0), (2.0, 0.0)],
        "falling": [(1.0, 0.3), (2.0, 0.2), (3.0, 0.1)],
        "infinite": [(1.0, float("inf")), (2.0, 1.0)],
        "nearly constant": [(5.0, 1.0)] * 999 + [(4.5, 0.0)],
        "single": [(1.0, 2.0)],
    }
    points_df = frame(
        [(name, *point) for name in series for point in series[name]],
        "name string, x double, y double",
    )
    result_df = (
        points_df.groupBy("name")
        .agg(*moment_sums(col("x"), col("y")))
        .select("name", pearson())
    )
    assert_same_rows(result_df, zip(series, [None, None, -1.0, None, 1.0, None]))


def test_threshold_is_applied_after_rounding(frame):
    scores_df = frame(
        [(0.6499994,), (0.6499995,), (0.65,), (0.7,), (None,), (NAN,)], "x double"
    )
    assert rows(scores_df.where(reaches(col("x"), 0.65))) == [
        (0.6499995,),
        (0.65,),
        (0.7,),
    ]


def test_round_score_ignores_floating_point_error_at_ties(frame):
    scores_df = frame(
        [
            (127 / 128 - 1e-15,),
            (127 / 128,),
            (-127 / 128 + 1e-15,),
            (127 / 128 - 1e-11,),
        ],
        "x double",
    )
    assert rows(scores_df.select(round_score("x"))) == [
        (-0.992188,),
        (0.992187,),
        (0.992188,),
        (0.992188,),
    ]


def test_connected_components_handles_long_chain_in_random_order(frame):
    chain = random.Random(2).sample(range(60), 60)
    edges = [tuple(sorted(edge)) for edge in pairwise(chain)]
    edges += [(100, 102), (101, 102), *combinations(range(200, 204), 2)]
    expected = [
        (node, node // 100 * 100) for node in {*chain, 101, 102, 201, 202, 203} - {0}
    ]
    assert_same_rows(connected_components(frame(edges, "a int, b int")), expected)


def test_page_rank_matches_power_iteration(frame):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 3, 7), (4, 5, 1)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(6, 1 / 6)
    for _ in range(7):
        scores = 0.15 / 6 + 0.85 * (scores / weights.sum(axis=1)) @ weights
    expected = zip(range(6), (weights > 0).sum(axis=1).tolist(), scores.tolist())
    assert_same_rows(
        page_rank(frame(edges, "a int, b int, weight bigint"), iterations=7), expected
    )
