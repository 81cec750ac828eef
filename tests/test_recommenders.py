"""Tests for the film recommenders, using rating datasets small enough to verify by hand."""

import re

import pytest

from pairwell.operators.film_similarity import film_moments, seed_moments
from pairwell.operators.hybrid import hybrid_lists, unseen_hybrid_lists
from pairwell.operators.item_based import latest_top_rated
from pairwell.operators.lookup import Lookup
from pairwell.operators.neighbors import (
    compute_group_correlations,
    find_similar_users,
    get_target_ids,
    watched_titles,
)
from pairwell.operators.popularity import (
    count_by_film,
    flag_rare_films,
    estimate_title_audience,
)
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.user_based import user_based_lists
from tests.support import NAN, assert_same_rows, day, rows

RATINGS_BY_USER = {
    1: [5, 4, 3, 2, 1],
    2: [5, 4, 3, None, None, 5],
    3: [4, 5, 3, 1, 2, 4, 5],
    4: [1, 2, 3, None, None, 1],
    5: [3, 3, 3],
    6: [5, 4, None, None, None, None, 1],
}


def make_rating_history(frame, user_ratings):
    ratings = [
        (user, n, value, day(n))
        for user in user_ratings
        for n, value in enumerate(user_ratings[user], start=1)
        if value
    ]
    movies = frame([(n, f"film {n}", None) for n in range(1, 8)], "movies")
    return RatingHistory(movies, frame(ratings, "ratings"), min_count=0)


@pytest.fixture(scope="module")
def history(frame):
    return make_rating_history(frame, RATINGS_BY_USER)


@pytest.fixture(scope="module")
def first_user(frame):
    return get_target_ids(
        frame([(1, None), (1, day(0)), (None, None), (404, None)], "target_users")
    )


def test_neighbors_require_min_overlap_and_correlation(history, first_user):
    assert_same_rows(
        find_similar_users(history, first_user), [(1, 2, 3, 1.0), (1, 3, 5, 0.8)]
    )


def test_hybrid_lists_keep_seen_films_ties_and_negative_correlations(frame, history):
    all_users = get_target_ids(
        frame([(user, None) for user in RATINGS_BY_USER], "target_users")
    )
    recommendations = hybrid_lists(history, all_users).where("target_id = 1")
    assert rows(recommendations.select("source", "rank", "item_id", "score")) == [
        ("item_based", 1, 4, 1.0),
        ("item_based", 2, 6, 1.0),
        ("item_based", 3, 2, 0.805823),
        ("item_based", 4, 5, -1.0),
        ("item_based", 5, 7, -1.0),
        ("user_based", 1, 1, 4.1),
        ("user_based", 2, 6, 4.1),
        ("user_based", 3, 2, 4.0),
        ("user_based", 4, 7, 4.0),
    ]


def test_unseen_hybrid_lists_deduplicate_films(history, first_user):
    recommendations = unseen_hybrid_lists(history, first_user)
    assert rows(recommendations) == [
        (1, "user_based", 1, 6, "film 6", 4.1),
        (1, "user_based", 2, 7, "film 7", 4.0),
    ]


@pytest.mark.parametrize("n_seeds", [1, 65])
def test_seed_moments_include_only_pairs_with_a_seed(frame, n_seeds):
    ratings = [
        (user, film, float(user * film % 5)) for user in range(3) for film in range(100)
    ]
    matrix = frame(ratings, "user_id bigint, item_id bigint, rating double")
    seeds = Lookup.of(
        frame([(film,) for film in range(10, 10 + n_seeds)] * 2, "seed_item_id bigint")
    )
    expected = film_moments(matrix).where(
        f"a BETWEEN 10 AND {9 + n_seeds} OR b BETWEEN 10 AND {9 + n_seeds}"
    )
    assert_same_rows(seed_moments(matrix, seeds), expected)


def test_neighbors_and_their_ratings_share_one_shuffle_by_user(
    history, first_user, capsys
):
    recommendations = user_based_lists(history, find_similar_users(history, first_user))
    recommendations.collect()
    recommendations.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert (
        len(re.findall(r"\+- Exchange hashpartitioning\(user_id#\d+L, \d", final_plan))
        == 1
    )


def test_seed_is_latest_five_star_film_with_ties_broken_by_smallest_id(frame):
    min_id = -(2**63)
    ratings = [
        (1, 5, 5.0, day(2)),
        (1, min_id, 5.0, day(2)),
        (1, min_id, 1.0, day(3)),
        (1, 6, 10.0, day(9)),
        (1, 7, 5.0, None),
        (2, 9, 5.0, None),
        (2, 8, 5.0, None),
        (3, 1, NAN, day(1)),
    ]
    assert rows(latest_top_rated(frame(ratings, "ratings"))) == [
        (1, min_id, day(2), 3),
        (2, 8, None, 2),
    ]


def test_group_correlations_include_pairs_with_no_common_titles(frame, first_user):
    history = make_rating_history(
        frame, {1: [1, 2, 3, 4], 2: [2, 1], 3: [None, None, 1, 5, 2], 4: [3]}
    )
    assert rows(
        compute_group_correlations(history, watched_titles(history, first_user), 1)
    ) == [
        (1, 1, 2, 2, -1.0, 1),
        (1, 1, 3, 2, 1.0, 2),
        (1, 2, 3, 0, None, 3),
    ]


def test_popularity_aggregates_by_title_and_counts_unrated_film_once(frame):
    movies = frame(
        [(1, "twin", None), (2, "twin", None), (3, "edge", None), (4, None, None)],
        "movies",
    )
    ratings = frame(
        [(7, 1, 4.0, None), (7, 1, None, None), (7, 3, 1.0, None), (8, 3, 1.0, None)],
        "ratings",
    )
    flagged_films = flag_rare_films(movies, count_by_film(ratings), min_count=2).frame
    assert rows(flagged_films.select("item_id", "title_rows", "is_rare")) == [
        (1, 3, False),
        (2, 3, False),
        (3, 2, True),
        (4, None, False),
    ]


def test_audience_estimates_are_within_tolerance_and_ignore_duplicates(spark, frame):
    movies = frame(
        [(0, "hit", None), (1, "hit", None), (2, "niche", None), (3, "unrated", None)],
        "movies",
    )
    popular_ratings = spark.range(200_000).selectExpr(
        "id DIV 2 AS user_id", "id % 2 AS item_id"
    )
    ratings = popular_ratings.union(
        frame([(1, 2), (1, 2), (2, 2), (3, 99)], "user_id bigint, item_id bigint")
    )
    baseline, with_duplicates = (
        rows(estimate_title_audience(movies, df))
        for df in (ratings, ratings.union(ratings).repartition(7))
    )
    assert baseline == [
        ("hit", 200_000, pytest.approx(100_000, rel=0.03)),
        ("niche", 3, 2),
        ("unrated", 0, 0),
    ]
    assert [row[2] for row in with_duplicates] == [row[2] for row in baseline]
