"""Tests for the film jobs on datasets small enough to verify by hand."""

import math
import random
from collections import Counter

import pytest

from pairwell.plans import films, neighbors, similarity
from tests.brute_force import build_mean_matrix
from tests.support import NAN, InputFolder, assert_same_rows, day, rows

# Users 2 and 3 correlate with user 1 at 1.0 (3 of 5 films in common) and 0.8 (all 5). Films are rated in ID order.
RATINGS_BY_USER = {
    1: [5, 4, 3, 2, 1],
    2: [5, 4, 3, None, None, 5],
    3: [4, 5, 3, 1, 2, 4, 5],
    4: [1, 2, 3, None, None, 1],
    5: [3, 3, 3],
    6: [5, 4, None, None, None, None, 1],
}


def add_rating_tables(input_folder, user_ratings, targets=()):
    ratings = [
        (user, n, value, day(n))
        for user in user_ratings
        for n, value in enumerate(user_ratings[user], start=1)
        if value
    ]
    movies = [(n, f"film {n}", None) for n in range(1, 8)]
    return input_folder.add(
        movies=movies, ratings=ratings, target_users=[(user, None) for user in targets]
    )


@pytest.fixture(scope="module")
def tastes(spark, tmp_path_factory):
    return add_rating_tables(
        InputFolder(tmp_path_factory.mktemp("tastes")),
        RATINGS_BY_USER,
        targets=(1, 404),
    )


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    movies = [(1, "twin", "x"), (2, "twin", None), (3, "rare", "y"), (4, None, None)]
    ratings = [
        (7, 1, 4.0, day(0)),
        (7, 1, 4.0, day(0)),
        (8, 1, NAN, None),
        (8, 3, 10.0, day(1)),
        (9, 99, 1.0, day(2)),
    ]
    return InputFolder(tmp_path_factory.mktemp("dirty")).add(
        movies=movies, ratings=[*ratings, (9, 99, 2.0, day(3))]
    )


def test_stricter_thresholds_yield_fewer_neighbors(spark, tastes):
    # User 6 meets the 40% overlap threshold with two shared films. User 2 falls below the 80% threshold.
    result_df = neighbors.neighbor_threshold_sweep(
        spark, tastes, min_count=0, correlation_pcts=(80, 90)
    )
    n_pairs = {
        (40, 80): 3,
        (40, 90): 2,
        (60, 80): 2,
        (60, 90): 1,
        (80, 80): 1,
        (80, 90): 0,
    }
    assert rows(result_df) == [
        (*thresholds, n, min(n, 1), n) for thresholds, n in n_pairs.items()
    ]


def test_coverage_reports_every_stage_for_known_and_unknown_targets(spark, tastes):
    expected = [(1, 5, 4, 2, 4, 1, True, 5), (404, 0, 0, 0, 0, None, False, 0)]
    assert rows(films.target_coverage(spark, tastes, min_count=0)) == expected


def test_score_explanation_lists_weighted_ratings(spark, tastes):
    result_df = neighbors.explain_user_based(spark, tastes, min_count=0).where(
        "item_id = 6"
    )
    assert rows(result_df) == [
        (1, 6, "film 6", 4.1, 1, 2, 1.0, 5.0, 5.0),
        (1, 6, "film 6", 4.1, 2, 3, 0.8, 4.0, 3.2),
    ]


def test_held_out_film_is_scored_from_earlier_ratings(spark, tastes):
    # On films 1 to 4, user 3's correlation with user 1 is 5.5 / sqrt(5 * 8.75). User 3 gave film 5 a rating of 2.
    score = round(2 * 5.5 / math.sqrt(5 * 8.75), 6)
    assert rows(neighbors.user_based_holdout_scores(spark, tastes, min_count=0)) == [
        (1, 5, 1.0, score, 1)
    ]


def test_same_seed_film_gives_same_recommendations_and_consistent_exposure(
    spark, inputs
):
    # Films 1 and 2 correlate at 1, and each with film 3 at -1. User 2 has no seed film.
    input_dir = add_rating_tables(
        inputs, {1: [5, 4, 1], 2: [1, 2, 4], 3: [5], 4: [None, None, 5]}
    )
    recommendations_df = similarity.recommend_item_based_all_users(
        spark, input_dir, min_count=0
    ).drop("title")
    seed_1_rows = [
        (user, *entry) for user in (1, 3) for entry in ((1, 1, 2, 1.0), (2, 1, 3, -1.0))
    ]
    assert rows(recommendations_df) == [
        *seed_1_rows,
        (4, 1, 3, 1, -1.0),
        (4, 2, 3, 2, -1.0),
    ]
    exposure_df = (
        similarity.recommendation_exposure(spark, input_dir, min_count=0)
        .where("item_id <= 4")
        .drop("title")
    )
    assert_same_rows(
        exposure_df,
        [
            (1, 1, 1, 0, 1 / 6),
            (2, 3, 2, 1, 1 / 2),
            (3, 2, 0, 1, 1 / 3),
            (4, 0, 0, 0, 0.0),
        ],
    )


def test_hit_rate_counts_held_out_film_ranked_in_top_k(spark, inputs):
    # Users 3 and 4 fall back to seed film 1, which recommends film 2, then 3. No other user rated user 5's films.
    user_ratings = {
        1: [4, 4, 1],
        2: [1, 2, 4],
        3: [5, 5],
        4: [5, None, 5],
        5: [None] * 5 + [5, 5],
    }
    result_df = similarity.item_based_holdout_hit_rate(
        spark, add_rating_tables(inputs, user_ratings), min_count=0
    )
    assert rows(result_df) == [
        (1, 3, 2, 1, 0.5),
        *((k, 3, 2, 2, 1.0) for k in range(2, 6)),
    ]


@pytest.mark.parametrize("films_per_block", [12, 1000])
def test_genre_recommendations_match_brute_force(
    spark, inputs, monkeypatch, films_per_block
):
    monkeypatch.setattr("pairwell.operators.genres.FILMS_PER_BLOCK", films_per_block)
    monkeypatch.setattr("pairwell.operators.genres.SCORES_AT_ONCE", 100)
    rng = random.Random(6)
    raw_genres = {
        film: rng.choices(["a", "b", "c", "d", "a ", "", "(none)"], k=film % 4)
        for film in range(40)
    }
    values = [1.0, 3.0, 4.0, 10.0, None, NAN]
    ratings = [
        (user, rng.randrange(42), rng.choice(values), None)
        for user in range(50)
        for _ in range(user * 2)
    ]
    movies = [
        (film, None, "|".join(names) if names else None)
        for film, names in raw_genres.items()
    ]

    genres = {film: set(names) - {"", "(none)"} for film, names in raw_genres.items()}
    n_ratings = Counter(film for _, film, *_ in ratings)
    expected = []
    for user, cells in build_mean_matrix(ratings).items():
        profile = Counter(
            genre
            for film, mean in cells.items()
            if mean >= 3.5
            for genre in genres.get(film, ())
        )
        unseen = genres.keys() - {film for rater, film, *_ in ratings if rater == user}
        dot_products = {
            film: sum(profile[genre] for genre in genres[film])
            for film in unseen
            if genres[film] & profile.keys()
        }
        norm = math.hypot(*profile.values())
        ranked = sorted(
            (-round(dot / norm / len(genres[f]) ** 0.5, 6), -n_ratings[f], f)
            for f, dot in dot_products.items()
        )
        expected += [
            (user, rank, film, -score)
            for rank, (score, _, film) in enumerate(ranked[:5], 1)
        ]
    assert_same_rows(
        films.recommend_by_genre(spark, inputs.add(movies=movies, ratings=ratings)),
        expected,
    )
