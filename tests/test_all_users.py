"""Tests for the searches that avoid all-pairs comparison, validated against brute force."""

import random
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pairwell.operators.bulk_lists import recommend_for_all_users
from pairwell.operators.neighbor_search import RareTitleIndex, find_neighbors
from pairwell.operators.panel import PanelSize
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.plans.similarity import approx_similar_items
from pairwell.plans.similarity_sql import ITEM_SIMILARITY_TABLE
from tests.brute_force import build_mean_matrix, find_exact_neighbors
from tests.support import NAN, rows, session_settings, run_duckdb_query

N_FILMS = 14
TINY_PANEL = PanelSize(most_active=2, per_level=1)


@pytest.fixture(scope="module")
def ratings():
    """Ratings from two anticorrelated user groups, with duplicates, missing values, constant raters and an unknown movie."""
    rng = random.Random(8)
    records = [(1000, 0, None, None), (1001, N_FILMS, 4.0, None)]
    for user in range(400):
        for movie in rng.choices(
            range(N_FILMS + 1),
            range(N_FILMS + 1, 0, -1),
            k=rng.choice([1, 3, 5, 8, 30]),
        ):
            rating = 3 + (movie % 5 - 2) * (-1) ** user + rng.choice([-0.5, 0, 0.5])
            records.append(
                (
                    user,
                    movie,
                    4.0 if user % 20 == 0 else rng.choice([rating] * 20 + [None, NAN]),
                    None,
                )
            )
    return records


@pytest.fixture(scope="module")
def history(frame, ratings):
    """Rating history in which the last two movies share a title."""
    movies = frame(
        [(movie, f"film {min(movie, N_FILMS - 2)}", None) for movie in range(N_FILMS)],
        "movies",
    )
    return RatingHistory(movies, frame(ratings, "ratings"), min_count=0)


@pytest.fixture(scope="module")
def truth(ratings):
    matrix = build_mean_matrix(
        (user, min(movie, N_FILMS - 2), rating)
        for user, movie, rating, _ in ratings
        if movie < N_FILMS
    )
    return {user: find_exact_neighbors(matrix, user) for user in matrix}


def validate_and_compute_recall(neighbors_df, ground_truth):
    """Assert that every user has exactly one row and every neighbor matches the ground truth, then return the recall."""
    neighbors_by_user = {row.target_id: row.neighbors for row in neighbors_df.collect()}
    assert neighbors_df.count() == len(neighbors_by_user)
    assert neighbors_by_user.keys() == ground_truth.keys()
    for user, neighbors in neighbors_by_user.items():
        assert len({neighbor.user_id for neighbor in neighbors}) == len(neighbors) <= 10
        for neighbor, *metrics in neighbors:
            assert metrics == pytest.approx(ground_truth[user][neighbor])
    return sum(map(len, neighbors_by_user.values())) / sum(
        min(10, len(neighbors)) for neighbors in ground_truth.values()
    )


def test_panel_only_search_meets_recall_target(spark, history, truth, monkeypatch):
    monkeypatch.setattr("pairwell.operators.panel.CELLS_PER_SEARCH", 100)
    monkeypatch.delattr(RareTitleIndex, "of")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert (
            validate_and_compute_recall(
                find_neighbors(history, panel_size=PanelSize(150, 10)), truth
            )
            >= 0.9
        )


@pytest.mark.parametrize("min_recall", [0.9, 1.0])
def test_low_panel_recall_triggers_additional_passes(history, truth, min_recall):
    assert (
        validate_and_compute_recall(
            find_neighbors(history, min_recall=min_recall, panel_size=TINY_PANEL), truth
        )
        >= min_recall
    )


@pytest.fixture
def searches(monkeypatch):
    """Record the upper bound and candidate pair count of each rare-title index search."""
    original_candidates = RareTitleIndex.candidates
    calls = []

    def spy_candidates(index, targets, first, end):
        pairs = original_candidates(index, targets, first, end)
        calls.append((end, pairs.count()))
        return pairs

    monkeypatch.setattr(RareTitleIndex, "candidates", spy_candidates)
    return calls


def make_rating_history(frame, ratings):
    movies = frame(
        [(movie, str(movie), None) for movie in {movie for _, movie, *_ in ratings}],
        "movies",
    )
    return RatingHistory(movies, frame(ratings, "ratings"), min_count=0)


def test_avoids_all_pairs_join_with_many_user_clusters_and_one_popular_movie(
    frame, searches
):
    ratings = [
        (user, movie, rating, None)
        for user in range(8000)
        for movie, rating in ((-1, 1.0), (user // 4, 5.0))
    ]
    neighbor_rows = find_neighbors(
        make_rating_history(frame, ratings), panel_size=PanelSize(16, 4)
    ).collect()
    assert all(
        neighbor.user_id // 4 == row.target_id // 4
        for row in neighbor_rows
        for neighbor in row.neighbors
    )
    assert sum(len(row.neighbors) for row in neighbor_rows) >= 0.9 * 8000 * 3
    assert sum(n_pairs for _, n_pairs in searches) <= 8000 * 3


def test_finds_neighbor_whose_ratings_exceed_panel_size_limit(frame):
    ratings = [(0, movie, float(movie % 5), None) for movie in range(1500)] + [
        (1, 1, 1.0, None),
        (1, 2, 2.0, None),
    ]
    result = find_neighbors(
        make_rating_history(frame, ratings), panel_size=PanelSize(max_cells=100)
    )
    assert sorted(result.collect()) == [(0, []), (1, [(0, 2, 1.0)])]


def test_recall_check_accepts_users_with_no_possible_neighbors(frame, searches):
    overlapping_ratings = [
        (user, movie, float(movie), None) for user in range(3000) for movie in (-1, -2)
    ]
    disjoint_ratings = [
        (user, 2 * user + n, float(n), None)
        for user in range(3000, 3600)
        for n in (0, 1)
    ]
    result = find_neighbors(
        make_rating_history(frame, overlapping_ratings + disjoint_ratings)
    )
    assert (
        sorted(len(row.neighbors) for row in result.collect())
        == [0] * 600 + [10] * 3000
    )
    assert searches == [(float("inf"), 0)]


def test_recommendations_match_weighted_neighbor_ratings(
    history, ratings, truth, monkeypatch
):
    monkeypatch.setattr("pairwell.operators.sparse.PRODUCTS_PER_STRIPE", 500)
    recommendations = rows(recommend_for_all_users(history, find_neighbors(history)))
    assert [user for user, *_ in recommendations] == sorted(truth)
    assert any(len(item_ids) == 5 for _, _, item_ids, _ in recommendations)
    for user, neighbor_ids, item_ids, scores in recommendations:
        weighted_ratings = defaultdict(list)
        for rater, movie, rating, _ in ratings:
            if (
                rater in neighbor_ids
                and movie < N_FILMS
                and rating is not None
                and rating == rating
            ):
                weighted_ratings[movie].append(truth[user][rater][1] * rating)
        means = {
            movie: Decimal(f"{statistics.fmean(values):.12f}")
            for movie, values in weighted_ratings.items()
        }
        ranked = sorted(
            (-float(mean.quantize(Decimal("1e-6"), ROUND_HALF_UP)), movie)
            for movie, mean in means.items()
        )
        assert neighbor_ids == sorted(neighbor_ids)
        assert (
            list(zip(item_ids, scores))
            == [(movie, -score) for score, movie in ranked if -score >= 3.5][:5]
        )


def test_approximate_item_similarities_match_exact_values(spark, data_dir):
    exact = {
        (item, rank): value
        for item, rank, *_, value in rows(
            run_duckdb_query(data_dir, ITEM_SIMILARITY_TABLE)
        )
    }
    estimated = {
        (item, rank): value
        for item, rank, _, value in rows(approx_similar_items(spark, data_dir))
    }
    assert estimated == pytest.approx(exact)
