"""Tests that evaluate the trained models on held-out data against baselines computed in pandas."""

from collections import Counter
from itertools import islice, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from pairwell.learning.affinity import AffinityModel
from pairwell.learning.cells import hold_out_latest, build_rating_interactions
from pairwell.learning.rating_model import RatingModel, fit_rating_model
from pairwell.learning.segments import assign_segments
from pairwell.operators.lookup import Lookup
from pairwell.plans import models
from pairwell.plans.baskets_sql import BASKETS_BY_CODE
from pairwell.plans.transactions_sql import WITH_CLEAN
from pairwell.sources.sinks import get_latest_version_path, read_result
from tests.support import (
    NAN,
    InputFolder,
    assert_same_rows,
    day,
    rows,
    run_duckdb_query,
)

SPLIT_SQL = """
SELECT * EXCLUDE (latest), count(*) OVER (PARTITION BY user_id) >= 5
       AND row_number() OVER (PARTITION BY user_id ORDER BY latest DESC NULLS LAST, item_id) = 1 AS held_out
FROM cells"""


def load_train_test_split(data_dir, table):
    query = f"""WITH cells AS (
        SELECT user_id, item_id, avg(rating) AS rating, max(rated_at) AS latest
        FROM {table} WHERE rating BETWEEN 0.5 AND 5 GROUP BY ALL) {SPLIT_SQL}"""
    return run_duckdb_query(data_dir, query).to_pandas()


@pytest.fixture(scope="module")
def cells(data_dir):
    return load_train_test_split(data_dir, "ratings")


@pytest.fixture(scope="module")
def purchases(data_dir):
    query = f"""{WITH_CLEAN}, cells AS (
        SELECT customer_id AS user_id, stock_code AS item_id, min(invoice_date) AS latest
        FROM clean GROUP BY ALL HAVING sum(quantity) > 0) {SPLIT_SQL}"""
    return run_duckdb_query(data_dir, query).to_pandas()


def root_mean_square(errors):
    return float(np.sqrt(np.mean(np.square(errors.to_numpy()))))


def validate_and_compute_hit_rates(recommendations, split):
    """Validate recommendations; return their hit rate, the popularity baseline's, and the share that differ from it."""
    training = split[~split.held_out]
    user_items = training.groupby("user_id").item_id.agg(set).to_dict()
    held_out = split[split.held_out].set_index("user_id").item_id.to_dict()
    item_counts = Counter(training.item_id)
    popular_items = sorted(item_counts, key=lambda item: (-item_counts[item], item))
    assert [user for user, *_ in recommendations] == sorted(user_items)
    hits = baseline_hits = n_personalized = 0
    for user, held_out_item, items in recommendations:
        assert held_out_item == held_out.get(user)
        assert (
            len(items)
            == len({item for item in items if item in item_counts} - user_items[user])
            == 10
        )
        baseline = list(
            islice((item for item in popular_items if item not in user_items[user]), 10)
        )
        hits += held_out_item in items
        baseline_hits += held_out_item in baseline
        n_personalized += items != baseline
    return (
        hits / len(held_out),
        baseline_hits / len(held_out),
        n_personalized / len(recommendations),
    )


def test_biases_match_pandas_reference(spark, data_dir, cells):
    residual = cells.rating - cells.rating.mean()
    other_bias = 0
    expected = {}
    for kind, key in [("film", cells.item_id), ("user", cells.user_id)] * 10:
        groups = (residual - other_bias).groupby(key)
        bias = groups.sum() / (groups.size() + 10)
        other_bias = key.map(bias)
        expected[kind] = zip(bias.index, groups.size(), bias)
    mean = float(cells.rating.mean())
    baselines = [
        (kind, entity, n, mean, mean + bias)
        for kind in expected
        for entity, n, bias in expected[kind]
    ]
    assert_same_rows(models.rating_biases(spark, data_dir), baselines)


def test_predictions_beat_film_mean_baseline(spark, data_dir, cells, output):
    result = models.predict_ratings(spark, data_dir, output_dir=output).toArrow()
    held_out = cells[cells.held_out]
    training = cells[~cells.held_out]
    assert_same_rows(
        result.select([0, 1, 2]),
        zip(held_out.user_id, held_out.item_id, held_out.rating),
    )
    result = result.to_pandas()
    film_means = result.item_id.map(training.groupby("item_id").rating.mean()).fillna(
        training.rating.mean()
    )
    rmse = root_mean_square(result.predicted - result.actual)
    baseline_rmse = root_mean_square(film_means - result.actual)
    assert result.predicted.between(0.5, 5).all()
    assert rmse < 0.85 * baseline_rmse
    assert_same_rows(
        read_result(spark, output, "report"), [(len(result), rmse, baseline_rmse)]
    )


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path):
    def predict(held_out_rating):
        ratings = [
            (
                user,
                (user + n) % 8,
                held_out_rating if n == 5 else 1.0 + user * n % 5,
                day(n),
            )
            for user in range(30)
            for n in range(6)
        ]
        return models.predict_ratings(
            spark, InputFolder(tmp_path / str(held_out_rating)).add(ratings=ratings)
        ).drop("actual")

    assert_same_rows(predict(0.5), predict(5.0))


def test_rating_model_handles_salted_hot_films_and_cold_start(spark, frame, output):
    pairs_df = spark.range(1200).selectExpr(
        "id DIV 6 + 5000000000 AS user_id", "id % 6 AS item_id"
    )
    ratings_df = pairs_df.selectExpr(
        "*", "if((user_id + item_id) % 2 = 0, 4.5D, 1.5D) AS rating"
    )
    is_held_out = col("user_id") % 12 == col("item_id")
    fit_rating_model(ratings_df.where(~is_held_out), cells_per_copy=70).save(output)
    model = RatingModel.load(spark, output)
    assert model.films.count() == 6 * 3
    assert all(
        abs(actual - predicted) < 0.5
        for *_, actual, predicted in rows(model.predict(ratings_df.where(is_held_out)))
    )
    assert_same_rows(
        model.predict(frame([(1, 99)], "user_id bigint, item_id bigint")),
        [(1, 99, model.global_mean)],
    )


def test_holds_out_latest_valid_rating_for_users_with_at_least_five(frame):
    ratings = [
        (1, film, 3.0, rated_at)
        for film, rated_at in enumerate([None, day(2), day(2), day(1), day(0)])
    ]
    ratings += [
        (1, 4, 10.0, day(9)),
        (1, 5, NAN, day(9)),
        *((2, film, 3.0, day(film)) for film in range(4)),
    ]
    split_df = hold_out_latest(build_rating_interactions(frame(ratings, "ratings")))
    assert split_df.count() == 9
    assert rows(split_df.where("held_out").select("user_id", "item_id")) == [(1, 1)]


def test_film_recommendations_are_personalized_and_comparable_to_popularity_baseline(
    spark, data_dir, cells, output
):
    recommendations = rows(
        models.learned_film_recommendations(spark, data_dir, output_dir=output)
    )
    hit_rate, baseline, personalized_share = validate_and_compute_hit_rates(
        recommendations, cells
    )
    assert hit_rate > 0.9 * baseline
    assert personalized_share > 0.5
    assert_same_rows(
        read_result(spark, output, "report"),
        [(cells.held_out.sum(), hit_rate, baseline)],
    )


def test_film_recommendations_beat_popularity_baseline_on_taste_ratings(
    spark, data_dir
):
    recommendations = rows(models.learned_taste_recommendations(spark, data_dir))
    hit_rate, baseline, _ = validate_and_compute_hit_rates(
        recommendations, load_train_test_split(data_dir, "taste_ratings")
    )
    assert hit_rate > 1.3 * baseline


def test_product_recommendations_beat_popularity_baseline(
    spark, frame, data_dir, purchases, output
):
    recommendations = rows(
        models.learned_product_recommendations(spark, data_dir, output_dir=output)
    )
    hit_rate, baseline, _ = validate_and_compute_hit_rates(recommendations, purchases)
    assert hit_rate > 2 * baseline

    customer, _, codes = recommendations[0]
    purchased = purchases[(purchases.user_id == customer) & ~purchases.held_out].item_id
    model = AffinityModel.load(spark, get_latest_version_path(spark, output, "model"))
    assert rows(
        model.recommend(
            frame([(0, code) for code in purchased], "user_id bigint, item_id string")
        )
    ) == [(0, codes)]


def test_returns_fewer_recommendations_only_when_candidates_are_exhausted(
    spark, inputs
):
    inputs.add(
        ratings=[
            (1, 1, 3.0, None),
            (1, 2, 3.0, None),
            (2, 1, 3.0, None),
            (3, 7, None, None),
        ]
    )
    assert rows(models.learned_film_recommendations(spark, inputs.path)) == [
        (1, None, []),
        (2, None, [2]),
    ]


def test_segments_explain_ratings_better_than_arbitrary_groups(
    spark, frame, data_dir, cells, output
):
    def sum_squared_errors(groups):
        return (
            (
                cells.rating
                - cells.rating.groupby([groups, cells.item_id]).transform("mean")
            )
            ** 2
        ).sum()

    segments = (
        models.taste_segments(spark, data_dir, output_dir=output)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
    )
    assert segments.n_cells.to_dict() == cells.groupby("user_id").size().to_dict()
    assert set(segments.segment_id) == set(range(8))
    assert sum_squared_errors(
        cells.user_id.map(segments.segment_id)
    ) < 0.6 * sum_squared_errors(cells.user_id % 8)

    known_ratings = cells[cells.user_id == segments.n_cells.idxmax()]
    new_user_ratings = [
        (-1, film, rating)
        for film, rating in zip(known_ratings.item_id, known_ratings.rating)
    ] + [(-2, -5, 3.0)]
    centroids = Lookup.of(read_result(spark, output, "segment_centres"))
    assigned_df = assign_segments(
        frame(new_user_ratings, "user_id bigint, item_id bigint, rating double"),
        centroids,
    )
    assert rows(assigned_df) == [
        (-2, 1, 0),
        (-1, len(known_ratings), segments.segment_id[segments.n_cells.idxmax()]),
    ]


def test_co_purchased_products_have_similar_embeddings(spark, data_dir):
    baskets = run_duckdb_query(data_dir, BASKETS_BY_CODE)["codes"].to_pylist()
    basket_counts = Counter(code for basket in baskets for code in basket)
    codes, counts, vectors = zip(*rows(models.product_embeddings(spark, data_dir)))
    assert dict(zip(codes, counts)) == {
        code: count for code, count in basket_counts.items() if count >= 5
    }
    assert np.shape(vectors) == (len(codes), 32)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1)

    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    cosine_similarities = pd.DataFrame(np.inner(vectors, vectors), codes, codes)
    hits = []
    for code in (code for code in codes if basket_counts[code] >= 30):
        best_jaccard_match = max(
            codes,
            key=lambda other: pair_counts[code, other]
            / (basket_counts[code] + basket_counts[other] - pair_counts[code, other]),
        )
        hits.append(
            best_jaccard_match in cosine_similarities[code].drop(code).nlargest(10)
        )
    assert np.mean(hits) > 0.9


def test_learned_ranking_retrieves_more_liked_films_than_baseline(
    spark, data_dir, output
):
    recommendations = (
        models.learned_hybrid_ranking(spark, data_dir, output_dir=output)
        .toArrow()
        .to_pandas()
    )
    seen = set(
        rows(
            run_duckdb_query(
                data_dir,
                "SELECT user_id, item_id FROM ratings SEMI JOIN target_users USING (user_id)",
            )
        )
    )
    assert set(recommendations.target_id) <= {user for user, _ in seen}
    assert seen.isdisjoint(zip(recommendations.target_id, recommendations.item_id))
    assert set(recommendations.source) == {"user_based", "item_based", "both"}
    for _, target_rows in recommendations.sort_values("rank").groupby("target_id"):
        assert (
            list(target_rows["rank"])
            == list(range(1, target_rows.item_id.nunique() + 1))[:10]
        )
        assert target_rows.score.is_monotonic_decreasing
    (_, _, model_metric), (_, _, baseline_metric) = rows(
        read_result(spark, output, "report")
    )
    assert model_metric > baseline_metric
    assert (
        len(PipelineModel.load(get_latest_version_path(spark, output, "model")).stages)
        == 2
    )
