"""Scalability tests: jobs minimize shuffles of the ratings, and per-task memory stays bounded as ratings grow."""

import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairwell.learning.affinity import fit_affinity
from pairwell.learning.rating_model import fit_rating_model
from pairwell.operators import cooccurrence
from pairwell.operators.lookup import BROADCAST_CONFIG_KEY, bloom_filter_join
from pairwell.plans import films, models, neighbors, refresh, similarity
from pairwell.plans.inputs import read_history
from pairwell.streaming.films import stream_rating_matrix
from tests.support import (
    assert_same_rows,
    day,
    sum_plan_metric,
    rows,
    session_settings,
    run_duckdb_query,
    get_reference_sql,
    watch_writes,
)

N_USERS, N_FILMS = 500, 12
N_RATINGS = N_USERS * N_FILMS


@pytest.fixture
def crowd(inputs):
    """Create inputs with one rating per user and film. Titles are null, so no film is filtered out as rare."""
    rng = random.Random(1)
    return inputs.add(
        movies=[(film, None, f"genre {film % 3}") for film in range(N_FILMS + 1)],
        ratings=[
            (n % N_USERS, n // N_USERS, float(rng.randint(1, 5)), day(n))
            for n in range(N_RATINGS)
        ],
        target_users=[(user, None) for user in range(3)],
    )


def test_training_does_not_shuffle_user_factors_every_iteration(spark):
    def list_shuffle_files():
        local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        }

    def measure_shuffle_bytes(iterations):
        files_before = list_shuffle_files()
        assert (
            fit_rating_model(ratings_df, iterations=iterations).users.count() == n_users
        )
        return sum(
            spark._jvm.java.io.File(str(path)).length()
            for path in list_shuffle_files() - files_before
        )

    n_users = 10_000
    ids_df = spark.range(3 * n_users)
    ratings_df = ids_df.selectExpr(
        "id DIV 3 AS user_id", "id % 7 AS item_id", "3D + hash(id) % 3 AS rating"
    )
    factor_bytes_all_iterations = 10 * n_users * 8 * 4
    assert measure_shuffle_bytes(10) < factor_bytes_all_iterations


def test_user_factors_match_mllib_als(spark):
    ids_df = spark.range(400)
    ratings_df = ids_df.selectExpr(
        "id DIV 4 + 1 AS user_id",
        "id % 7 + 1 AS item_id",
        "3D + hash(id) % 3 AS rating",
    )
    model = fit_rating_model(ratings_df)
    residual = col("rating") - model.global_mean - col("user_bias") - col("film_bias")
    residuals_df = (
        ratings_df.join(model.users, "user_id")
        .join(model.films, "item_id")
        .withColumn("rating", residual)
    )
    als = (
        ALS(rank=8, maxIter=5, seed=42, userCol="user_id", itemCol="item_id")
        .setNumBlocks(2)
        .fit(residuals_df)
    )
    actual = rows(model.users.select("user_id", "user_factors"))
    expected = rows(als.userFactors)
    assert actual == [
        (user, pytest.approx(factors, abs=1e-6)) for user, factors in expected
    ]


def shuffled(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def test_excluding_pairs_above_broadcast_limit_avoids_full_shuffle(spark, crowd):
    history = read_history(spark, crowd, 0)
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "2000"}):
        remaining_df = history.without(history.ratings.where("item_id = 3")).ratings
        assert shuffled(remaining_df) < N_RATINGS / 3
    assert_same_rows(remaining_df, history.ratings.where("item_id != 3"))


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_saturated_bloom_filter_join_matches_plain_join(spark, frame, how):
    facts_df = frame(
        [(n % 90 or None, n % 7 or None, n % 2) for n in range(900)],
        "a bigint, b bigint, c int",
    )
    keys_df = facts_df.where("a IS NULL OR a < 5").select("a", "b")
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "16"}):
        assert_same_rows(
            bloom_filter_join(facts_df, keys_df, how),
            facts_df.join(keys_df, ["a", "b"], how),
        )


def test_pair_sums_peak_memory_does_not_grow_with_task_size():
    def generate_batches(n_cells):
        for cell_ids in np.split(np.arange(n_cells), n_cells // 10_000):
            zeros = np.zeros(len(cell_ids), np.int8)
            yield pa.record_batch(
                {
                    "group": cell_ids // 3,
                    "member": cell_ids % 30,
                    "side": zeros,
                    "task": zeros,
                }
            )

    def measure_peak_memory(n_cells):
        tracemalloc.start()
        try:
            assert (
                sum(
                    sums["n_common"].sum().as_py()
                    for sums in cooccurrence._multiply_batches(
                        generate_batches(n_cells)
                    )
                )
                == n_cells
            )
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(1_800_000) < 1.5 * measure_peak_memory(450_000)


def measure_shuffled_rows_per_rating(job, spark, input_dir, **options):
    """Return the rows shuffled across a job's writes and its result, divided by the number of ratings."""
    shuffle_counts = []
    with watch_writes(lambda df, _: shuffle_counts.append(shuffled(df))):
        result_df = job(spark, input_dir, **options)
    return (sum(shuffle_counts) + shuffled(result_df)) / N_RATINGS


@pytest.fixture
def titled_crowd(inputs):
    rng = random.Random(2)
    return inputs.add(
        movies=[(film, str(film), None) for film in range(N_FILMS)],
        ratings=[
            (n % N_USERS, n // N_USERS, float(rng.randint(1, 5)), day(n))
            for n in range(N_RATINGS)
        ],
        target_users=[(user, None) for user in range(3)],
    )


def test_user_based_recommendations_shuffle_ratings_once(spark, titled_crowd):
    assert (
        measure_shuffled_rows_per_rating(
            neighbors.recommend_user_based, spark, titled_crowd, min_count=0
        )
        < 1.5
    )


@pytest.mark.parametrize("members_per_block", [5, 1000])
def test_pair_sums_are_correct_when_groups_span_batches_and_steps(
    spark, frame, monkeypatch, members_per_block
):
    records = [(n % 23 or None, n // 23, n % 5 / 2, n % 3 == 0) for n in range(23 * 12)]
    cells_df = frame(
        records, "group bigint, member bigint, value double, passive boolean"
    )
    expected = cooccurrence.aggregate_pairs(cells_df).toArrow()
    monkeypatch.setattr(cooccurrence, "CELLS_PER_STEP", 10)
    monkeypatch.setattr(cooccurrence, "MAX_PARTITIONS", 2)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            cooccurrence.aggregate_pairs(cells_df, members_per_block), expected
        )


def test_segment_assignment_limits_rows_per_task(spark, crowd, monkeypatch):
    monkeypatch.setattr("pairwell.tasks.ROWS_PER_TASK", N_RATINGS // 6)
    assert len(models.taste_segments(spark, crowd).inputFiles()) == 6


@pytest.fixture
def delivery(inputs, crowd):
    csv_text = "userId,movieId,rating,timestamp\n1,1,0.5,2030-01-01 00:00:00\n9999,2,4.0,2030-01-01 00:00:00\n"
    return inputs.add(rating_files=[("a.csv", day(0), csv_text)])


def test_upsert_shuffles_history_only_on_write(spark, delivery):
    job = refresh.upsert_latest_ratings
    with session_settings(
        spark,
        {BROADCAST_CONFIG_KEY: "8000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert measure_shuffled_rows_per_rating(job, spark, delivery) < 1.5
        assert_same_rows(
            job(spark, delivery), run_duckdb_query(delivery, get_reference_sql(job))
        )


def test_streaming_matrix_sizes_state_partitions_from_backlog(
    spark, titled_crowd, output, monkeypatch
):
    monkeypatch.setattr("pairwell.streaming.sinks.KEYS_PER_PARTITION", N_RATINGS // 6)
    partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
    assert (
        stream_rating_matrix(
            spark, titled_crowd, output_dir=output, min_count=0
        ).count()
        == N_RATINGS
    )
    assert len(list(Path(output).glob("_checkpoint/state/0/[0-9]*"))) == 6
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions_before


def test_similarity_refresh_reshuffles_only_users_with_new_ratings(spark, delivery):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            measure_shuffled_rows_per_rating(
                refresh.refresh_item_similarities, spark, delivery
            )
            < 2.8
        )


def test_genre_profiles_are_shuffled_once_as_one_row_per_user(spark, crowd):
    profile_and_result_overhead = 2 / N_FILMS
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            measure_shuffled_rows_per_rating(films.recommend_by_genre, spark, crowd)
            < 1.02 + profile_and_result_overhead
        )


def test_approx_similar_users_shuffles_ratings_once_each_for_panel_and_search(
    spark, titled_crowd
):
    assert (
        measure_shuffled_rows_per_rating(
            neighbors.approx_similar_users,
            spark,
            titled_crowd,
            min_count=0,
            min_recall=0.1,
        )
        < 2.5
    )


def test_item_based_recommendations_reuse_matrix_partitioning(spark, crowd):
    assert (
        measure_shuffled_rows_per_rating(similarity.recommend_item_based, spark, crowd)
        < 1.5
    )


def test_affinity_recommendations_match_brute_force_without_join_fan_out(frame):
    rng = random.Random(4)
    user_items = {
        user: rng.sample(range(user % 3 * 10, user % 3 * 10 + 20), rng.randint(1, 9))
        for user in range(300)
    }
    interactions_df = frame(
        [(user, item) for user in user_items for item in user_items[user]],
        "user_id bigint, item_id bigint",
    )
    model = fit_affinity(interactions_df)
    gains = {
        (link.item_id, link.offer_id): link.gain for link in model.links.frame.collect()
    }
    shares = {
        item.item_id: item.share
        for item in model.items.frame.orderBy("position").collect()
    }

    def get_top_items(seen):
        scores = {
            candidate: sum(gains.get((item, candidate), 0) for item in seen)
            + 0.3 * shares[candidate]
            for candidate in shares
        }
        return sorted(
            (item for item in shares if item not in seen),
            key=lambda item: -scores[item],
        )[:10]

    recommendations_df = model.recommend(interactions_df)
    assert rows(recommendations_df) == [
        (user, get_top_items(seen)) for user, seen in user_items.items()
    ]
    assert (
        sum_plan_metric(recommendations_df, "BroadcastHashJoin", "numOutputRows")
        < interactions_df.count()
    )


def test_users_sharing_only_one_popular_film_with_targets_are_not_aggregated(
    spark, inputs
):
    n_users, n_targets, n_exclusive = 200, 40, 5
    user_films = {
        user: [0, *range(user * n_exclusive + 1, (user + 1) * n_exclusive + 1)]
        for user in range(n_users)
    }
    input_dir = inputs.add(
        movies=[(film, str(film), None) for film in range(n_users * n_exclusive + 1)],
        ratings=[
            (user, film, 3.0, None) for user in user_films for film in user_films[user]
        ],
        target_users=[(user, None) for user in range(n_targets)],
    )
    candidates_df = neighbors.overlap_candidates(spark, input_dir, min_count=0)
    assert (
        sum_plan_metric(candidates_df, "HashAggregate", "numOutputRows")
        < n_users * n_targets
    )


def test_coverage_shuffles_ratings_at_most_once_each_for_candidates_scores_and_seeds(
    spark, titled_crowd
):
    assert (
        measure_shuffled_rows_per_rating(
            films.target_coverage, spark, titled_crowd, min_count=0
        )
        < 3.5
    )


def test_coverage_reuses_one_shuffle_for_film_scores_and_seed_correlations(
    spark, titled_crowd
):
    assert (
        measure_shuffled_rows_per_rating(
            films.target_coverage, spark, titled_crowd, min_count=0
        )
        < 2.5
    )


def test_coverage_writes_correlations_only_for_neighbors(spark, titled_crowd):
    paths = []
    with watch_writes(lambda _, path: paths.append(path)):
        result_df = films.target_coverage(spark, titled_crowd, min_count=0)
    n_neighbors, n_candidates = result_df.agg(
        F.sum("n_neighbors"), F.sum("n_candidates")
    ).first()
    tables = [spark.read.parquet(path).toArrow().flatten() for path in paths]
    correlation_cols = [
        table[name]
        for table in tables
        for name in table.column_names
        if name.endswith("correlation")
    ]
    assert (
        0
        < sum(len(column.drop_null()) for column in correlation_cols)
        == n_neighbors
        < n_candidates
    )


def test_skewed_group_does_not_reshuffle_other_groups(spark):
    n_cells, n_shards = 6000, 2
    cells_df = spark.range(n_cells).selectExpr(
        "if(id < 12, 0, id DIV 3) AS group", "id % 12 AS member"
    )
    sums_df = cooccurrence.aggregate_pairs(
        cells_df.repartition(n_shards, "group").distinct(), 5, n_shards
    )
    assert shuffled(sums_df) < 1.1 * n_cells
    assert_same_rows(sums_df, cooccurrence.aggregate_pairs(cells_df))


def test_seed_and_item_correlations_both_count_null_user_ratings(spark, inputs, crowd):
    input_dir = inputs.add(ratings=[(None, film, 1.0, None) for film in range(N_FILMS)])
    for job in (similarity.seed_film_correlations, similarity.item_correlations):
        assert rows(job(spark, input_dir).select("n_common").distinct()) == [
            (N_USERS + 1,)
        ]


def test_seed_correlations_shuffle_ratings_once(spark, crowd):
    assert (
        measure_shuffled_rows_per_rating(
            similarity.seed_film_correlations, spark, crowd
        )
        < 1.5
    )
