"""Jobs with several passes over all users read and shuffle the ratings for as few of them as they can."""

import random
from collections import Counter

import pytest

from pairwell.operators.lookup import BROADCAST_CONFIG_KEY
from pairwell.plans import films, similarity
from pairwell.plans.inputs import read_history
from tests.support import (
    NAN,
    NO_BROADCASTS,
    assert_same_rows,
    day,
    session_settings,
    run_duckdb_query,
    get_reference_sql,
)

N_USERS, N_FILMS = 500, 20
N_RATINGS = N_USERS * N_FILMS

parametrize_join_strategy = pytest.mark.parametrize(
    "settings", [{}, NO_BROADCASTS], ids=["broadcast", "shuffled"]
)


@pytest.fixture
def crowd(inputs):
    """Every user has rated every film once. Every other film has no title, and so is never rare."""
    draw = random.Random(3)
    return inputs.add(
        movies=[
            (film, str(film) if film % 2 else None, None) for film in range(N_FILMS)
        ],
        ratings=[
            (n % N_USERS, n // N_USERS, draw.randint(1, 10) / 2, day(n))
            for n in range(N_RATINGS)
        ],
    )


@pytest.fixture
def odd_rows(inputs):
    """Films 1 and 2 correlate at 1, and each with film 3 at -1. Only users 1 and 2 fill two cells of the matrix."""
    paired = [
        (1, 1, 4.0),
        (1, 2, 4.0),
        (1, 3, 1.0),
        (2, 1, 1.0),
        (2, 2, 2.0),
        (2, 3, 4.0),
    ]
    repeated = [(3, 1, 5.0), (3, 1, 5.0), (3, 2, None), (3, 2, None), (3, 3, NAN)]
    keyless = [(None, 3, 5.0), (None, 1, None), (4, None, 5.0), (5, 404, 5.0)]
    return inputs.add(
        movies=[(1, "a", None), (2, "a", None), (3, None, None), (4, "unrated", None)],
        ratings=[(*rating, None) for rating in paired + repeated + keyless],
    )


def measure_rows_per_rating(job, spark, folder):
    """The rows that all stages of a job have ``read`` and ``shuffled``, over the number of ratings."""
    context = spark._jsc.sc()

    def stages():
        context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return {
            stage
            for number in tracker.getJobIdsForGroup(folder)
            for stage in tracker.getJobInfo(number).stageIds
        }

    context.setJobGroup(folder, job.__name__, False)
    try:
        job(spark, folder, min_count=0).collect()
    finally:
        context.clearJobGroup()
    work = Counter()
    for stage in map(context.statusStore().lastStageAttempt, stages()):
        work.update(
            read=stage.inputRecords() / N_RATINGS,
            shuffled=stage.shuffleWriteRecords() / N_RATINGS,
        )
    return work


def test_exposure_shuffles_the_ratings_once_and_the_lists_never(spark, crowd):
    job = similarity.recommendation_exposure
    work = measure_rows_per_rating(job, spark, crowd)
    assert 1 <= work["shuffled"] < 1.25
    assert work["read"] < 3.2
    assert_same_rows(job(spark, crowd), run_duckdb_query(crowd, get_reference_sql(job)))


@parametrize_join_strategy
def test_exposure_counts_repeats_once_empty_ratings_as_seen_and_nothing_as_seen_by_nobody(
    spark, odd_rows, settings
):
    with session_settings(spark, settings):
        found = similarity.recommendation_exposure(spark, odd_rows, min_count=0)
        expected = [
            (1, "a", 1, 1, 0, 0.25),
            (2, "a", 2, 1, 1, 0.5),
            (3, None, 1, 0, 1, 0.25),
        ]
        assert_same_rows(found, [*expected, (4, "unrated", 0, 0, 0, 0.0)])


def test_held_totals_take_no_memory_and_are_released_after_an_error(spark, odd_rows):
    with pytest.raises(InterruptedError), read_history(
        spark, odd_rows, 0
    ).held() as history:
        assert (
            history.totals.storageLevel.useDisk
            and not history.totals.storageLevel.useMemory
        )
        raise InterruptedError("simulated stop")
    assert not history.totals.storageLevel.useDisk


def test_the_hit_rate_reads_all_ratings_three_times_and_shuffles_them_once(
    spark, crowd
):
    job = similarity.item_based_holdout_hit_rate
    work = measure_rows_per_rating(job, spark, crowd)
    assert 1 <= work["read"] < 3.7
    assert work["shuffled"] < 1.25
    with session_settings(spark, {BROADCAST_CONFIG_KEY: "4000"}):
        assert_same_rows(
            job(spark, crowd), run_duckdb_query(crowd, get_reference_sql(job))
        )


@parametrize_join_strategy
def test_only_known_users_with_two_favourites_are_tested_and_lose_all_rows_of_one(
    spark, inputs, odd_rows, settings
):
    # Were the low rating of film 2 left to user 6, that film would no longer rank first for film 1.
    rerated = [
        (6, 1, 5.0, None),
        (6, 2, 5.0, day(1)),
        (6, 2, 5.0, day(1)),
        (6, 2, 0.5, day(2)),
    ]
    weakly_correlated = [(1, 5, 3.0, None), (2, 5, 2.0, None), (6, 5, 2.5, None)]
    latest_has_no_film = [
        (7, 404, 5.0, day(0)),
        (7, 405, 5.0, day(0)),
        (7, None, 5.0, day(1)),
    ]
    ratings = [
        *rerated,
        *weakly_correlated,
        *latest_has_no_film,
        (None, 404, 5.0, day(1)),
    ]
    folder = inputs.add(movies=[(5, "e", None)], ratings=ratings)
    with session_settings(spark, settings):
        found = similarity.item_based_holdout_hit_rate(spark, folder, min_count=0)
        assert_same_rows(found, [(k, 2, 1, 1, 1.0) for k in range(1, 6)])


def test_the_film_job_reads_all_ratings_three_times_and_shuffles_them_once(
    spark, inputs, crowd
):
    twin = [(user, N_FILMS, 3.0, None) for user in range(20)]
    inputs.add(
        movies=[(N_FILMS, "1", None)],
        ratings=twin,
        movie_files=[],
        rating_files=[],
        target_users=[(1, None)],
    )
    work = measure_rows_per_rating(films.film_recommender_job, spark, crowd)
    assert 1 <= work["read"] < 3.2
    assert work["shuffled"] < 1.1
