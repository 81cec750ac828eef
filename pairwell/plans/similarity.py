"""Item-based collaborative filtering jobs: correlate films and recommend from a user's latest five-star film."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairwell.operators import item_based
from pairwell.operators.evaluation import exposure, hit_rates_at_k, latest_favourites
from pairwell.operators.film_similarity import (
    film_correlations,
    film_moments,
    top_similar_films,
    seed_correlations,
)
from pairwell.operators.item_based import (
    TOP_RATING,
    all_item_based_lists,
    item_based_lists,
    get_seed_items,
)
from pairwell.operators.lookup import Lookup
from pairwell.operators.popularity import MIN_COUNT, with_titles
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.plans.inputs import read_history, read_targets
from pairwell.sources.sinks import write_table
from pairwell.sources.tables import read_table
from pairwell.workspace import held_on_disk, materialize, resolve_output_folder


def latest_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every user's most recent five-star film, the seed for their item-based recommendations."""
    return item_based.latest_top_rated(read_table(spark, data_dir, "ratings"))


def item_correlations(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute the correlation of each pair of films in the rating matrix over the users who rated both."""
    history = read_history(spark, data_dir, min_count)
    correlations = film_correlations(film_moments(history.by_film()))
    return correlations.withColumnsRenamed({"a": "item_a", "b": "item_b"})


def seed_film_correlations(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Correlate the target users' seed films with every other film, including the number of users who rated both."""
    history = read_history(spark, data_dir, min_count)
    seeds = Lookup.of(get_seed_items(history.ratings, read_targets(spark, data_dir)))
    correlations = with_titles(seed_correlations(history, seeds), history.films)
    return correlations.select(
        "seed_item_id", "item_id", "title", "n_common", "correlation"
    )


def item_similarity_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Precompute the ``count`` most correlated films for each film. Writes ``item_similarities``."""
    history = read_history(spark, data_dir, min_count)
    similar_films = top_similar_films(film_moments(history.by_film()), count)
    similarities = with_titles(similar_films, history.films).select(
        col("seed_item_id").alias("item_id"),
        "rank",
        col("item_id").alias("similar_item_id"),
        col("title").alias("similar_title"),
        "n_common",
        "correlation",
    )
    return write_table(
        similarities, resolve_output_folder(spark, output_dir), "item_similarities"
    )


def approx_similar_items(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """List the IDs of the ``count`` most correlated films for each film, without titles.

    The estimates are exact: sampling users would save no time, as reading and shuffling the ratings dominates the cost.
    """
    similar_films = top_similar_films(
        film_moments(read_history(spark, data_dir, min_count).by_film()), count
    )
    similarities = similar_films.select(
        "seed_item_id", "rank", "item_id", "correlation"
    )
    return similarities.toDF(
        "item_id", "rank", "similar_item_id", "correlation_estimate"
    )


def recommend_item_based(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
    targets: tuple[int, ...] = (),
) -> DataFrame:
    """Recommend the films most correlated with each target user's seed film. Writes ``item_based_lists``."""
    history = read_history(spark, data_dir, min_count)
    recommendations = item_based_lists(
        history, read_targets(spark, data_dir, targets), count
    )
    return write_table(
        recommendations, resolve_output_folder(spark, output_dir), "item_based_lists"
    )


def recommend_item_based_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Generate item-based recommendations for every user with a seed film. Writes ``all_item_based_lists``."""
    history = read_history(spark, data_dir, min_count)
    recommendations = all_item_based_lists(history, count).withColumnRenamed(
        "target_id", "user_id"
    )
    return write_table(
        recommendations,
        resolve_output_folder(spark, output_dir),
        "all_item_based_lists",
    )


def recommendation_exposure(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Measure each film's exposure across all item-based recommendations and how often users had already seen it."""
    history = read_history(spark, data_dir, min_count)
    with history.held() as persisted_history:
        return exposure(persisted_history, all_item_based_lists(persisted_history))


def item_based_holdout_hit_rate(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Hold out each user's latest five-star film and compute the hit rate at k of item-based recommendations."""
    history = read_history(spark, data_dir, min_count)
    # Five-star ratings determine both the held-out films and the replacement seeds.
    five_star = replace(
        history, ratings=history.ratings.where(col("rating") == TOP_RATING)
    )
    with held_on_disk(five_star.ratings):
        held_out = Lookup.of(latest_favourites(five_star.ratings))
        recommendations = all_item_based_lists(
            history.without(held_out), top_ratings=five_star.without(held_out).ratings
        )
        return materialize(hit_rates_at_k(held_out.frame, recommendations))
