"""Item-based recommendations: the films whose ratings correlate best with a user's latest five-star film."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, struct

from pairwell.operators.film_similarity import (
    top_correlations,
    film_moments,
    top_similar_films,
    seed_correlations,
)
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.popularity import with_titles
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.workspace import held_on_disk

# Only a film with exactly this rating can be a seed.
TOP_RATING = 5.0

LIST_COLUMNS = ["target_id", "rank", "seed_item_id", "item_id", "title", "correlation"]


def latest_top_rated(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each user's latest five-star rating, used as their seed. Supports streaming DataFrames.

    Null timestamps count as oldest, and ties are broken by smallest item id. ``extra_aggs`` are additional
    aggregates over the user's five-star rows.
    """
    # Bitwise NOT reverses the sort order of the id and, unlike negation, cannot overflow.
    latest = F.max(struct("rated_at", bitwise_not("item_id").alias("flipped_id")))
    return (
        ratings.where(col("rating") == TOP_RATING)
        .groupBy("user_id")
        .agg(
            bitwise_not(latest["flipped_id"]).alias("item_id"),
            latest["rated_at"].alias("rated_at"),
            F.count("*").alias("n_top_ratings"),
            *extra_aggs,
        )
    )


def get_seed_items(ratings: DataFrame, targets: Lookup | None = None) -> DataFrame:
    """Return ``(target_id, seed_item_id)`` for the targets, or for all users if ``targets`` is None."""
    if targets is not None:
        ratings = join_lookup(ratings, targets, "user_id", "left_semi")
    return (
        latest_top_rated(ratings)
        .select("user_id", "item_id")
        .toDF("target_id", "seed_item_id")
    )


def item_based_lists(
    history: RatingHistory,
    targets: Lookup,
    count: int = DEFAULT_TOP_K,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return recommendations for each target, omitting the ``(target_id, item_id)`` pairs in ``exclude``.

    A target without a seed, or whose seed is not in the rating matrix, gets no recommendations.
    """
    seeds = Lookup.of(get_seed_items(history.ratings, targets))
    correlations = seed_correlations(history, seeds)
    if exclude is None:
        recommendations = top_correlations(correlations, "seed_item_id", count).join(
            seeds.frame, "seed_item_id"
        )
    else:
        candidates = correlations.join(seeds.frame, "seed_item_id").join(
            exclude, ["target_id", "item_id"], "left_anti"
        )
        recommendations = top_correlations(candidates, "target_id", count)
    return with_titles(recommendations, history.films).select(LIST_COLUMNS)


def all_item_based_lists(
    history: RatingHistory,
    count: int = DEFAULT_TOP_K,
    top_ratings: DataFrame | None = None,
) -> DataFrame:
    """Like ``item_based_lists``, but for all users. Recommendations are computed once per film, not per user.

    Seeds are repartitioned by user before being expanded into recommendations, so a later join on the user does not
    shuffle the output. Pass the history's five-star rows as ``top_ratings``, if available, to avoid a ratings scan.
    """
    matrix = history.by_film()
    n_tasks = history.n_tasks
    # Persist the matrix because the pairwise aggregation reads it more than once.
    with nullcontext() if history.is_held else held_on_disk(matrix):
        similar_films = Lookup.of(
            with_titles(
                top_similar_films(film_moments(matrix, n_tasks), count), history.films
            )
        )
    seeds = get_seed_items(history.ratings if top_ratings is None else top_ratings)
    return join_lookup(
        seeds.repartition(n_tasks, "target_id"), similar_films, "seed_item_id"
    ).select(LIST_COLUMNS)
