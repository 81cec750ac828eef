"""Pearson correlations between pairs of films, computed over the users who rated both."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from pairwell.functions.scores import MOMENTS, pearson, round_score
from pairwell.operators.cooccurrence import symmetrize_pairs, aggregate_pairs
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import RatingHistory


def film_moments(matrix: DataFrame, n_shards: int | None = None) -> DataFrame:
    """Compute the ``MOMENTS`` for every pair of films ``a < b`` in a ``film_matrix`` that share a user."""
    cells = matrix.withColumnsRenamed(
        {"user_id": "group", "item_id": "member", "rating": "value"}
    )
    return aggregate_pairs(cells, n_shards=n_shards)


def seed_moments(
    matrix: DataFrame, seeds: Lookup, n_shards: int | None = None
) -> DataFrame:
    """Compute ``film_moments`` for the pairs with at least one ``seed_item_id``. Other pairs are never computed."""
    seed_flags = seeds.select(
        col("seed_item_id").alias("item_id"), lit(False).alias("passive")
    ).distinct()
    return film_moments(
        join_lookup(matrix, seed_flags, "item_id", "left").fillna({"passive": True}),
        n_shards,
    )


def merge_moments(*partials: DataFrame, minus: DataFrame | None = None) -> DataFrame:
    """Sum the ``film_moments`` of disjoint sets of users, subtracting ``minus`` if given."""
    if minus is not None:
        partials = (
            *partials,
            minus.withColumns({name: -col(name) for name in MOMENTS}),
        )
    sums = (
        reduce(DataFrame.unionByName, partials)
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in MOMENTS))
    )
    return sums.where(col("n_common") > 0)


def film_correlations(moments: DataFrame) -> DataFrame:
    """Return ``(a, b, n_common, correlation)``. The correlation is rounded, or null where it is undefined."""
    return moments.select(
        "a", "b", "n_common", round_score(pearson()).alias("correlation")
    )


def top_similar_films(moments: DataFrame, k: int) -> DataFrame:
    """Return each film's ``k`` most correlated films as ``(seed_item_id, item_id, n_common, correlation, rank)``."""
    return top_correlations(_directed_correlations(moments), "seed_item_id", k)


def top_correlations(correlations: DataFrame, group_key: str, k: int) -> DataFrame:
    """Return the ``k`` highest correlations per ``group_key``, breaking ties by the smallest film id."""
    return top_k(correlations, [group_key], [desc("correlation"), "item_id"], k)


def seed_correlations(history: RatingHistory, seeds: Lookup) -> DataFrame:
    """Return ``(seed_item_id, item_id, n_common, correlation)`` for each distinct seed's defined correlations."""
    distinct_seeds = seeds.select("seed_item_id").distinct()
    moments = seed_moments(history.shared_by_film(), seeds, history.n_tasks)
    return join_lookup(_directed_correlations(moments), distinct_seeds, "seed_item_id")


def _directed_correlations(moments: DataFrame) -> DataFrame:
    return symmetrize_pairs(
        film_correlations(moments.where(pearson().isNotNull())),
        "seed_item_id",
        "item_id",
    )
