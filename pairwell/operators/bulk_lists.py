"""Batch user-based recommendations for all users, each computed from a few neighbours.

The scores match those of ``user_based``. When every user is a target, there are hundreds of weighted
ratings per output row and very few share a grouping key, so a join and an aggregate would mostly
build hash tables. Instead, each task receives a shard of the targets and one copy of their neighbours'
ratings. It multiplies the two sparse matrices and emits only the recommendation lists.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sort_array

from pairwell.functions.scores import ROUND_HALF_UP_FACTOR, SCORE_DECIMALS
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.sparse import iter_sparse_product_indices
from pairwell.operators.user_based import DEFAULT_TOP_K, MIN_SCORE
from pairwell.tasks import group_by_task, assign_shard, compute_partition_count
from pairwell.workspace import materialize

TARGETS_PER_TASK = 250_000
LISTS_SCHEMA = "user_id bigint, neighbor_ids array<bigint>, item_ids array<bigint>, scores array<double>"


def recommend_for_all_users(
    history: RatingHistory,
    neighbors: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the neighbour ids and the top ``k`` films with their scores for each row of ``find_neighbors``."""
    n_tasks = compute_partition_count(
        neighbors.sparkSession, neighbors.count(), TARGETS_PER_TASK
    )
    targets = neighbors.select(
        "target_id", "neighbors", assign_shard("target_id", n_tasks).alias("task")
    )
    task_neighbors = materialize(
        targets.select("task", explode("neighbors.user_id").alias("user_id")).distinct()
    )
    neighbor_totals = history.totals_of(
        Lookup.of(task_neighbors.select("user_id").distinct()), "user_id"
    )
    catalog_totals = join_lookup(
        neighbor_totals, history.films.select("item_id"), "item_id", "left_semi"
    )
    task_ratings = (
        catalog_totals.where(col("n_ratings") > 0)
        .drop("n_rows")
        .join(task_neighbors, "user_id")
    )

    def score_shard(shard: pa.Table, ratings: pa.Table) -> pa.Table:
        return _top_films(shard, ratings.sort_by("user_id"), k, min_score)

    recommendations = (
        group_by_task(targets, n_tasks)
        .cogroup(group_by_task(task_ratings, n_tasks))
        .applyInArrow(score_shard, LISTS_SCHEMA)
    )
    return recommendations.withColumn("neighbor_ids", sort_array("neighbor_ids"))


def _top_films(
    targets: pa.Table, ratings: pa.Table, k: int, min_score: float
) -> pa.Table:
    neighbor_lists = targets["neighbors"].combine_chunks()
    target_idx = neighbor_lists.value_parent_indices().to_numpy()
    neighbor_ids, correlations = (
        neighbor_lists.flatten().field(name).to_numpy()
        for name in ("user_id", "correlation")
    )
    rater_ids, rating_sums, rating_counts = (
        ratings[name].to_numpy() for name in ("user_id", "rating_sum", "n_ratings")
    )
    film_ids, film_idx = np.unique(ratings["item_id"].to_numpy(), return_inverse=True)
    starts = np.searchsorted(rater_ids, neighbor_ids)

    top_pair_keys = [np.empty(0, np.int64)]
    top_scores = [np.empty(0)]
    for neighbor_idx, rating_idx in iter_sparse_product_indices(
        target_idx,
        starts,
        np.searchsorted(rater_ids, neighbor_ids, side="right") - starts,
    ):
        pair_idx, pair_keys = pd.factorize(
            target_idx[neighbor_idx] * len(film_ids) + film_idx[rating_idx]
        )
        means = np.bincount(
            pair_idx, correlations[neighbor_idx] * rating_sums[rating_idx]
        ) / np.bincount(pair_idx, rating_counts[rating_idx])
        scores = np.round(means * ROUND_HALF_UP_FACTOR, SCORE_DECIMALS)
        eligible = np.flatnonzero(scores >= min_score)
        eligible = eligible[
            np.lexsort(
                (
                    pair_keys[eligible],
                    -scores[eligible],
                    pair_keys[eligible] // len(film_ids),
                )
            )
        ]
        pair_target_idx = pair_keys[eligible] // len(film_ids)
        top_idx = eligible[
            np.arange(len(eligible)) - np.searchsorted(pair_target_idx, pair_target_idx)
            < k
        ]
        top_pair_keys.append(pair_keys[top_idx])
        top_scores.append(scores[top_idx])

    pair_target_idx, top_film_idx = np.divmod(
        np.concatenate(top_pair_keys), len(film_ids)
    )
    offsets = np.searchsorted(pair_target_idx, np.arange(len(targets) + 1))
    return pa.table(
        {
            "user_id": targets["target_id"],
            "neighbor_ids": pa.ListArray.from_arrays(
                neighbor_lists.offsets, neighbor_ids
            ),
            "item_ids": pa.ListArray.from_arrays(offsets, film_ids[top_film_idx]),
            "scores": pa.ListArray.from_arrays(offsets, np.concatenate(top_scores)),
        }
    )
