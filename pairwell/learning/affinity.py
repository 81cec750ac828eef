"""Item-to-item recommendations from implicit feedback (Deshpande and Karypis, 2004).

The model links each item to the few others with the largest gain in ownership probability among its owners.
A candidate's score is the sum of these gains over the user's items, plus a weighted popularity term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from pairwell.functions.missing import null_to_empty_array
from pairwell.operators.cooccurrence import symmetrize_pairs, aggregate_pairs
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.ranking import top_k, with_global_rank
from pairwell.operators.sparse import iter_sparse_product_indices
from pairwell.tasks import (
    ROWS_PER_TASK,
    group_by_task,
    assign_shard,
    compute_partition_count,
)
from pairwell.workspace import materialize

# Pseudocount added to an item's owner count, so that a few chance co-occurrences do not create a strong link.
GAIN_DAMPING = 10
POPULARITY_WEIGHT = 0.3
# Gain of an item's self-link, which excludes already-owned items from recommendations.
OWNED_ITEM_SCORE = -np.inf


@dataclass(frozen=True)
class AffinityModel:
    """Item-to-item affinity model.

    ``items`` holds ``(item_id, n_owners, share, position)``, where ``position`` is the popularity rank.
    ``links`` holds ``(item_id, offer_id, gain)``, where ``offer_id`` is the candidate item.
    """

    items: Lookup
    links: Lookup

    def recommend(self, interactions: DataFrame, k: int = 10) -> DataFrame:
        """Return each user's top ``k`` unowned items as ``(user_id, item_ids)``.

        Expects materialized ``(user_id, item_id)`` rows. Unlinked items are scored by popularity alone, so for a user
        with ``n`` items, adding the ``n + k`` most popular as candidates is enough for an exact result.

        Each owned item yields several candidates with little overlap, so they are never expanded into Spark rows.
        Each task receives a shard of users and the links for their items, and emits only the final lists.
        """
        if k < 1:
            raise ValueError(
                f"the number of items per list must be at least 1, not {k}"
            )
        agg_exprs = zeroifnull(F.sum("count")), zeroifnull(F.max("count"))
        n_interactions, max_items_per_user = (
            interactions.groupBy("user_id").count().agg(*agg_exprs).first()
        )
        n_tasks = compute_partition_count(
            interactions.sparkSession, n_interactions, ROWS_PER_TASK
        )
        sharded = interactions.select(
            "user_id", "item_id", assign_shard("user_id", n_tasks).alias("task")
        )

        valid_items = self.items.where(isnotnull("item_id"))
        popularity = valid_items.select(
            col("item_id").alias("offer_id"), "position", "share"
        )
        self_links = valid_items.frame.select(
            "item_id",
            col("item_id").alias("offer_id"),
            lit(OWNED_ITEM_SCORE).alias("gain"),
        )
        links = Lookup.of(
            join_lookup(
                self.links.frame.unionByName(self_links), popularity, "offer_id"
            )
        )
        task_links = join_lookup(
            materialize(sharded.select("task", "item_id").distinct()), links, "item_id"
        )
        task_ids = explode(sequence(lit(0), lit(n_tasks - 1)))
        popular_items = popularity.frame.where(
            col("position") <= max_items_per_user + k
        ).withColumn("task", task_ids)
        candidates = task_links.unionByName(popular_items, allowMissingColumns=True)

        def recommend_shard(shard: pa.Table, shard_candidates: pa.Table) -> pa.Table:
            return _top_unowned_items(shard, shard_candidates, k)

        schema = f"user_id {dict(sharded.dtypes)['user_id']}, item_ids array<{dict(candidates.dtypes)['offer_id']}>"
        return (
            group_by_task(sharded, n_tasks)
            .cogroup(group_by_task(candidates, n_tasks))
            .applyInArrow(recommend_shard, schema)
        )

    def save(self, path: str) -> None:
        """Write the model as two Parquet tables in a new directory."""
        self.items.frame.write.parquet(f"{path}/items")
        self.links.frame.write.parquet(f"{path}/links")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AffinityModel":
        """Read a saved model."""
        return cls(
            *(
                Lookup.of(spark.read.parquet(f"{path}/{name}"))
                for name in ("items", "links")
            )
        )


def fit_affinity(interactions: DataFrame, links_per_item: int = 5) -> AffinityModel:
    """Fit on materialized, distinct ``(user_id, item_id)`` rows, selecting links from exact co-occurrence counts."""
    n_users = max(interactions.select("user_id").distinct().count(), 1)
    counts = interactions.groupBy("item_id").agg(
        count("*").alias("n_owners"), (count("*") / n_users).alias("share")
    )
    items = Lookup.of(
        with_global_rank(counts, [desc("n_owners"), "item_id"], "position")
    )
    candidates = items.select(
        col("item_id").alias("offer_id"), col("share").alias("offer_share")
    )

    pair_counts = aggregate_pairs(
        interactions.select("user_id", "item_id").toDF("group", "member")
    )
    pairs = join_lookup(
        symmetrize_pairs(pair_counts, "item_id", "offer_id"), items, "item_id"
    )
    gain = (col("n_common") - col("n_owners") * col("offer_share")) / (
        col("n_owners") + GAIN_DAMPING
    )
    gains = join_lookup(pairs, candidates, "offer_id").select(
        "item_id", "offer_id", gain.alias("gain")
    )
    links = top_k(
        gains.where(col("gain") > 0),
        ["item_id"],
        [desc("gain"), "offer_id"],
        links_per_item,
    )
    return AffinityModel(items, Lookup.of(links.drop("rank")))


def join_held_out_items(split: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Return ``(user_id, held_out_id, item_ids)`` for every user in a ``hold_out_latest`` split."""
    users = split.groupBy("user_id").agg(
        F.max(when(col("held_out"), col("item_id"))).alias("held_out_id")
    )
    return users.join(recommendations, "user_id", "left").withColumn(
        "item_ids", null_to_empty_array("item_ids")
    )


def held_out_hit_rates(
    model: AffinityModel, training: DataFrame, recommendations: DataFrame, k: int = 10
) -> DataFrame:
    """Compute hit rates for ``join_held_out_items`` output and for a baseline of the most popular unowned items."""
    item_ranks = model.items.select(
        col("item_id").alias("held_out_id"), col("position").alias("held_out_position")
    )
    test_users = join_lookup(
        recommendations.where(isnotnull("held_out_id")),
        item_ranks,
        "held_out_id",
        "left",
    )
    hit = array_contains("item_ids", col("held_out_id"))
    user_hits = test_users.select("user_id", hit.alias("hit"), "held_out_position")
    outcomes = (
        join_lookup(training, model.items, "item_id")
        .join(user_hits, "user_id")
        .groupBy(user_hits.columns)
        .agg(count_if(col("position") < col("held_out_position")).alias("n_skipped"))
    )
    baseline_hit = col("held_out_position") - col("n_skipped") <= k
    return outcomes.agg(
        count("*").alias("n_held_out"),
        try_divide(count_if("hit"), count("*")).alias("hit_rate"),
        try_divide(count_if(baseline_hit), count("*")).alias("baseline_hit_rate"),
    )


def _top_unowned_items(
    interactions: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Return the top ``k`` unowned items for each user in a shard.

    Linked candidates are joined on ``item_id``. Those with a null ``item_id`` are every user's popularity fallback.
    """
    users = interactions["user_id"].unique()
    items = candidates["item_id"].drop_null().unique()
    user_idx = pc.index_in(interactions["user_id"], users).to_numpy()
    item_idx = (
        pc.index_in(interactions["item_id"], items).fill_null(len(items)).to_numpy()
    )
    candidates = candidates.append_column(
        "source", pc.index_in(candidates["item_id"], items).fill_null(-1)
    )
    candidates = candidates.sort_by(
        [("source", "ascending"), ("position", "ascending")]
    )
    source, position, share = (
        candidates[name].to_numpy() for name in ("source", "position", "share")
    )
    gain = candidates["gain"].fill_null(0.0).to_numpy()
    stride = position.max(initial=0) + 1
    item_offsets = np.searchsorted(source, np.arange(len(items) + 2))
    n_popular = np.searchsorted(
        position[: item_offsets[0]], np.bincount(user_idx) + k, side="right"
    )
    row_idx = np.append(user_idx, np.arange(len(users)))
    starts = np.append(item_offsets[item_idx], np.zeros_like(n_popular))

    top_pairs = [np.empty((2, 0), np.int64)]
    for left, right in iter_sparse_product_indices(
        row_idx, starts, np.append(np.diff(item_offsets)[item_idx], n_popular)
    ):
        pair_keys, first_idx, pair_idx = np.unique(
            row_idx[left] * stride + position[right],
            return_index=True,
            return_inverse=True,
        )
        pair_user = pair_keys // stride
        pair_candidate = right[first_idx]
        score = (
            np.bincount(pair_idx, gain[right])
            + POPULARITY_WEIGHT * share[pair_candidate]
        )
        # Each user's pairs are already ordered by popularity, so the stable sort breaks score ties by popularity.
        top_idx = np.lexsort((-score, pair_user))[
            np.arange(len(pair_user)) - np.searchsorted(pair_user, pair_user) < k
        ]
        top_pairs.append(
            np.stack([pair_user, pair_candidate])[
                :, top_idx[score[top_idx] > OWNED_ITEM_SCORE]
            ]
        )

    pair_user, pair_candidate = np.hstack(top_pairs)
    result_user_idx, offsets = np.unique(pair_user, return_index=True)
    item_ids = pa.ListArray.from_arrays(
        np.append(offsets, len(pair_user)),
        candidates["offer_id"].take(pair_candidate).combine_chunks(),
    )
    return pa.table({"user_id": users.take(result_user_idx), "item_ids": item_ids})
