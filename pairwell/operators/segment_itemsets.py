"""Frequent itemset mining for many segments at once, with support relative to each segment's basket count.

The search visits only closed itemsets, each once, using prefix-preserving closure extension (Uno et al., 2004).
A large recurring order therefore produces one row rather than one per subset. Each iteration is one join of the
baskets with the frontier and one aggregation, so no task holds an entire segment, however large or dense it is.

Baskets have a ``segment``, an ``invoice`` that is unique within it, and ``items``. They should be materialized.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_max,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    forall,
    inline,
    sort_array,
    struct,
    when,
)

from pairwell.functions.itemsets import is_subset, select_by_mask
from pairwell.operators.itemsets import MIN_SUPPORT, is_frequent, explode_subset_masks
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.tasks import compute_partition_count
from pairwell.workspace import materialize

BASKETS_PER_TASK = 250_000


def mine_closed_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = 1
) -> DataFrame:
    """Mine the closed frequent itemsets of each segment with at least ``min_baskets`` baskets.

    An itemset is closed if no superset has the same ``freq``. Returns a materialized itemset table with
    ``segment`` and ``is_maximal``, which is true if no superset is frequent.
    """
    segment_sizes = (
        baskets.groupBy("segment")
        .agg(count("*").alias("n_baskets"))
        .where(col("n_baskets") >= min_baskets)
    )
    basket_items = baskets.select("segment", "invoice", explode("items").alias("item"))
    item_counts = basket_items.groupBy("segment", "item").agg(count("*").alias("freq"))
    singletons = item_counts.join(segment_sizes, "segment").where(
        is_frequent(min_support)
    )
    frontier = Lookup.of(singletons.withColumn("items", array("item")))

    frequent_items = join_lookup(
        basket_items,
        frontier.select("segment", "item"),
        ["segment", "item"],
        "left_semi",
    )
    pruned_baskets = frequent_items.groupBy("segment", "invoice").agg(
        sort_array(collect_list("item")).alias("basket")
    )
    weighted_baskets = pruned_baskets.groupBy("segment", "basket").agg(
        count("*").alias("weight")
    )
    n_partitions = compute_partition_count(
        baskets.sparkSession, baskets.count(), BASKETS_PER_TASK
    )
    weighted_baskets = materialize(weighted_baskets.repartition(n_partitions, "basket"))

    closed = level = materialize(_close(weighted_baskets, frontier, min_support))
    while not (candidates := _extend_itemsets(level)).isEmpty():
        level = materialize(
            _close(weighted_baskets, Lookup.of(candidates), min_support)
        )
        closed = closed.unionByName(level)
    return closed.select("segment", "items", "freq", "n_baskets", "is_maximal")


def expand_closed_itemsets(closed: DataFrame) -> DataFrame:
    """Recover all frequent itemsets per segment. An itemset's ``freq`` is the maximum over its closed supersets."""
    subsets = explode_subset_masks(closed, "items").withColumn(
        "items", select_by_mask(col("mask"), "items")
    )
    return subsets.groupBy("segment", "items").agg(
        F.max("freq").alias("freq"), F.max("n_baskets").alias("n_baskets")
    )


def segment_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_baskets: int = 1
) -> DataFrame:
    """Mine all frequent itemsets of each segment with at least ``min_baskets`` baskets."""
    return expand_closed_itemsets(
        mine_closed_itemsets(baskets, min_support, min_baskets)
    )


def count_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return ``(segment, items, freq)`` for the ``itemsets`` that occur in any basket, frequent or not."""
    lookup = Lookup.of(
        itemsets.select("segment", "items", array_max("items").alias("item")).distinct()
    )
    matches = join_containing_baskets(
        baskets.select("segment", col("items").alias("basket")), lookup, ["segment"]
    )
    return matches.groupBy("segment", "items").agg(count("*").alias("freq"))


def join_containing_baskets(
    baskets: DataFrame, itemsets: Lookup, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Join each itemset to every ``basket`` containing its ``items``, using one member, ``item``, as the join key."""
    basket_items = baskets.withColumn("item", explode("basket"))
    return join_lookup(basket_items, itemsets, [*group_cols, "item"]).where(
        is_subset("items", of="basket")
    )


def _close(baskets: DataFrame, frontier: Lookup, min_support: float) -> DataFrame:
    """Compute each itemset's closure (the items shared by all its baskets) and its frequent extensions after ``item``.

    ``item`` is the most recently added item. A closure that adds an item sorting before it is also reached
    through that earlier item, so it is dropped as a duplicate.
    """
    group_cols = frontier.frame.columns
    other_item = col("other")
    cooccurrences = join_containing_baskets(baskets, frontier, ["segment"]).withColumn(
        "other", explode("basket")
    )
    joint_counts = cooccurrences.groupBy(*group_cols, "other").agg(
        F.sum("weight").alias("joint")
    )
    in_closure = col("joint") == col("freq")
    closures = (
        joint_counts.where(is_frequent(min_support, "joint"))
        .groupBy(*group_cols)
        .agg(
            sort_array(collect_list(when(in_closure, other_item))).alias("closure"),
            collect_list(
                when(~in_closure & (other_item > col("item")), struct("other", "joint"))
            ).alias("extensions"),
            bool_and(in_closure).alias("is_maximal"),
        )
    )
    preserves_prefix = forall(
        array_except("closure", "items"), lambda added_item: added_item > col("item")
    )
    return (
        closures.where(preserves_prefix)
        .drop("items", "item")
        .withColumnRenamed("closure", "items")
    )


def _extend_itemsets(closed: DataFrame) -> DataFrame:
    extended = closed.select(
        "segment", "n_baskets", "items", inline("extensions").alias("item", "freq")
    )
    return extended.withColumn("items", array_append("items", col("item")))
