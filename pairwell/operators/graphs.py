"""Iterative graph algorithms over edge tables. Intermediate results go to shared storage to truncate lineage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    when,
)

from pairwell.operators.cooccurrence import symmetrize_pairs
from pairwell.operators.lookup import Lookup, iterate_lookup, join_lookup
from pairwell.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in the component.

    ``edges`` must contain each pair ``a < b`` once. Alternating large-star and small-star steps (Kiveris et
    al., 2014) flatten a chain in logarithmically many iterations and never collect a node's adjacency list.
    """
    edges = materialize(edges.select("a", "b"))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("b").alias("node"), col("a").alias("root"))


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over undirected ``(a, b, weight)`` edges and return ``(node, degree, score)``."""
    directed_edges = symmetrize_pairs(
        materialize(edges.select("a", "b", "weight")), "node", "other"
    )
    nodes = Lookup.of(
        directed_edges.groupBy("node")
        .agg(count("*").alias("degree"), F.sum("weight").alias("total"))
        .withColumn("source", monotonically_increasing_id())
    )
    n_nodes = max(nodes.frame.count(), 1)
    target_nodes = nodes.select(
        col("node").alias("other"), col("source").alias("target")
    )
    indexed_edges = join_lookup(
        join_lookup(directed_edges, nodes, "node"), target_nodes, "other"
    )
    transitions = materialize(
        indexed_edges.select(
            "source", "target", (col("weight") / col("total")).alias("share")
        )
    )

    def propagate_scores(scores: Lookup) -> DataFrame:
        score = (1 - damping) / n_nodes + damping * F.sum(col("share") * col("score"))
        return (
            join_lookup(transitions, scores, "source")
            .groupBy("target")
            .agg(score)
            .toDF("source", "score")
        )

    scores = iterate_lookup(
        nodes.select("source", lit(1 / n_nodes).alias("score")),
        propagate_scores,
        iterations,
    )
    return join_lookup(nodes.frame, scores, "source").select("node", "degree", "score")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbors = edges.groupBy(col("b").alias("a")).agg(F.min("a").alias("smallest"))
    return (
        edges.join(min_neighbors, "a", "left")
        .select(coalesce("smallest", "a").alias("a"), "b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("b").agg(F.min("a").alias("smallest"))
    larger_node = when(col("a") == col("smallest"), col("b")).otherwise(col("a"))
    return (
        edges.join(min_neighbors, "b")
        .select(col("smallest").alias("a"), larger_node.alias("b"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has exactly one edge."""
    is_inner = (F.min("other") < col("node")) & (count("*") > 1)
    nodes = (
        symmetrize_pairs(edges, "node", "other")
        .groupBy("node")
        .agg(is_inner.alias("is_inner"))
    )
    return nodes.where("is_inner").isEmpty()
