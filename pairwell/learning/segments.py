"""User segmentation by k-means over observed ratings only. MLlib's k-means would treat missing ratings as zero.

The model is a table of centroids: one row per film, with each segment's expected rating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from pairwell.learning.cells import held_by_user
from pairwell.operators.lookup import Lookup, iterate_lookup, join_lookup

# Pseudocount of ratings at the film's overall mean, so that a centroid is defined for every segment.
CENTROID_DAMPING = 3


def fit_segments(
    ratings: DataFrame, n_segments: int = 8, iterations: int = 4, seed: int = 42
) -> Lookup:
    """Fit centroids on materialized ``(user_id, item_id, rating)`` rows, starting from random assignments."""
    with held_by_user(ratings.select("user_id", "item_id", "rating")) as cached:

        def update_centroids(centroids: Lookup) -> DataFrame:
            return _compute_centroids(
                cached.join(
                    assign_segments(cached, centroids).hint("shuffle_hash"), "user_id"
                ),
                n_segments,
            )

        initial_assignments = cached.withColumn(
            "segment_id", pmod(xxhash64(lit(seed), "user_id"), lit(n_segments))
        )
        return iterate_lookup(
            Lookup.of(_compute_centroids(initial_assignments, n_segments)),
            update_centroids,
            iterations,
        )


def assign_segments(ratings: DataFrame, centroids: Lookup) -> DataFrame:
    """Assign users to their nearest centroid, ignoring unknown films. Return ``(user_id, n_cells, segment_id)``."""
    residuals = [
        col("rating") - col(name)
        for name in centroids.frame.columns
        if name != "item_id"
    ]
    squared_distances = array(
        *(zeroifnull(F.sum(residual * residual)) for residual in residuals)
    )
    nearest = (
        array_position(squared_distances, array_min(squared_distances)) - 1
    ).cast("int")
    joined = join_lookup(ratings, centroids, "item_id", "left")
    return joined.groupBy("user_id").agg(
        count("*").alias("n_cells"), nearest.alias("segment_id")
    )


def _compute_centroids(assignments: DataFrame, n_segments: int) -> DataFrame:
    centroids = []
    for segment in range(n_segments):
        rating = when(col("segment_id") == segment, col("rating"))
        total = zeroifnull(F.sum(rating)) + CENTROID_DAMPING * avg("rating")
        centroids.append(
            (total / (count(rating) + CENTROID_DAMPING)).alias(f"segment_{segment}")
        )
    return assignments.groupBy("item_id").agg(*centroids)
