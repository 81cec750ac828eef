"""Find a target's neighbours: users who rated most of the target's titles and whose ratings correlate with theirs.

The targets' ratings are joined as a lookup to the rating matrix, which stays partitioned by user. Overlap and
correlation are then computed in one aggregation without a shuffle, and popular titles do not become hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    least,
    lit,
    zeroifnull,
)

from pairwell.functions.scores import moment_sums, pearson, reaches, round_score
from pairwell.operators.cooccurrence import aggregate_pairs
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.profiling import aggregate_rows
from pairwell.operators.ranking import with_global_rank
from pairwell.operators.rating_matrix import RatingHistory, title_matrix
from pairwell.tasks import assign_shard
from pairwell.workspace import materialize

GROUP_USERS_PER_BLOCK = 512


@dataclass(frozen=True)
class NeighborThresholds:
    """The percentage of a target's titles that a neighbour must have rated, and the minimum correlation over them."""

    overlap_pct: int = 60
    min_correlation: float = 0.65

    def needed_overlap(self, n_watched: Column) -> Column:
        """Return the required number of shared titles, rounded down."""
        return floor(n_watched * self.overlap_pct / 100)

    def accepts(self) -> Column:
        """Return whether a row from ``find_overlap_candidates`` meets both thresholds."""
        has_enough_overlap = col("n_common") >= self.needed_overlap(col("n_watched"))
        return has_enough_overlap & reaches(col("correlation"), self.min_correlation)


DEFAULT_THRESHOLDS = NeighborThresholds()


def get_target_ids(requests: DataFrame) -> Lookup:
    """Return the distinct, non-null ``user_id`` values in a batch of requests."""
    return Lookup.of(requests.select("user_id").na.drop().distinct())


def watched_titles(history: RatingHistory, targets: Lookup) -> Lookup:
    """Return the targets' ratings as ``(target_id, title_id, target_rating, n_watched, target_bits)``."""
    target_ratings = title_matrix(history.totals_of(targets, "user_id"), history.films)
    with_signatures = _with_title_signature(target_ratings, "n_watched", "target_bits")
    return Lookup.of(
        with_signatures.withColumnsRenamed(
            {"user_id": "target_id", "rating": "target_rating"}
        )
    )


def find_overlap_candidates(
    history: RatingHistory,
    watched: Lookup,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return ``(target_id, user_id, n_watched, n_common, correlation)`` for each other user with enough overlap."""
    min_overlap = thresholds.needed_overlap(col("n_watched"))
    matrix = _with_title_signature(history.by_title(), "n_titles", "user_bits")
    # Most users share too few titles, so pruning by an upper bound on the overlap avoids most of the aggregation.
    max_overlap = least(
        col("n_watched")
        - bit_count(col("target_bits").bitwiseAND(bitwise_not("user_bits"))),
        col("n_titles")
        - bit_count(col("user_bits").bitwiseAND(bitwise_not("target_bits"))),
    )
    is_candidate = (max_overlap >= min_overlap) & (col("user_id") != col("target_id"))
    return (
        join_lookup(matrix, watched, "title_id")
        .where(is_candidate)
        .groupBy("target_id", "user_id", "n_watched")
        .agg(*moment_sums(col("target_rating"), col("rating")))
        .where(col("n_common") >= min_overlap)
        .select(
            "target_id",
            "user_id",
            "n_watched",
            "n_common",
            pearson().alias("correlation"),
        )
    )


def find_similar_users(
    history: RatingHistory,
    targets: Lookup,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return ``(target_id, user_id, n_common, correlation)`` for every neighbour of every target, without rounding."""
    return (
        find_overlap_candidates(history, watched_titles(history, targets), thresholds)
        .where(thresholds.accepts())
        .drop("n_watched")
    )


def count_neighbors(
    history: RatingHistory, targets: Lookup, threshold_grid: list[NeighborThresholds]
) -> DataFrame:
    """Count pairs, matched targets and distinct neighbours per threshold setting, from one search at the loosest."""
    loosest = NeighborThresholds(
        min(t.overlap_pct for t in threshold_grid),
        min(t.min_correlation for t in threshold_grid),
    )
    candidates = find_overlap_candidates(
        history, watched_titles(history, targets), loosest
    )
    pairs = materialize(candidates.where(loosest.accepts()))

    def count_by_thresholds(key: str, distinct_count_col: str) -> DataFrame:
        counts = pairs.groupBy(key).agg(
            array(*(count_if(t.accepts()) for t in threshold_grid)).alias("n")
        )
        return aggregate_rows(
            counts,
            [
                {
                    "overlap_pct": lit(thresholds.overlap_pct),
                    "correlation_pct": lit(round(thresholds.min_correlation * 100)),
                    "n_pairs": zeroifnull(F.sum(get("n", index))),
                    distinct_count_col: count_if(get("n", index) > 0),
                }
                for index, thresholds in enumerate(threshold_grid)
            ],
        )

    user_counts = count_by_thresholds("user_id", "n_users").drop("n_pairs")
    return count_by_thresholds("target_id", "n_targets").join(
        user_counts, ["overlap_pct", "correlation_pct"]
    )


def find_most_active_target(watched: Lookup) -> int | None:
    """Return the target with the most titles, breaking ties by smallest id, or None if no target has a title."""
    most_active = watched.frame.orderBy(desc("n_watched"), "target_id").first()
    return most_active and most_active.target_id


def compute_group_correlations(
    history: RatingHistory,
    watched: Lookup,
    target_id: int | None,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute pairwise correlations among one target and their candidates, over the target's titles."""
    target_titles = watched.where(col("target_id") == target_id).select(
        "title_id", "n_watched"
    )
    group_ratings = (
        join_lookup(history.by_title(), target_titles, "title_id")
        .withColumn("n_common", count("*").over(Window.partitionBy("user_id")))
        .where(col("n_common") >= thresholds.needed_overlap(col("n_watched")))
        .select(col("title_id").cast("string"), "user_id", "rating")
        .toDF("group", "member", "value")
    )
    # Add a dummy title that every user rates 0, to include pairs with no shared titles without changing the sums.
    dummy_ratings = group_ratings.select(
        lit("everybody"), "member", lit(0.0)
    ).distinct()
    pairs = aggregate_pairs(
        materialize(group_ratings.union(dummy_ratings)), GROUP_USERS_PER_BLOCK
    )
    correlations = pairs.withColumn("n_common", col("n_common") - 1).select(
        lit(target_id).cast("long").alias("target_id"),
        col("a").alias("user_a"),
        col("b").alias("user_b"),
        "n_common",
        round_score(pearson()).alias("correlation"),
    )
    return with_global_rank(
        correlations, [asc_nulls_last("correlation"), "user_a", "user_b"]
    )


def _with_title_signature(
    ratings: DataFrame, count_col: str, signature_col: str
) -> DataFrame:
    """Add each user's title count and a 64-bit signature in which each title sets one bit.

    A bit set in only one of two users' signatures implies at least one title that they do not share.
    """
    user_window = Window.partitionBy("user_id")
    title_bit = call_function(
        "shiftleft", lit(1).cast("long"), assign_shard("title_id", 64)
    )
    return ratings.withColumns(
        {
            count_col: count("*").over(user_window),
            signature_col: bit_or(title_bit).over(user_window),
        }
    )
