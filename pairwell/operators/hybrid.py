"""Hybrid recommendations: user-based and item-based recommendations for the same target users."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pairwell.operators.item_based import item_based_lists
from pairwell.operators.lookup import Lookup
from pairwell.operators.neighbors import (
    DEFAULT_THRESHOLDS,
    NeighborThresholds,
    find_similar_users,
)
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.user_based import DEFAULT_TOP_K, user_based_lists
from pairwell.tasks import run_concurrently
from pairwell.workspace import materialize


def hybrid_lists(
    history: RatingHistory,
    targets: Lookup,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return up to ``count`` films per target and ``source``. A film may appear in both sources or be already seen."""
    # Both recommenders need the film lookup, so evaluate it before running them concurrently.
    spark = history.films.frame.sparkSession
    recommendations = run_concurrently(
        spark,
        lambda: user_based_lists(
            history, find_similar_users(history, targets, thresholds), count
        ),
        lambda: item_based_lists(history, targets, count),
    )
    return _union_recommendations(*recommendations)


def unseen_hybrid_lists(
    history: RatingHistory,
    targets: Lookup,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Like ``hybrid_lists``, but exclude films the target has seen and duplicates across sources."""
    seen = history.seen_by(targets)
    user_based = materialize(
        user_based_lists(
            history,
            find_similar_users(history, targets, thresholds),
            count,
            exclude=seen,
        )
    )
    excluded = seen.union(user_based.select(seen.columns))
    return _union_recommendations(
        user_based, item_based_lists(history, targets, count, exclude=excluded)
    )


def _union_recommendations(user_based: DataFrame, item_based: DataFrame) -> DataFrame:
    by_source = {
        "user_based": user_based,
        "item_based": item_based.withColumnRenamed("correlation", "score"),
    }
    first, second = (
        df.select(
            "target_id",
            lit(source).alias("source"),
            "rank",
            "item_id",
            "title",
            "score",
        )
        for source, df in by_source.items()
    )
    return first.union(second)
