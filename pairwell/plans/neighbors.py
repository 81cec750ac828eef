"""User-based collaborative filtering jobs: find similar users and recommend films from their ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from pairwell.functions.scores import round_score
from pairwell.operators import neighbors
from pairwell.operators.bulk_lists import recommend_for_all_users
from pairwell.operators.evaluation import hold_out_latest_films, join_scores_to_actuals
from pairwell.operators.lookup import Lookup
from pairwell.operators.neighbor_search import DEFAULT_PANEL_SIZE, find_neighbors
from pairwell.operators.neighbors import DEFAULT_THRESHOLDS, NeighborThresholds
from pairwell.operators.panel import PanelSize
from pairwell.operators.popularity import MIN_COUNT, with_titles
from pairwell.operators.user_based import (
    DEFAULT_TOP_K,
    MIN_SCORE,
    filter_by_min_score,
    compute_neighbor_scores,
    find_top_contributors,
    user_based_lists,
)
from pairwell.plans.inputs import read_history, read_targets
from pairwell.sources.sinks import write_table
from pairwell.workspace import materialize, resolve_output_folder


def target_profiles(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """List the popular titles each target user watched, which are used to compute user similarity."""
    history = read_history(spark, data_dir, min_count)
    watched = neighbors.watched_titles(history, read_targets(spark, data_dir)).frame
    profiles = with_titles(
        watched.withColumnRenamed("title_id", "item_id"), history.films
    )
    return profiles.select(
        "target_id", "title", col("target_rating").alias("rating"), "n_watched"
    )


def overlap_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    overlap_pct: int = DEFAULT_THRESHOLDS.overlap_pct,
) -> DataFrame:
    """Find each target user's candidate neighbors: users whose overlap in rated titles meets ``overlap_pct``."""
    history = read_history(spark, data_dir, min_count)
    watched = neighbors.watched_titles(history, read_targets(spark, data_dir))
    return neighbors.find_overlap_candidates(
        history, watched, NeighborThresholds(overlap_pct)
    ).drop("correlation")


def similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    overlap_pct: int = DEFAULT_THRESHOLDS.overlap_pct,
    min_correlation: float = DEFAULT_THRESHOLDS.min_correlation,
) -> DataFrame:
    """List each target user's neighbors: candidates with a rating correlation of at least ``min_correlation``."""
    history = read_history(spark, data_dir, min_count)
    targets = read_targets(spark, data_dir)
    neighbors_df = neighbors.find_similar_users(
        history, targets, NeighborThresholds(overlap_pct, min_correlation)
    )
    return neighbors_df.withColumn("correlation", round_score("correlation"))


def candidate_pair_correlations(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    target_id: int | None = None,
) -> DataFrame:
    """Rank pairwise correlations among a target user and their candidates. Defaults to the most active target."""
    history = read_history(spark, data_dir, min_count)
    watched = neighbors.watched_titles(history, read_targets(spark, data_dir))
    if target_id is None:
        target_id = neighbors.find_most_active_target(watched)
    return neighbors.compute_group_correlations(history, watched, target_id)


def neighbor_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    overlap_pcts: tuple[int, ...] = (40, 60, 80),
    correlation_pcts: tuple[int, ...] = (50, 65, 80),
) -> DataFrame:
    """Count neighbors and covered target users for each combination of overlap and correlation thresholds."""
    threshold_grid = [
        NeighborThresholds(overlap, correlation / 100)
        for overlap in overlap_pcts
        for correlation in correlation_pcts
    ]
    return neighbors.count_neighbors(
        read_history(spark, data_dir, min_count),
        read_targets(spark, data_dir),
        threshold_grid,
    )


def neighbor_item_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Score the films rated by each target user's neighbors and return candidates scoring at least ``min_score``."""
    history = read_history(spark, data_dir, min_count)
    targets = read_targets(spark, data_dir)
    scores = filter_by_min_score(
        compute_neighbor_scores(
            history, neighbors.find_similar_users(history, targets)
        ),
        min_score,
    )
    seen = history.seen_by(targets).withColumn("seen", lit(True))
    return scores.join(seen, ["target_id", "item_id"], "left").fillna({"seen": False})


def recommend_user_based(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    overlap_pct: int = DEFAULT_THRESHOLDS.overlap_pct,
    min_correlation: float = DEFAULT_THRESHOLDS.min_correlation,
    min_score: float = MIN_SCORE,
    count: int = DEFAULT_TOP_K,
    targets: tuple[int, ...] = (),
) -> DataFrame:
    """Recommend the films rated highest by each target user's neighbors. Writes ``user_based_lists``."""
    history = read_history(spark, data_dir, min_count)
    target_users = read_targets(spark, data_dir, targets)
    neighbors_df = neighbors.find_similar_users(
        history, target_users, NeighborThresholds(overlap_pct, min_correlation)
    )
    recommendations = user_based_lists(history, neighbors_df, count, min_score)
    return write_table(
        recommendations, resolve_output_folder(spark, output_dir), "user_based_lists"
    )


def explain_user_based(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    n_backers: int = 3,
) -> DataFrame:
    """List the top ``n_backers`` neighbors by weighted rating for each user-based recommendation."""
    history = read_history(spark, data_dir, min_count)
    targets = read_targets(spark, data_dir)
    neighbors_df = materialize(neighbors.find_similar_users(history, targets))
    return find_top_contributors(
        history,
        neighbors_df,
        Lookup.of(user_based_lists(history, neighbors_df)),
        n_backers,
    )


def user_based_holdout_scores(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Hold out each target user's latest films and compare their user-based scores with the actual ratings."""
    history = read_history(spark, data_dir, min_count)
    targets = read_targets(spark, data_dir)
    held_out = materialize(hold_out_latest_films(history.ratings, targets))
    training = history.without(held_out)
    return join_scores_to_actuals(
        held_out,
        compute_neighbor_scores(
            training, neighbors.find_similar_users(training, targets)
        ),
    )


def approx_similar_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    count: int = 10,
    min_recall: float = 0.9,
    panel_users: int = DEFAULT_PANEL_SIZE.most_active,
) -> DataFrame:
    """Find up to ``count`` neighbors per user that meet the similarity thresholds, without an all-pairs comparison.

    Each user is first compared with the ``panel_users`` most active users. ``min_recall`` holds for any panel size.
    """
    history = read_history(spark, data_dir, min_count)
    neighbors_df = find_neighbors(
        history, DEFAULT_THRESHOLDS, count, min_recall, PanelSize(panel_users)
    )
    pairs = neighbors_df.select("target_id", inline("neighbors")).withColumn(
        "correlation", round_score("correlation")
    )
    return pairs.toDF("user_id", "neighbor_id", "n_common", "correlation")


def recommend_user_based_all_users(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    n_neighbors: int = 10,
    min_recall: float = 0.9,
    panel_users: int = DEFAULT_PANEL_SIZE.most_active,
) -> DataFrame:
    """Recommend films to every user based on up to ``n_neighbors`` neighbors. Writes ``all_user_based_lists``."""
    history = read_history(spark, data_dir, min_count)
    neighbors_df = find_neighbors(
        history, DEFAULT_THRESHOLDS, n_neighbors, min_recall, PanelSize(panel_users)
    )
    return write_table(
        recommend_for_all_users(history, neighbors_df),
        resolve_output_folder(spark, output_dir),
        "all_user_based_lists",
    )
