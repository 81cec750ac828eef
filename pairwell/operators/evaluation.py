"""Evaluate the film recommenders' coverage and their accuracy on held-out ratings."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pairwell.functions.missing import is_present
from pairwell.functions.scores import round_score
from pairwell.operators.item_based import (
    item_based_lists,
    latest_top_rated,
    get_seed_items,
)
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.operators.neighbors import (
    DEFAULT_THRESHOLDS,
    NeighborThresholds,
    find_overlap_candidates,
    watched_titles,
)
from pairwell.operators.profiling import aggregate_rows
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.user_based import DEFAULT_TOP_K, user_based_lists
from pairwell.tasks import repartition_by_key
from pairwell.workspace import materialize

# One film in this many is held out from a target's history.
HOLDOUT_DIVISOR = 5


def coverage(
    history: RatingHistory,
    targets: Lookup,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Count each target's rows at every step of both recommenders, to show where its results become empty."""
    watched = watched_titles(history, targets)
    # Most candidates are only counted, so only their target id is materialized.
    neighbor = when(thresholds.accepts(), struct("user_id", "correlation")).alias(
        "neighbor"
    )
    candidates = materialize(
        find_overlap_candidates(history, watched, thresholds).select(
            "target_id", neighbor
        )
    )
    neighbors = candidates.where(isnotnull("neighbor")).select(
        "target_id", "neighbor.*"
    )
    seeds = get_seed_items(history.ratings, targets)
    steps = {
        "n_watched": watched.frame,
        "n_candidates": candidates,
        "n_neighbors": neighbors,
        "n_user_based": user_based_lists(history, neighbors),
        "n_item_based": item_based_lists(history, targets),
    }
    all_targets = targets.frame.select(
        col("user_id").alias("target_id"), lit("asked").alias("step")
    )
    step_rows = reduce(
        DataFrame.union,
        (df.select("target_id", lit(step)) for step, df in steps.items()),
        all_targets,
    )
    counts = step_rows.groupBy("target_id").agg(
        *(count_if(col("step") == step).alias(step) for step in steps)
    )
    in_matrix = (~col("is_rare") & (col("film_ratings") > 0)).alias("seed_in_matrix")
    films = history.films.select(col("item_id").alias("seed_item_id"), in_matrix)
    return (
        counts.join(
            join_lookup(seeds, films, "seed_item_id", "left"), "target_id", "left"
        )
        .fillna({"seed_in_matrix": False})
        .select(*counts.columns[:-1], "seed_item_id", "seed_in_matrix", "n_item_based")
    )


def exposure(history: RatingHistory, recommendations: DataFrame) -> DataFrame:
    """Count how often each catalogue film is recommended, ranked first, or recommended to a user who has seen it."""
    seen = history.totals.select("user_id", col("item_id").alias("seen_id"))
    # An equality would make the film a second join key and shuffle both sides, which are already partitioned by user.
    same_film = col("item_id").between(col("seen_id"), col("seen_id"))
    counts = materialize(
        recommendations.join(
            disable_broadcast(seen),
            (col("target_id") == col("user_id")) & same_film,
            "left",
        )
        .groupBy("item_id")
        .agg(
            count("*").alias("n_recommended"),
            count_if(col("rank") == 1).alias("n_first"),
            count("seen_id").alias("n_already_seen"),
        )
    )
    n_recommendations = counts.agg(F.sum("n_recommended")).scalar()
    films = (
        history.films.frame.select("item_id", "title")
        .join(counts, "item_id", "left")
        .fillna(0)
    )
    return films.withColumn(
        "exposure_share", try_divide("n_recommended", n_recommendations)
    )


def latest_favourites(ratings: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id)`` for the seed film of every user who has another five-star film as a fallback."""
    seeds = latest_top_rated(
        ratings, (F.min("item_id") < F.max("item_id")).alias("several")
    )
    return seeds.where(col("several") & isnotnull("user_id")).select(
        "user_id", "item_id"
    )


def hit_rates_at_k(
    holdout: DataFrame, recommendations: DataFrame, max_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the hit rate for each ``k`` up to ``max_k``. A hit is a user's single held-out film in their top ``k``."""
    trials = holdout.select(
        col("user_id").alias("target_id"), col("item_id").alias("hidden_id")
    )
    # Recommendations already partitioned by user are not reshuffled. Otherwise they adopt the trials' partitioning.
    trials = repartition_by_key(trials, "target_id", holdout.count() * max_k)
    rank = col("rank")

    def build_metrics(k: int) -> dict[str, Column]:
        n_served = count_if(rank == 1)
        n_hits = count_if((rank <= k) & (col("item_id") == col("hidden_id")))
        return {
            "k": lit(k),
            "n_users": count_if(rank.isNull()) + n_served,
            "n_served": n_served,
            "n_hits": n_hits,
            "hit_rate": try_divide(n_hits, n_served),
        }

    return aggregate_rows(
        trials.join(recommendations, "target_id", "left"),
        [build_metrics(k) for k in range(1, max_k + 1)],
    )


def hold_out_latest_films(ratings: DataFrame, targets: Lookup) -> DataFrame:
    """Return the latest fifth of each target's rated films, with their mean rating, as ``(user_id, item_id, actual)``."""
    target_ratings = join_lookup(
        ratings.where(is_present(ratings, "rating")), targets, "user_id", "left_semi"
    )
    films = target_ratings.groupBy("user_id", "item_id").agg(
        avg("rating").alias("actual"), F.max("rated_at").alias("last_at")
    )
    user_window = Window.partitionBy("user_id")
    recency_rank = row_number().over(
        user_window.orderBy(desc_nulls_last("last_at"), "item_id")
    )
    flagged = films.withColumn(
        "is_hidden", recency_rank * HOLDOUT_DIVISOR <= count("*").over(user_window)
    )
    return flagged.where("is_hidden").select("user_id", "item_id", "actual")


def join_scores_to_actuals(holdout: DataFrame, scores: DataFrame) -> DataFrame:
    """Left-join the output of ``hold_out_latest_films`` to that of ``compute_neighbor_scores``."""
    return (
        holdout.withColumnRenamed("user_id", "target_id")
        .join(scores, ["target_id", "item_id"], "left")
        .withColumns(
            {"score": round_score("score"), "n_ratings": zeroifnull("n_ratings")}
        )
    )
