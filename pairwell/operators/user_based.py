"""User-based collaborative filtering: recommend films that a target user's neighbors rated highly.

A film's score is the arithmetic mean of correlation times rating over all of the neighbors' ratings of it.
Rarely rated films are included.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from pairwell.functions.scores import reaches, round_score
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.operators.popularity import with_titles
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import RatingHistory, mean_rating

# Minimum score for a film to be recommended, and the default number of films per recommender.
MIN_SCORE = 3.5
DEFAULT_TOP_K = 5


def compute_neighbor_scores(history: RatingHistory, neighbors: DataFrame) -> DataFrame:
    """Return ``(target_id, item_id, score, n_ratings)`` for each film rated by a neighbor. Scores are not rounded."""
    neighbor_ratings = neighbors.join(
        disable_broadcast(history.tallies_by_user), "user_id"
    )
    return neighbor_ratings.groupBy("target_id", "item_id").agg(
        (F.sum(col("correlation") * col("rating_sum")) / F.sum("n_ratings")).alias(
            "score"
        ),
        F.sum("n_ratings").alias("n_ratings"),
    )


def filter_by_min_score(scores: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Keep rows that meet the ``min_score`` threshold and round their scores."""
    return scores.where(reaches(col("score"), min_score)).withColumn(
        "score", round_score("score")
    )


def user_based_lists(
    history: RatingHistory,
    neighbors: DataFrame,
    count: int = DEFAULT_TOP_K,
    min_score: float = MIN_SCORE,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Return each target user's top catalog films, omitting the ``(target_id, item_id)`` pairs in ``exclude``."""
    scores = filter_by_min_score(compute_neighbor_scores(history, neighbors), min_score)
    if exclude is not None:
        scores = scores.join(exclude, ["target_id", "item_id"], "left_anti")
    top_films = top_k(
        with_titles(scores, history.films),
        ["target_id"],
        [desc("score"), "item_id"],
        count,
    )
    return top_films.select(
        "target_id", "rank", "item_id", "title", "score", "n_ratings"
    )


def find_top_contributors(
    history: RatingHistory, neighbors: DataFrame, recommendations: Lookup, count: int
) -> DataFrame:
    """Return the top ``count`` neighbors per recommendation, ranked by correlation times mean rating of the film."""
    rating_totals = history.totals_of(recommendations, "item_id").where(
        col("n_ratings") > 0
    )
    neighbor_ratings = neighbors.join(
        disable_broadcast(rating_totals), "user_id"
    ).withColumn("rating", mean_rating())
    contributions = join_lookup(
        neighbor_ratings,
        recommendations.select("target_id", "item_id", "title", "score"),
        ["target_id", "item_id"],
    )
    weighted_rating = round_score(col("correlation") * col("rating"))
    return top_k(
        contributions,
        ["target_id", "item_id"],
        [weighted_rating.desc(), "user_id"],
        count,
    ).select(
        "target_id",
        "item_id",
        "title",
        "score",
        "rank",
        col("user_id").alias("neighbor_id"),
        round_score("correlation").alias("correlation"),
        "rating",
        weighted_rating.alias("weighted_rating"),
    )
