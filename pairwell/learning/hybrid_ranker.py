"""Learning how to merge the two recommenders' candidates into one list.

The targets' latest films are hidden, and both recommenders offer candidates from what remains. A logistic
regression then learns which signals mark a film that the user really went on to like.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, isnotnull, lit, log1p, when

from pairwell.operators.film_similarity import seed_correlations
from pairwell.operators.item_based import get_seed_items
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.neighbors import find_similar_users
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.operators.user_based import filter_by_min_score, compute_neighbor_scores
from pairwell.tasks import assign_shard

LIKED_RATING = 4.0
FEATURE_COLUMNS = [
    "from_users",
    "user_score",
    "user_evidence",
    "from_items",
    "correlation",
    "item_evidence",
]
CANDIDATE_KEY = ["target_id", "item_id"]


def hybrid_candidates(history: RatingHistory, targets: Lookup) -> DataFrame:
    """Every unseen catalogue film that either recommender can offer a target, with its ``SIGNALS``."""
    # The search for neighbours drops rows without a film. With the same filter, the scores share its shuffle.
    scores = compute_neighbor_scores(
        history, find_similar_users(history, targets)
    ).where(isnotnull("item_id"))
    by_users = filter_by_min_score(scores).select(
        *CANDIDATE_KEY,
        lit(1.0).alias("from_users"),
        col("score").alias("user_score"),
        log1p("n_ratings").alias("user_evidence"),
    )
    seeds = Lookup.of(get_seed_items(history.ratings, targets))
    correlated = seed_correlations(history, seeds).join(seeds.frame, "seed_item_id")
    by_items = correlated.select(
        *CANDIDATE_KEY,
        lit(1.0).alias("from_items"),
        "correlation",
        log1p("n_common").alias("item_evidence"),
    )
    unseen = by_users.join(by_items, CANDIDATE_KEY, "full").join(
        history.seen_by(targets), CANDIDATE_KEY, "left_anti"
    )
    return join_lookup(
        unseen.fillna(0.0, FEATURE_COLUMNS),
        history.films.select("item_id"),
        "item_id",
        "left_semi",
    )


def with_labels(candidates: DataFrame, hidden: DataFrame) -> DataFrame:
    """Label a candidate 1 if it is one of the target's ``latest_films`` and they liked it, else 0."""
    liked = (
        hidden.where(col("actual") >= LIKED_RATING)
        .select("user_id", "item_id", lit(1.0))
        .toDF(*CANDIDATE_KEY, "label")
    )
    return candidates.join(liked, CANDIDATE_KEY, "left").fillna({"label": 0.0})


def fit_ranker(labelled: DataFrame) -> PipelineModel | None:
    """Fit on stored, labelled candidates; None unless they hold both labels."""
    if labelled.select("label").distinct().count() < 2:
        return None
    # With so few signals, reweighted least squares needs far fewer passes than gradient descent.
    logistic = GeneralizedLinearRegression(
        family="binomial", regParam=1e-4, maxIter=10, tol=1e-3
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features"),
            logistic,
        ]
    ).fit(labelled)


def rank_candidates(
    candidates: DataFrame, ranker: PipelineModel | None, count: int
) -> DataFrame:
    """Each target's best candidates with ``rank``, ``source`` and, as ``score``, the chance of being liked.

    Without a ranker, the score is the mean of both recommenders' figures, each scaled to at most 1.
    """
    if ranker is None:
        scored = candidates.withColumn(
            "score", (col("user_score") / 5 + col("correlation")) / 2
        )
    else:
        scored = ranker.transform(candidates).select(
            *candidates.columns, col("prediction").alias("score")
        )
    return top_k(scored, ["target_id"], [desc("score"), "item_id"], count).withColumn(
        "source", _candidate_source()
    )


def ranking_report(labelled: DataFrame, count: int) -> DataFrame:
    """How many liked films the learned and the unlearned order list. Each half of the targets tests the other's fit."""
    first, second = (
        labelled.where(assign_shard("target_id", 2) == half) for half in (0, 1)
    )
    learned = rank_candidates(first, fit_ranker(second), count).union(
        rank_candidates(second, fit_ranker(first), count)
    )

    def hits(order: str, lists: DataFrame) -> DataFrame:
        n_hits = count_if(col("label") == 1)
        return lists.agg(
            lit(order).alias("order"),
            F.count("*").alias("n_listed"),
            n_hits.alias("n_hits"),
        )

    return hits("learned", learned).union(
        hits("unlearned", rank_candidates(labelled, None, count))
    )


def _candidate_source() -> Column:
    return (
        when(col("from_items") == 0, "user_based")
        .when(col("from_users") == 0, "item_based")
        .otherwise("both")
    )
