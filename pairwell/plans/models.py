"""Model training and inference jobs. Jobs with a holdout set write a ``report`` comparing the model to a baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairwell.learning.affinity import (
    fit_affinity,
    held_out_hit_rates,
    join_held_out_items,
)
from pairwell.learning.biases import fit_biases
from pairwell.learning.cells import (
    hold_out_latest,
    build_purchase_interactions,
    build_rating_interactions,
)
from pairwell.learning.embeddings import embed_products
from pairwell.learning.hybrid_ranker import (
    fit_ranker,
    hybrid_candidates,
    rank_candidates,
    ranking_report,
    with_labels,
)
from pairwell.learning.rating_model import (
    RatingModel,
    fit_rating_model,
    prediction_errors,
)
from pairwell.learning.segments import assign_segments, fit_segments
from pairwell.operators.evaluation import hold_out_latest_films
from pairwell.operators.popularity import MIN_COUNT, with_titles
from pairwell.operators.together import BasketCounts
from pairwell.plans.inputs import (
    read_all_baskets,
    read_clean_lines,
    read_history,
    read_targets,
)
from pairwell.sources.sinks import new_version, write_table
from pairwell.sources.tables import read_table
from pairwell.tasks import repartition_by_key
from pairwell.workspace import materialize, resolve_output_folder


def rating_biases(
    spark: SparkSession, data_dir: str, *, iterations: int = 10
) -> DataFrame:
    """Estimate the rating bias of each user and each film."""
    return fit_biases(
        _materialize_rating_cells(spark, data_dir), iterations
    ).baselines()


def predict_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Fit a model and predict each user's held-out latest rating. Writes ``model``, ``predictions`` and ``report``."""
    output = resolve_output_folder(spark, output_dir)
    split = hold_out_latest(
        build_rating_interactions(read_table(spark, data_dir, "ratings"))
    )
    training = split.where("NOT held_out")
    with new_version(spark, output, "model") as model_dir:
        fit_rating_model(training, seed=seed).save(model_dir)
    model = RatingModel.load(spark, model_dir)
    held_out = split.where("held_out").select(
        "user_id", "item_id", col("rating").alias("actual")
    )
    predictions = write_table(model.predict(held_out), output, "predictions")
    write_table(
        prediction_errors(predictions, training, model.global_mean), output, "report"
    )
    return predictions


def learned_film_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 10
) -> DataFrame:
    """Recommend unrated films to every user based on item co-occurrence. Writes ``model``, ``lists`` and ``report``."""
    return _train_and_recommend(
        build_rating_interactions(read_table(spark, data_dir, "ratings")),
        resolve_output_folder(spark, output_dir),
        count,
    )


def learned_taste_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 10
) -> DataFrame:
    """Recommend unrated films from ``taste_ratings``, a dataset driven by user preference rather than popularity.

    Writes ``model``, ``lists`` and a ``report`` comparing personalized recommendations to a popularity baseline.
    """
    interactions = build_rating_interactions(
        read_table(spark, data_dir, "taste_ratings")
    )
    return _train_and_recommend(
        interactions, resolve_output_folder(spark, output_dir), count
    )


def learned_product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = 10
) -> DataFrame:
    """Recommend new products to every customer from purchase history. Writes ``model``, ``lists`` and ``report``."""
    recommendations = _train_and_recommend(
        build_purchase_interactions(read_clean_lines(spark, data_dir)),
        resolve_output_folder(spark, output_dir),
        count,
    )
    return recommendations.toDF("customer_id", "held_out_code", "codes")


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    n_segments: int = 8,
    seed: int = 42
) -> DataFrame:
    """Cluster users with similar ratings into segments that serve as coarse neighborhoods.

    Writes ``user_segments`` and ``segment_centres``, the centroids for assigning new users to a segment.
    """
    output = resolve_output_folder(spark, output_dir)
    interactions = _materialize_rating_cells(spark, data_dir)
    centroids = fit_segments(interactions, n_segments, seed=seed)
    write_table(centroids.frame, output, "segment_centres")
    segments = assign_segments(
        repartition_by_key(interactions, "user_id", interactions.count()), centroids
    )
    return write_table(segments, output, "user_segments")


def product_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dimensions: int = 32,
    min_baskets: int = 5
) -> DataFrame:
    """Learn product embeddings that place co-purchased products close together. Writes ``product_embeddings``."""
    embeddings = embed_products(
        BasketCounts.of(read_all_baskets(spark, data_dir)), dimensions, min_baskets
    )
    return write_table(
        embeddings, resolve_output_folder(spark, output_dir), "product_embeddings"
    )


def learned_hybrid_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    count: int = 10
) -> DataFrame:
    """Rank unseen films from the user-based and item-based recommenders into one list per target user.

    The ranker is trained by holding out the targets' latest films. Writes ``model``, ``report`` and ``ranked_lists``.
    """
    output = resolve_output_folder(spark, output_dir)
    history = read_history(spark, data_dir, min_count)
    targets = read_targets(spark, data_dir)
    held_out = materialize(hold_out_latest_films(history.ratings, targets))
    labeled_candidates = materialize(
        with_labels(hybrid_candidates(history.without(held_out), targets), held_out)
    )

    ranker = fit_ranker(labeled_candidates)
    if ranker is not None:
        with new_version(spark, output, "model") as model_dir:
            ranker.save(model_dir)
    write_table(ranking_report(labeled_candidates, count), output, "report")

    ranked = with_titles(
        rank_candidates(hybrid_candidates(history, targets), ranker, count),
        history.films,
    )
    recommendations = ranked.select(
        "target_id", "rank", "item_id", "title", "source", "score"
    )
    return write_table(recommendations, output, "ranked_lists")


def _materialize_rating_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_rating_interactions(read_table(spark, data_dir, "ratings")).drop("at")
    )


def _train_and_recommend(interactions: DataFrame, output: str, count: int) -> DataFrame:
    split = hold_out_latest(interactions)
    training = split.where("NOT held_out").select("user_id", "item_id")
    model = fit_affinity(training)
    with new_version(interactions.sparkSession, output, "model") as model_dir:
        model.save(model_dir)
    recommendations = write_table(
        join_held_out_items(split, model.recommend(training, count)), output, "lists"
    )
    write_table(
        held_out_hit_rates(model, training, recommendations, count), output, "report"
    )
    return recommendations
