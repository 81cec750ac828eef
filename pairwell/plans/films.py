"""Jobs for hybrid (user-based and item-based) film recommendations and fallback recommendations by genre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairwell.operators.evaluation import coverage
from pairwell.operators.genres import genre_lists
from pairwell.operators.hybrid import hybrid_lists, unseen_hybrid_lists
from pairwell.operators.neighbors import get_target_ids
from pairwell.operators.popularity import MIN_COUNT
from pairwell.operators.ranking import sample_keys
from pairwell.operators.rating_matrix import (
    RatingHistory,
    filter_common_title_aggregates,
    to_rating_aggregates,
)
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.plans.ingest import with_deliveries
from pairwell.plans.inputs import read_film_tables, read_history, read_targets
from pairwell.plans.ratings import write_title_matrix
from pairwell.sources.sinks import export_csv, export_parquet, write_table
from pairwell.workspace import resolve_output_folder


def film_recommender_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    movie_folder: str | None = None,
    rating_folder: str | None = None,
    targets: tuple[int, ...] = (),
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Run the film pipeline end to end, from incoming CSV files and existing tables to hybrid recommendations.

    Recommends for ``targets``, defaulting to the ``target_users`` table. Writes the ingested and the
    rejected records, ``catalogue``, ``rare_titles``, ``common_titles``, ``title_matrix``, ``film_matrix``
    and ``recommendations``. The job is idempotent: each step overwrites its table and depends only on
    the inputs, so rerunning it recovers from an interrupted run.
    """
    output = resolve_output_folder(spark, output_dir)
    target_users = read_targets(spark, data_dir, targets)
    history = RatingHistory(
        *with_deliveries(spark, data_dir, output, movie_folder, rating_folder),
        min_count,
    )
    with history.held() as cached_history:
        write_title_matrix(cached_history.by_title(), cached_history.films, output)
        write_table(cached_history.by_film(), output, "film_matrix")
        return write_table(
            hybrid_lists(cached_history, target_users), output, "recommendations"
        )


def recommend_hybrid(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
    targets: tuple[int, ...] = (),
) -> DataFrame:
    """Recommend ``count`` user-based and ``count`` item-based films per target user. Writes ``recommendations``."""
    recommendations = hybrid_lists(
        read_history(spark, data_dir, min_count),
        read_targets(spark, data_dir, targets),
        count=count,
    )
    return write_table(
        recommendations, resolve_output_folder(spark, output_dir), "recommendations"
    )


def recommend_for_sampled_users(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    n_users: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Generate hybrid recommendations for a random sample of users in the rating matrix, as an unbiased spot check."""
    history = read_history(spark, data_dir, min_count)
    sampled_users = sample_keys(
        filter_common_title_aggregates(
            to_rating_aggregates(history.ratings), history.films
        ),
        "user_id",
        n_users,
        seed,
    )
    return hybrid_lists(history, get_target_ids(sampled_users))


def recommend_hybrid_unseen(
    spark: SparkSession,
    data_dir: str,
    *,
    min_count: int = MIN_COUNT,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Generate deduplicated hybrid recommendations for each target user, excluding films they have already rated."""
    return unseen_hybrid_lists(
        read_history(spark, data_dir, min_count),
        read_targets(spark, data_dir),
        count=count,
    )


def recommend_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend unseen films from each user's preferred genres, including films with few or no ratings.

    Writes ``genre_lists``.
    """
    recommendations = genre_lists(*read_film_tables(spark, data_dir), count)
    return write_table(
        recommendations, resolve_output_folder(spark, output_dir), "genre_lists"
    )


def export_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Publish the hybrid lists as ``recommendations`` (Parquet) and ``recommendations_csv``, and read both back.

    Both are plain folders that any reader can open. Exporting again replaces them.
    """
    output = resolve_output_folder(spark, output_dir)
    recommendations = hybrid_lists(
        read_history(spark, data_dir, min_count), read_targets(spark, data_dir)
    )
    from_parquet = export_parquet(recommendations, output, "recommendations")
    from_csv = export_csv(from_parquet, output, "recommendations_csv")
    return from_parquet.select(lit("parquet").alias("file_format"), "*").union(
        from_csv.select(lit("csv"), "*")
    )


def target_coverage(
    spark: SparkSession, data_dir: str, *, min_count: int = MIN_COUNT
) -> DataFrame:
    """Report both recommenders' per-stage counts for each target user, to diagnose short or empty results."""
    return coverage(
        read_history(spark, data_dir, min_count), read_targets(spark, data_dir)
    )
