"""Rating counts per title, used to exclude rare titles from the rating matrices.

Popularity is measured per title, so films with the same title are combined. It is the row count of the catalogue
left-joined with the ratings, where an unrated film has one row. Ratings are pre-aggregated by film, which avoids
the row-level join and reduces a hot key to one row per task before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    zeroifnull,
)

from pairwell.functions.missing import nan_to_null
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.profiling import find_rows_occurring_once

# A title with this many rows or fewer is rare.
MIN_COUNT = 1000

# A Theta sketch keeps the 2^13 smallest hashes: exact up to that many distinct users, then within about 1%.
# Unlike HyperLogLog, it gives an estimate that is independent of row order and partitioning.
HLL_PRECISION_BITS = 13


def count_by_film(ratings: DataFrame) -> DataFrame:
    """Count the rows, non-missing ratings and non-null timestamps for each film."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_rows"),
        count(nan_to_null("rating")).alias("n_ratings"),
        count("rated_at").alias("n_times"),
    )


def with_title_ids(movies: DataFrame) -> DataFrame:
    """Return ``(item_id, title, title_id)`` for films with a title, with ``title_id`` as in ``title_counts``."""
    title_ids = movies.groupBy("title").agg(F.min("item_id").alias("title_id"))
    return movies.join(title_ids, "title").select("item_id", "title", "title_id")


def title_counts(
    movies: DataFrame, film_counts: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Aggregate counts per non-null title. ``title_id``, its smallest film id, is a surrogate key for shuffles."""
    return (
        _join_film_counts(movies, film_counts)
        .groupBy("title")
        .agg(
            F.min("item_id").alias("title_id"),
            count("*").alias("n_films"),
            F.sum(_joined_row_count()).alias("title_rows"),
            F.sum(zeroifnull("n_ratings")).alias("title_ratings"),
        )
        .withColumn("is_rare", col("title_rows") <= min_count)
    )


def flag_rare_films(
    movies: DataFrame, film_counts: DataFrame, min_count: int = MIN_COUNT
) -> Lookup:
    """Add per-film counts and ``title_counts`` to the catalogue. Films with a null title are never flagged as rare."""
    films = movies.join(film_counts, "item_id", "left").select(
        *movies.columns,
        zeroifnull("n_rows").alias("film_rows"),
        zeroifnull("n_ratings").alias("film_ratings")
    )
    titles = title_counts(movies, film_counts, min_count)
    return Lookup.of(films.join(titles, "title", "left").fillna({"is_rare": False}))


def count_non_null_by_title(
    movies: DataFrame, film_counts: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count each column's non-missing values per title, and flag titles with more than ``min_count`` ratings."""
    return (
        _join_film_counts(movies, film_counts)
        .groupBy("title")
        .agg(
            F.sum(_joined_row_count()).alias("n_item_id"),
            F.sum(when(isnotnull("genres"), _joined_row_count()).otherwise(0)).alias(
                "n_genres"
            ),
            F.sum(zeroifnull("n_rows")).alias("n_user_id"),
            F.sum(zeroifnull("n_ratings")).alias("n_rating"),
            F.sum(zeroifnull("n_times")).alias("n_rated_at"),
        )
        .withColumn("is_popular", col("n_rating") > min_count)
    )


def estimate_title_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each title's rating row count and approximate distinct user count. Only sketches are shuffled."""
    sketches = ratings.groupBy("item_id").agg(
        count("*").alias("n_rows"),
        theta_sketch_agg("user_id", HLL_PRECISION_BITS).alias("raters"),
    )
    estimate = theta_sketch_estimate(theta_union_agg("raters", HLL_PRECISION_BITS))
    return (
        _join_film_counts(movies, sketches)
        .groupBy("title")
        .agg(
            F.sum(zeroifnull("n_rows")).alias("n_rows"),
            zeroifnull(estimate).alias("audience_estimate"),
        )
    )


def join_film_ratings(ratings: DataFrame, films: Lookup) -> DataFrame:
    """Left-join ``films`` with their ratings, as an inner join plus the unrated films to avoid shuffling ratings."""
    catalogue_cols = ("item_id", "title", "genres")
    rated = join_lookup(ratings, films.select(*catalogue_cols), "item_id").select(
        *catalogue_cols, "user_id", nan_to_null("rating").alias("rating"), "rated_at"
    )
    unrated = films.frame.where(col("film_rows") == 0).select(*catalogue_cols)
    return rated.unionByName(unrated, allowMissingColumns=True)


def diff_popularity_filters(
    ratings: DataFrame, films: Lookup, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return rows that occur exactly once across two filters: "not rare" and "over ``min_count`` non-missing ratings".

    Rows of a film that passes both occur at least twice, so only films on which the filters disagree are compared.
    """
    is_not_rare = ~col("is_rare")
    has_enough_ratings = isnotnull("title") & (col("title_ratings") > min_count)
    return find_rows_occurring_once(
        join_film_ratings(ratings, films.where(is_not_rare & ~has_enough_ratings)),
        join_film_ratings(ratings, films.where(has_enough_ratings & ~is_not_rare)),
    )


def with_titles(df: DataFrame, films: Lookup) -> DataFrame:
    """Add ``title`` by joining on ``item_id``. Rows for films missing from the catalogue are dropped."""
    return join_lookup(df, films.select("item_id", "title"), "item_id")


def _join_film_counts(movies: DataFrame, film_counts: DataFrame) -> DataFrame:
    return movies.where(isnotnull("title")).join(film_counts, "item_id", "left")


def _joined_row_count() -> Column:
    return coalesce("n_rows", lit(1))
