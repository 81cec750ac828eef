"""Sparse rating matrices with one row per non-empty cell, holding the user's mean rating.

They are built from partial aggregates, ``(user_id, item_id, n_rows, n_ratings, rating_sum)``, which can be
summed over any grouping. Aggregates with one row per user and film are called totals.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    try_divide,
    zeroifnull,
)

from pairwell.functions.missing import is_present, nan_to_null
from pairwell.operators.lookup import Lookup, bloom_filter_join, join_lookup
from pairwell.operators.popularity import MIN_COUNT, flag_rare_films
from pairwell.operators.profiling import aggregate_rows
from pairwell.tasks import ROWS_PER_TASK, compute_partition_count
from pairwell.workspace import held_on_disk, materialize

CELL_KEY = ["user_id", "item_id"]
AGGREGATE_COLUMNS = ("n_rows", "n_ratings", "rating_sum")


def to_rating_aggregates(ratings: DataFrame) -> DataFrame:
    """Convert each rating row to a single-row partial aggregate."""
    return ratings.withColumns(
        {
            "n_rows": lit(1),
            "n_ratings": is_present(ratings, "rating").cast("int"),
            "rating_sum": nan_to_null("rating"),
        }
    ).drop("rating")


def sum_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Sum the partial aggregates, grouped by ``keys``."""
    return aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS)
    )


def rating_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings by user and film, so even the most active user has at most one row per film."""
    return sum_aggregates(to_rating_aggregates(ratings), *CELL_KEY)


def mean_rating() -> Column:
    """Return the mean rating of an aggregate, or null if it has no ratings."""
    return try_divide("rating_sum", "n_ratings")


def filter_common_title_aggregates(aggregates: DataFrame, films: Lookup) -> DataFrame:
    """Keep the aggregates that contribute to the user-title matrix, and add their ``title_id``."""
    common_films = films.where(~col("is_rare") & isnotnull("title_id")).select(
        "item_id", "title_id"
    )
    return join_lookup(aggregates.where(col("n_ratings") > 0), common_films, "item_id")


def title_matrix(aggregates: DataFrame, films: Lookup) -> DataFrame:
    """Build the user-title matrix, ``(user_id, title_id, rating)``, excluding rare titles."""
    cells = sum_aggregates(
        filter_common_title_aggregates(aggregates, films), "user_id", "title_id"
    )
    return cells.select("user_id", "title_id", mean_rating().alias("rating"))


def title_matrix_from_totals(totals: DataFrame, films: Lookup) -> DataFrame:
    """Build the ``title_matrix`` from totals. Only films that share a title need further aggregation."""
    has_shared_title = col("n_films") > 1
    unique_title_totals = filter_common_title_aggregates(
        totals, films.where(~has_shared_title)
    )
    shared_title_cells = title_matrix(totals, films.where(has_shared_title))
    return shared_title_cells.union(
        unique_title_totals.select("user_id", "title_id", mean_rating().alias("rating"))
    )


def with_title_text(matrix: DataFrame, films: Lookup) -> DataFrame:
    """Return the user-title matrix as ``(user_id, title, rating)``."""
    titles = films.where(~col("is_rare")).select(
        col("item_id").alias("title_id"), "title"
    )
    return join_lookup(matrix, titles, "title_id").select("user_id", "title", "rating")


def filter_common_films(df: DataFrame, films: Lookup) -> DataFrame:
    """Keep the rows for catalogue films whose title is not rare."""
    return join_lookup(
        df, films.where(~col("is_rare")).select("item_id"), "item_id"
    ).select(df.columns)


def film_matrix(totals: DataFrame, films: Lookup) -> DataFrame:
    """Build ``(user_id, item_id, rating)`` for non-rare films, preserving any extra columns of ``totals``."""
    return _compute_mean_ratings(filter_common_films(totals, films))


def compute_matrix_sizes(
    aggregates: DataFrame, films: Lookup, min_counts: tuple[int, ...]
) -> DataFrame:
    """Compute the size and density of the user-title matrix at each threshold.

    ``films`` must have been flagged as rare using the lowest threshold.
    """

    def count_by_threshold(df: DataFrame, key: str) -> DataFrame:
        count_exprs = (
            count_if(col("title_rows") > threshold).alias(f"over_{threshold}")
            for threshold in min_counts
        )
        return aggregate_rows(
            df.groupBy(key).agg(*count_exprs),
            [
                {
                    "min_count": lit(threshold).cast("long"),
                    "n_keys": count_if(col(f"over_{threshold}") > 0),
                    "n_rows": zeroifnull(F.sum(f"over_{threshold}")),
                }
                for threshold in min_counts
            ],
        )

    eligible_films = films.where(~col("is_rare") & (col("title_ratings") > 0)).select(
        "item_id", "title_id", "title_rows"
    )
    rated = join_lookup(
        aggregates.where(col("n_ratings") > 0), eligible_films, "item_id"
    )
    cells = rated.select("user_id", "title_id", "title_rows").distinct()
    user_stats = count_by_threshold(cells, "user_id").toDF(
        "min_count", "n_users", "n_cells"
    )
    title_stats = count_by_threshold(eligible_films.frame, "title_id").select(
        "min_count", col("n_keys").alias("n_titles")
    )
    density = try_divide("n_cells", col("n_titles").cast("double") * col("n_users"))
    return title_stats.join(user_stats, "min_count").withColumn("density", density)


@dataclass(frozen=True)
class RatingHistory:
    """The catalogue and ratings used as input by every film recommender.

    Unless the history is persisted with ``held``, no data on the scale of the ratings is stored, and each view
    filters its rows before shuffling them.
    """

    movies: DataFrame
    ratings: DataFrame
    min_count: int = MIN_COUNT
    is_held: bool = False

    @contextmanager
    def held(self) -> Iterator["RatingHistory"]:
        """Yield a persisted history so that multiple passes over all users reuse one shuffle of the ratings.

        The totals stay on executor disks until the block exits. Materialize any results before then.
        """
        history = replace(self, is_held=True)
        with held_on_disk(history.totals):
            yield history

    def without(self, excluded: DataFrame | Lookup) -> "RatingHistory":
        """Return a copy of the history without the ratings for the ``(user_id, item_id)`` pairs in ``excluded``."""
        pairs = (
            excluded.select(*CELL_KEY)
            if isinstance(excluded, Lookup)
            else Lookup.of(excluded.select(CELL_KEY))
        )
        if pairs.fits_broadcast():
            return replace(
                self, ratings=self.ratings.join(pairs.side(), CELL_KEY, "left_anti")
            )
        return replace(
            self, ratings=bloom_filter_join(self.ratings, pairs.frame, "left_anti")
        )

    @cached_property
    def films(self) -> Lookup:
        """The catalogue, with popularity computed from these ratings."""
        return flag_rare_films(
            self.movies,
            sum_aggregates(to_rating_aggregates(self.ratings), "item_id"),
            self.min_count,
        )

    @cached_property
    def n_tasks(self) -> int:
        """The partition count for views partitioned by user."""
        n_rows = self.films.frame.agg(zeroifnull(F.sum("film_rows"))).first()[0]
        return compute_partition_count(self.ratings.sparkSession, n_rows, ROWS_PER_TASK)

    @property
    def totals(self) -> DataFrame:
        """One aggregate per user and film, partitioned by user if the history is persisted."""
        return rating_totals(
            self.ratings.repartition(self.n_tasks, "user_id")
            if self.is_held
            else self.ratings
        )

    def totals_of(self, lookup: Lookup, join_key: str) -> DataFrame:
        """Return the totals for the users or films in ``lookup``."""
        if self.is_held:
            return join_lookup(
                self.totals, lookup.select(join_key), join_key, "left_semi"
            )
        return rating_totals(
            join_lookup(self.ratings, lookup.select(join_key), join_key, "left_semi")
        )

    @cached_property
    def tallies_by_user(self) -> DataFrame:
        """Non-missing ratings as aggregates, partitioned by user. All per-user work in a query reuses this shuffle."""
        if self.is_held:
            return self.totals.where(col("n_ratings") > 0)
        non_missing = self.ratings.where(is_present(self.ratings, "rating")).select(
            *CELL_KEY, "rating"
        )
        return to_rating_aggregates(non_missing.repartition(self.n_tasks, "user_id"))

    @property
    def by_user(self) -> DataFrame:
        """The totals of the non-missing ratings, partitioned by user."""
        return (
            self.tallies_by_user
            if self.is_held
            else sum_aggregates(self.tallies_by_user, *CELL_KEY)
        )

    def by_title(self) -> DataFrame:
        """Return the user-title matrix, partitioned by user."""
        if self.is_held:
            return title_matrix_from_totals(self.by_user, self.films)
        return title_matrix(self.tallies_by_user, self.films)

    def by_film(self) -> DataFrame:
        """Return the user-film matrix, partitioned by user."""
        if self.is_held:
            return film_matrix(self.by_user, self.films)
        common_film_ratings = filter_common_films(self.ratings, self.films)
        return _compute_mean_ratings(
            rating_totals(common_film_ratings.repartition(self.n_tasks, "user_id"))
        )

    def shared_by_film(self) -> DataFrame:
        """Return ``by_film``, reusing the shuffle from a join of ``tallies_by_user`` on ``user_id``.

        That join drops null join keys before the shuffle, so if any ``user_id`` is null the matrix needs its own.
        """
        if self.is_held or self.ratings.where(isnull("user_id")).count():
            return self.by_film()
        return film_matrix(self.by_user.where(isnotnull("user_id")), self.films)

    def seen_by(self, targets: Lookup) -> DataFrame:
        """Return ``(target_id, item_id)`` for every film a target user has a row for, even with a missing rating."""
        return materialize(
            self.totals_of(targets, "user_id").select(
                col("user_id").alias("target_id"), "item_id"
            )
        )


def _compute_mean_ratings(totals: DataFrame) -> DataFrame:
    return (
        totals.where(col("n_ratings") > 0)
        .withColumn("rating", mean_rating())
        .drop(*AGGREGATE_COLUMNS)
    )
