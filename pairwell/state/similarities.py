"""The stored film similarity table and the aggregates needed to update it incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pairwell.operators.film_similarity import (
    merge_moments,
    film_moments,
    top_similar_films,
)
from pairwell.operators.lookup import Lookup, bloom_filter_join, join_lookup
from pairwell.operators.popularity import flag_rare_films
from pairwell.operators.profiling import find_rows_occurring_once
from pairwell.operators.rating_matrix import (
    CELL_KEY,
    sum_aggregates,
    film_matrix,
    rating_totals,
)
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.sources.store import Table, TableStore
from pairwell.tasks import repartition_by_key
from pairwell.workspace import materialize

AGGREGATE_SCHEMA = "n_rows bigint, n_ratings bigint, rating_sum double"
RATING_TOTALS = Table(
    "rating_totals",
    f"user_id bigint, item_id bigint, {AGGREGATE_SCHEMA}",
    keys=tuple(CELL_KEY),
)
FILM_AGGREGATES = Table("film_tallies", f"item_id bigint, {AGGREGATE_SCHEMA}")
FILM_RARITY_FLAGS = Table("film_verdicts", "item_id bigint, is_rare boolean")
FILM_MOMENTS = Table(
    "film_moments",
    "a bigint, b bigint, n_common bigint, sum_x double, sum_y double, sum_xx double, sum_yy double, sum_xy double",
)
SIMILARITIES = Table(
    "item_similarities",
    "seed_item_id bigint, rank bigint, item_id bigint, n_common bigint, correlation double, previous_rank bigint",
)


def initialize_similarities(
    store: TableStore, movies: DataFrame, ratings: DataFrame, min_count: int
) -> None:
    """Build and store the similarities and their supporting tables from the full ``ratings`` history."""
    totals = store.replace(
        RATING_TOTALS,
        rating_totals(repartition_by_key(ratings, "user_id", ratings.count())),
    )
    films = _update_film_counts(store, movies, totals, min_count)
    _publish_similarities(store, films, film_moments(film_matrix(totals, films)))


def merge_ratings(
    store: TableStore, movies: DataFrame, ratings: DataFrame, min_count: int
) -> None:
    """Merge new ``ratings`` incrementally, with the same result as a full recompute.

    A cell changes if it receives a rating, or if its film is added to or removed from the matrix. Only the
    product terms involving a changed cell are subtracted from the stored moments and recomputed.
    """
    old_totals = store.read(RATING_TOTALS)
    old_films = Lookup.of(store.read(FILM_RARITY_FLAGS))
    batch_totals = materialize(rating_totals(ratings))
    films = _update_film_counts(store, movies, batch_totals, min_count)
    matched_totals = bloom_filter_join(
        old_totals, batch_totals.select(CELL_KEY), "left_semi"
    )
    merged = store.add(
        RATING_TOTALS,
        sum_aggregates(matched_totals.unionByName(batch_totals), *CELL_KEY),
    )

    reclassified = join_lookup(
        old_totals, _find_reclassified_films(old_films, films), "item_id", "left_semi"
    )
    active_flag = lit(False).alias("passive")
    changed = materialize(
        reclassified.unionByName(merged).select(*CELL_KEY, active_flag).distinct()
    )
    affected = bloom_filter_join(
        old_totals, changed.select("user_id"), "left_semi"
    ).join(changed, CELL_KEY, "left")
    before = materialize(affected.fillna({"passive": True}))
    after = before.join(merged, CELL_KEY, "left_anti").unionByName(
        merged.select("*", active_flag)
    )

    added = film_moments(film_matrix(after, films))
    removed = film_moments(film_matrix(before, old_films))
    _publish_similarities(
        store, films, merge_moments(store.read(FILM_MOMENTS), added, minus=removed)
    )


def _update_film_counts(
    store: TableStore, movies: DataFrame, new_totals: DataFrame, min_count: int
) -> Lookup:
    aggregates = sum_aggregates(
        store.read(FILM_AGGREGATES).unionByName(new_totals.drop("user_id")), "item_id"
    )
    return flag_rare_films(
        movies, store.replace(FILM_AGGREGATES, aggregates), min_count
    )


def _find_reclassified_films(before: Lookup, after: Lookup) -> Lookup:
    common_film_ids = (
        films.frame.where(~col("is_rare")).select("item_id")
        for films in (before, after)
    )
    return Lookup.of(find_rows_occurring_once(*common_film_ids))


def _publish_similarities(store: TableStore, films: Lookup, moments: DataFrame) -> None:
    similarities = top_similar_films(
        store.replace(FILM_MOMENTS, moments), DEFAULT_TOP_K
    )
    baseline = similarities if store.is_new else store.read(SIMILARITIES)
    previous_ranks = baseline.select(
        "seed_item_id", "item_id", col("rank").alias("previous_rank")
    )
    store.replace(
        SIMILARITIES,
        similarities.join(previous_ranks, ["seed_item_id", "item_id"], "left"),
    )
    store.replace(FILM_RARITY_FLAGS, films.frame)
