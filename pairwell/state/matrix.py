"""The stored user-by-title matrix. Cells of rare titles are staged separately until the title becomes common."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.popularity import title_counts
from pairwell.operators.rating_matrix import (
    AGGREGATE_COLUMNS,
    mean_rating,
    to_rating_aggregates,
)
from pairwell.sources.store import Table, TableStore
from pairwell.tasks import repartition_by_key
from pairwell.workspace import materialize

MATRIX = Table(
    "title_matrix",
    "user_id bigint, title_id bigint, title string, rating double, n_ratings bigint",
    keys=("user_id", "title_id"),
)
PENDING_CELLS = Table(
    "waiting_cells",
    "user_id bigint, title_id bigint, rating double, n_ratings bigint",
    keys=("title_id", "user_id"),
)
FILM_COUNTS = Table(
    "film_counts", "item_id bigint, n_rows bigint, n_ratings bigint", keys=("item_id",)
)
TITLE_COUNTS = Table(
    "title_counts", "title_id bigint, title string, title_rows bigint, is_rare boolean"
)


def compute_running_aggregates(ratings: DataFrame, titled: Lookup) -> DataFrame:
    """Aggregate ratings per film and per (user, title) in a single aggregation, using grouping sets."""
    aggregates = join_lookup(
        to_rating_aggregates(ratings), titled.select("item_id", "title_id"), "item_id"
    )
    grouped = aggregates.groupingSets(
        [FILM_COUNTS.keys, MATRIX.keys], *FILM_COUNTS.keys, *MATRIX.keys
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in AGGREGATE_COLUMNS))


def update_matrix(
    store: TableStore, tallies: DataFrame, titled: Lookup, min_count: int
) -> None:
    """Update the matrix, pending cells and counts with changed rows from ``compute_running_aggregates``."""
    tallies = materialize(tallies)
    store.add(FILM_COUNTS, tallies.where(isnotnull("item_id")))
    previous_flags = store.read(TITLE_COUNTS).select(
        "title_id", col("is_rare").alias("was_rare")
    )
    titles = store.replace(
        TITLE_COUNTS, title_counts(titled.frame, store.read(FILM_COUNTS), min_count)
    )
    common_titles = Lookup.of(
        titles.where(~col("is_rare")).join(previous_flags, "title_id", "left")
    )

    cell_aggregates = tallies.where(isnull("item_id") & (col("n_ratings") > 0))
    cells = cell_aggregates.select(
        *MATRIX.keys, mean_rating().alias("rating"), "n_ratings"
    )
    promoted_cells = store.read_matching(
        PENDING_CELLS, common_titles.frame.where("was_rare"), ("title_id",)
    )
    upserts = promoted_cells.join(cells, list(MATRIX.keys), "left_anti").unionByName(
        cells
    )
    store.add(
        MATRIX,
        join_lookup(
            repartition_by_key(upserts, "user_id", tallies.count()),
            common_titles,
            "title_id",
        ),
    )
    store.add(PENDING_CELLS, join_lookup(cells, common_titles, "title_id", "left_anti"))
