"""Incremental jobs that merge incoming files into persisted state.

The first run in an ``output_dir`` initializes the state from the input tables. Every run then processes
new files, identified by name, and commits their names atomically with the resulting changes. An interrupted
run therefore leaves the last committed state readable, and each file is applied exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pairwell.functions.itemsets import itemset_text
from pairwell.operators.cleaning import filter_valid_lines
from pairwell.operators.popularity import MIN_COUNT
from pairwell.operators.rating_matrix import CELL_KEY
from pairwell.operators.upserts import (
    catalogue_changes,
    current_ratings,
    newest_films,
    rating_changes,
)
from pairwell.plans.inputs import DEFAULT_COUNTRY, read_valid_lines
from pairwell.sources.csv_files import parse_movie_files, parse_rating_files
from pairwell.sources.deliveries import (
    claim_new_files,
    quarantine_records,
    quarantine_workbooks,
    read_deliveries,
)
from pairwell.sources.store import Table, TableStore, open_store
from pairwell.sources.tables import SCHEMAS, read_table
from pairwell.sources.workbooks import DEFAULT_SHEET, parse_workbooks
from pairwell.state.itemsets import ITEMSET_CHANGES, merge_lines, initialize_itemsets
from pairwell.state.similarities import (
    SIMILARITIES,
    merge_ratings,
    initialize_similarities,
)
from pairwell.workspace import resolve_output_folder

CATALOGUE = Table(
    "catalogue",
    f"{SCHEMAS['movies']}, received_at timestamp_ntz, file_name string",
    keys=("item_id",),
)
CURRENT_RATINGS = Table(
    "current_ratings", f"{SCHEMAS['ratings']}, change_kind string", keys=tuple(CELL_KEY)
)


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Upsert incoming movie files into the catalog and return each film's change type relative to ``movies``."""
    movies = read_table(spark, data_dir, "movies")

    def initialize_store(store: TableStore) -> None:
        store.replace(
            CATALOGUE,
            movies.withColumns({"received_at": lit(None), "file_name": lit(None)}),
        )

    store = open_store(
        spark, resolve_output_folder(spark, output_dir), initialize_store
    )
    new_files = claim_new_files(
        store, read_deliveries(spark, data_dir, "movie_files", drop_folder)
    )
    if new_files is not None:
        incoming = quarantine_records(store, parse_movie_files(new_files)).join(
            new_files.drop("csv_text"), "file_name"
        )
        existing = store.read(CATALOGUE).join(incoming, "item_id", "left_semi")
        store.add(CATALOGUE, newest_films(incoming.unionByName(existing)))
        store.commit()
    return catalogue_changes(store.read(CATALOGUE), movies)


def upsert_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    drop_folder: str | None = None,
) -> DataFrame:
    """Upsert incoming ratings, keeping the latest per user and film. Only changed ratings are written."""

    def initialize_store(store: TableStore) -> None:
        latest_ratings = current_ratings(read_table(spark, data_dir, "ratings"))
        store.replace(
            CURRENT_RATINGS, latest_ratings.withColumn("change_kind", lit("unchanged"))
        )

    store = open_store(
        spark, resolve_output_folder(spark, output_dir), initialize_store
    )
    new_files = claim_new_files(
        store, read_deliveries(spark, data_dir, "rating_files", drop_folder)
    )
    if new_files is not None:
        incoming = quarantine_records(store, parse_rating_files(new_files))
        store.add(
            CURRENT_RATINGS, rating_changes(store.read(CURRENT_RATINGS), incoming)
        )
        store.commit()
    return store.read(CURRENT_RATINGS)


def refresh_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    sheet: str = DEFAULT_SHEET,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Merge incoming workbooks into the stored baskets and return the frequent itemset changes from the latest merge.

    New lines are capped using the stored outlier bounds, so existing baskets are unaffected.
    """

    def initialize_store(store: TableStore) -> None:
        initialize_itemsets(store, read_valid_lines(spark, data_dir), country)

    store = open_store(
        spark, resolve_output_folder(spark, output_dir), initialize_store
    )
    new_files = claim_new_files(
        store, read_deliveries(spark, data_dir, "retail_workbooks", drop_folder)
    )
    if new_files is not None:
        merge_lines(
            store,
            filter_valid_lines(
                quarantine_workbooks(store, parse_workbooks(new_files, sheet))
            ),
            country,
        )
        store.commit()
    changes = store.read(ITEMSET_CHANGES)
    return changes.select(
        itemset_text("items").alias("itemset"), "freq_before", "freq_after", "status"
    )


def refresh_item_similarities(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Update the film similarity table from incoming ratings and return it with each pair's previous rank."""
    movies = read_table(spark, data_dir, "movies")

    def initialize_store(store: TableStore) -> None:
        initialize_similarities(
            store, movies, read_table(spark, data_dir, "ratings"), min_count
        )

    store = open_store(
        spark, resolve_output_folder(spark, output_dir), initialize_store
    )
    new_files = claim_new_files(
        store, read_deliveries(spark, data_dir, "rating_files", drop_folder)
    )
    if new_files is not None:
        merge_ratings(
            store,
            movies,
            quarantine_records(store, parse_rating_files(new_files)),
            min_count,
        )
        store.commit()
    return store.read(SIMILARITIES).withColumnsRenamed(
        {"item_id": "similar_item_id", "seed_item_id": "item_id"}
    )
