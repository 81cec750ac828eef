"""Streaming jobs over ratings and incoming rating files.

Each job streams a table in ``data_dir`` and returns its result once all available data is processed. Rerun it
with the same ``output_dir`` to process only the files that have arrived since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnotnull

from pairwell.functions.missing import null_to_empty_array
from pairwell.functions.times import week_start
from pairwell.operators.film_similarity import film_moments, top_similar_films
from pairwell.operators.item_based import latest_top_rated
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.popularity import MIN_COUNT, with_title_ids
from pairwell.operators.ranking import collect_in_rank_order, top_k
from pairwell.operators.rating_matrix import (
    sum_aggregates,
    mean_rating,
    to_rating_aggregates,
)
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.plans.inputs import read_history
from pairwell.sources.store import Table, TableStore, open_store
from pairwell.sources.tables import count_available_rows, read_table, stream_table
from pairwell.state.ledger import LEDGER, ingest_rating_files
from pairwell.state.matrix import MATRIX, compute_running_aggregates, update_matrix
from pairwell.streaming.sinks import FITTED_DIR, maintain_tables
from pairwell.tasks import repartition_by_key
from pairwell.workspace import materialize, resolve_output_folder

TITLED_FILMS = Table("titled_films", "item_id bigint, title string, title_id bigint")
SIMILAR_FILMS = Table(
    "similar_films",
    "seed_item_id bigint, rank bigint, item_id bigint, correlation double",
)
SEED_LISTS = Table(
    "seed_lists",
    "user_id bigint, seed_item_id bigint, seed_rated_at timestamp_ntz, recommended_ids array<bigint>",
    keys=("user_id",),
)

TRENDING = Table(
    "trending_titles",
    "week_start date, rank bigint, title string, n_rows bigint, mean_rating double",
    keys=("week_start", "rank"),
)


def stream_rating_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest each rating file exactly once, storing its ratings, rejected lines and ledger row. Return the ledger."""
    output = resolve_output_folder(spark, output_dir)
    files = stream_table(spark, data_dir, "rating_files")
    maintain_tables(files, output, ingest_rating_files, interval).awaitTermination()
    return TableStore(spark, output).read(LEDGER)


def stream_rating_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Update the user-by-title matrix as ratings arrive and rare titles become common.

    The movie catalogue is a snapshot taken when the stream first starts.
    """
    output = resolve_output_folder(spark, output_dir)

    def fit(store: TableStore) -> None:
        store.replace(
            TITLED_FILMS, with_title_ids(read_table(spark, data_dir, "movies"))
        )

    titles = Lookup.of(
        open_store(spark, f"{output}/{FITTED_DIR}", fit).read(TITLED_FILMS)
    )
    n_ratings = count_available_rows(spark, data_dir, "ratings")
    aggregates = compute_running_aggregates(
        repartition_by_key(
            stream_table(spark, data_dir, "ratings"), "user_id", n_ratings
        ),
        titles,
    )
    process_batch = partial(update_matrix, titled=titles, min_count=min_count)
    maintain_tables(
        aggregates, output, process_batch, interval, n_ratings
    ).awaitTermination()
    return TableStore(spark, output).read(MATRIX).drop("title_id")


def stream_seed_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Upsert a user's item-based recommendations on each newer five-star rating. Similarities are computed once."""
    output = resolve_output_folder(spark, output_dir)

    def fit(store: TableStore) -> None:
        moments = film_moments(read_history(spark, data_dir, min_count).by_film())
        store.replace(SIMILAR_FILMS, top_similar_films(moments, DEFAULT_TOP_K))

    similarities = open_store(spark, f"{output}/{FITTED_DIR}", fit).read(SIMILAR_FILMS)
    ids_by_seed = Lookup.of(
        similarities.groupBy("seed_item_id").agg(
            collect_in_rank_order("item_id").alias("ids")
        )
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        seeds = batch.withColumnsRenamed(
            {"item_id": "seed_item_id", "rated_at": "seed_rated_at"}
        )
        recommendations = join_lookup(seeds, ids_by_seed, "seed_item_id", "left")
        store.add(
            SEED_LISTS,
            recommendations.withColumn("recommended_ids", null_to_empty_array("ids")),
        )

    ratings = stream_table(spark, data_dir, "ratings")
    maintain_tables(
        latest_top_rated(ratings), output, process_batch, interval
    ).awaitTermination()
    return TableStore(spark, output).read(SEED_LISTS)


def stream_trending_titles(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    count: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Maintain each week's most rated titles, as a fallback for users not covered by either recommender."""
    output = resolve_output_folder(spark, output_dir)
    ratings = stream_table(spark, data_dir, "ratings").where(isnotnull("rated_at"))
    titles = Lookup.of(
        read_table(spark, data_dir, "movies").select("item_id", "title").na.drop()
    )
    aggregates = join_lookup(to_rating_aggregates(ratings), titles, "item_id")
    totals = sum_aggregates(
        aggregates.withColumn("week_start", week_start(col("rated_at"))),
        "week_start",
        "title",
    )

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        # Counts never decrease, so a week's new top k can only come from its previous top k and its changed titles.
        changed = materialize(
            batch.select(
                "week_start", "title", "n_rows", mean_rating().alias("mean_rating")
            )
        )
        previous_top_k = (
            store.read(TRENDING)
            .drop("rank")
            .join(changed.select("week_start").distinct(), "week_start")
        )
        candidates = previous_top_k.join(
            changed, ["week_start", "title"], "left_anti"
        ).unionByName(changed)
        store.add(
            TRENDING,
            top_k(candidates, ["week_start"], [desc("n_rows"), "title"], count),
        )

    maintain_tables(totals, output, process_batch, interval).awaitTermination()
    return TableStore(spark, output).read(TRENDING)
