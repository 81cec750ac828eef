"""Ingested ratings, rejected lines, and an ingestion ledger with one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, when

from pairwell.sources.csv_files import accepted, parse_rating_files, rejected
from pairwell.sources.deliveries import REJECTED
from pairwell.sources.store import Table, TableStore
from pairwell.sources.tables import SCHEMAS
from pairwell.workspace import materialize

INGESTED_RATINGS = Table("ratings", f"file_name string, {SCHEMAS['ratings']}")
LEDGER = Table(
    "ledger",
    "file_name string, n_accepted bigint, n_rejected bigint, first_rated_at timestamp_ntz, last_rated_at timestamp_ntz",
    keys=("file_name",),
)


def ingest_rating_files(store: TableStore, arrived: DataFrame) -> None:
    """Ingest the files that are not yet recorded in the ledger."""
    new_files = arrived.join(store.read(LEDGER), "file_name", "left_anti")
    parsed = materialize(parse_rating_files(new_files))
    store.add(INGESTED_RATINGS, accepted(parsed))
    store.add(REJECTED, rejected(parsed))
    accepted_rated_at = when(isnull("reason"), col("rated_at"))
    file_stats = parsed.groupBy("file_name").agg(
        count_if(isnull("reason")).alias("n_accepted"),
        count("reason").alias("n_rejected"),
        F.min(accepted_rated_at).alias("first_rated_at"),
        F.max(accepted_rated_at).alias("last_rated_at"),
    )
    store.add(
        LEDGER,
        new_files.select("file_name").join(file_stats, "file_name", "left").fillna(0),
    )
