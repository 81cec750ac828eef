"""Exactly-once sinks. Each stream stores its checkpoint alongside its tables and resumes from it on restart.

Without an ``interval``, a stream processes all available data and stops. With one, such as ``"1 minute"``,
it keeps running. No stream sets a watermark, because late data must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairwell.sources.store import TableStore
from pairwell.tasks import compute_partition_count
from pairwell.workspace import scratch_scope

# Subdirectory of a stream's output for artifacts that are computed once and must not change across restarts.
FITTED_DIR = "fitted"

# State grows with the number of baskets and users, so keep it on disk in RocksDB unless the session overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
KEYS_PER_PARTITION = 1_000_000


def append_stream(
    df: DataFrame, folder: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to the Parquet table ``name``."""
    return _start_query(
        df,
        df.writeStream.format("parquet").option("path", f"{folder}/{name}"),
        folder,
        interval,
    )


def maintain_tables(
    df: DataFrame,
    folder: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    interval: str | None = None,
    n_keys: int = 0,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch's new or changed rows and commit its writes under the batch ID.

    Spark fixes the number of state partitions on the first run, so enough are allocated up front for ``n_keys``.
    """
    spark = df.sparkSession

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, folder)
        if batch_id > store.version:
            with scratch_scope(spark):
                process_batch(store, batch)
                store.commit(batch_id)
        elif batch_id == store.version:
            # Batch replayed after a restart. It is already committed, but Spark's state store must still advance.
            batch.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"the tables in {folder} are ahead of the stream's checkpoint"
            )

    return _start_query(
        df,
        df.writeStream.outputMode("update").foreachBatch(commit_batch),
        folder,
        interval,
        n_keys,
    )


def _start_query(
    df: DataFrame,
    writer: DataStreamWriter,
    folder: str,
    interval: str | None,
    n_keys: int = 0,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    conf = df.sparkSession.conf
    overrides = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if conf.get(key, None) is None
    }
    if n_keys > int(conf.get(SHUFFLE_PARTITIONS_SETTING)) * KEYS_PER_PARTITION:
        overrides[SHUFFLE_PARTITIONS_SETTING] = str(
            compute_partition_count(df.sparkSession, n_keys, KEYS_PER_PARTITION)
        )
    original_settings = {key: conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        conf.set(key, value)
    try:
        # The query copies the session config on start, so the original settings can be restored afterwards.
        return (
            writer.option("checkpointLocation", f"{folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key, value in original_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
