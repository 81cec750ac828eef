"""Parallelism helpers: size stages whose cost far exceeds their input size, and run independent steps concurrently."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

MAX_PARTITIONS = 200_000
ROWS_PER_TASK = 1_000_000


def compute_partition_count(
    spark: SparkSession, n_rows: int, rows_per_task: int
) -> int:
    """Return the partition count for ``rows_per_task``, rounded up to a multiple of the core count, then capped."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        max(math.ceil(n_rows / rows_per_task / cores), 1) * cores, MAX_PARTITIONS
    )


def repartition_by_key(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``n_rows`` to bound task size.

    Downstream aggregations and windows within a key reuse this shuffle. Without it, Spark would partially aggregate
    each input split first, which fills memory and spills when nearly every row of a split is in a different group.
    """
    return df.repartition(
        compute_partition_count(df.sparkSession, n_rows, ROWS_PER_TASK), key
    )


def assign_shard(key: str, n_shards: int | Column) -> Column:
    """Hash keys evenly across shards, independently of Spark's partitioning hash."""
    return pmod(xxhash64(key), lit(n_shards)).cast("int")


def group_by_task(df: DataFrame, n_tasks: int) -> GroupedData:
    """Group by the zero-based ``task`` column, using it as the partition ID to avoid hash collisions."""
    return df.repartitionById(min(n_tasks, MAX_PARTITIONS), "task").groupBy("task")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
