"""Ranking that avoids sorting an entire table or skewed group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from pairwell.workspace import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
ROW_INDEX_BITS = 33


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle.
    """
    if k < 1:
        raise ValueError(f"the number of rows per group must be at least 1, not {k}")
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.where(col("rank") <= k).withColumn("rank", col("rank").cast("long"))


def collect_in_rank_order(value_col: str) -> Column:
    """Collect ``value_col`` from a group of ``top_k`` rows into an array ordered by rank."""
    return sort_array(collect_list(struct("rank", value_col)))[value_col]


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str = "rank"
) -> DataFrame:
    """Add a global 1-based row number following the total order ``order_by``.

    Rows are range-sorted, numbered within each partition and offset by the sizes of the preceding
    partitions. The numbered rows are materialized so that task retries cannot change the numbering.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn(rank_col, monotonically_increasing_id())
    )
    partition_id = shiftright(rank_col, ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    return numbered.withColumn(rank_col, offset + col(rank_col) % (1 << ROW_INDEX_BITS))


def sample_keys(population: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample ``n`` distinct keys uniformly, numbered by ``draw_no``.

    Keys are ordered by a seeded hash, so the result is independent of input order and partitioning,
    and a smaller sample is a prefix of a larger one.
    """
    order_by = [xxhash64(lit(seed), key), key]
    return with_global_rank(
        population.select(key).distinct().orderBy(*order_by).limit(n),
        order_by,
        "draw_no",
    )
