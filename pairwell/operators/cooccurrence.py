"""Exact co-occurrence aggregates for pairs of members that share a group, such as films by user or products by basket.

This is the product of a sparse matrix with its transpose. A self-join would emit a row for every pair
within every group and send a large group to a single task. Instead, the groups are partitioned into shards.
Each task multiplies one shard's cells in batches of complete groups and shuffles one row per distinct pair,
so a hot member is spread over all shards. Large groups are also split to avoid skew: their members are
hashed into blocks, and each tile (a pair of blocks) is a separate task.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pairwell.functions.scores import MOMENTS
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.sparse import (
    iter_sparse_product_indices,
    find_run_starts,
    rebatch_by_key,
)
from pairwell.tasks import MAX_PARTITIONS, assign_shard

MEMBERS_PER_BLOCK = 1024
CELLS_PER_TASK = (50_000, 2_000_000)
CELLS_PER_STEP = 200_000
# Cells sampled per block to estimate group sizes. The estimates affect only partitioning, never the result.
PROBES_PER_BLOCK = 32


def aggregate_pairs(
    cells: DataFrame,
    members_per_block: int = MEMBERS_PER_BLOCK,
    n_shards: int | None = None,
) -> DataFrame:
    """Return one row per pair of members ``a < b`` that share a group, with the shared group count in ``n_common``.

    ``cells`` has one row per ``group`` and ``member``, and is read more than once. If it also has a
    ``value``, the result has all ``MOMENTS``, with ``x`` the value of ``a`` and ``y`` that of ``b``. If it
    has a ``passive`` flag, a group does not contribute to a pair whose two cells are both flagged.
    If the cells are already partitioned by group into ``n_shards``, only large groups are reshuffled.
    """
    sum_columns = MOMENTS if "value" in cells.columns else MOMENTS[:1]
    member_type = cells.schema["member"].dataType.simpleString()
    schema = f"a {member_type}, b {member_type}, n_common bigint" + "".join(
        f", {name} double" for name in sum_columns[1:]
    )
    multiply = partial(_multiply_batches, cells_per_step=CELLS_PER_STEP)
    partial_sums = _partition_cells(cells, members_per_block, n_shards).mapInArrow(
        multiply, schema
    )
    return partial_sums.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )


def symmetrize_pairs(pairs: DataFrame, source: str, target: str) -> DataFrame:
    """Emit each pair ``(a, b)`` in both directions as ``source`` and ``target``. Other columns must be symmetric."""
    directions = [
        struct(col(src).alias(source), col(dst).alias(target))
        for src, dst in ("ab", "ba")
    ]
    return pairs.select(
        inline(array(*directions)),
        *(name for name in pairs.columns if name not in ("a", "b")),
    )


def _partition_cells(
    cells: DataFrame, members_per_block: int, n_shards: int | None
) -> DataFrame:
    """Partition the cells by task and sort them by group. ``side`` is -1 or 1 for a tile's two blocks, otherwise 0."""
    sample_modulus = max(members_per_block // PROBES_PER_BLOCK, 1)
    # Unlike a random sample, a filter on the keys is pushed down below any aggregate that produced the cells.
    sample = cells.where(pmod(xxhash64("group", "member"), lit(sample_modulus)) == 0)
    group_sizes = sample.groupBy("group").agg(
        (count("*") * sample_modulus).alias("size")
    )
    size = col("size")
    is_large = size > members_per_block
    size_stats = F.sum(when(~is_large, size)), F.sum(when(is_large, size)), F.max(size)
    n_small_cells, n_large_cells, max_group_size = group_sizes.agg(
        *map(zeroifnull, size_stats)
    ).first()
    n_cores = cells.sparkSession.sparkContext.defaultParallelism
    n_shards = n_shards or _n_shards(n_small_cells, n_cores)

    def partition_by_group(df: DataFrame) -> DataFrame:
        task_columns = {
            "side": lit(0).cast("byte"),
            "task": assign_shard("group", n_shards),
        }
        return (
            df.select(cells.columns)
            .repartition(min(n_shards, MAX_PARTITIONS), "group")
            .withColumns(task_columns)
        )

    if not n_large_cells:
        return partition_by_group(cells).sortWithinPartitions("group")

    n_blocks = math.ceil(max_group_size / members_per_block)
    n_tiles = math.comb(n_blocks + 1, 2)
    shards_per_tile = _n_shards(
        2 * n_large_cells / n_blocks, max(n_cores // n_tiles, 1)
    )
    block = pmod(F.hash("member"), lit(n_blocks))
    other_block = col("other_block")
    max_block = greatest(block, other_block)
    tile = shiftright(max_block * (max_block + 1), 1) + least(block, other_block)
    task = tile * shards_per_tile + assign_shard("group", shards_per_tile)
    large_groups = Lookup.of(group_sizes.where(is_large))
    tiled_cells = (
        join_lookup(cells, large_groups, "group", "left_semi")
        .withColumn("other_block", explode(sequence(lit(0), lit(n_blocks - 1))))
        .select(
            *cells.columns, signum(block - other_block).cast("byte"), task.alias("task")
        )
        .repartitionById(min(n_tiles * shards_per_tile, MAX_PARTITIONS), "task")
    )
    # An anti-join would be pushed down below the shuffle that produced the cells, preventing exchange reuse.
    small_group_cells = join_lookup(cells, large_groups, "group", "left").where(
        size.isNull()
    )
    return (
        partition_by_group(small_group_cells)
        .union(tiled_cells)
        .sortWithinPartitions("group", "task")
    )


def _n_shards(n_cells: float, n_cores: int) -> int:
    """Return the shard count: a multiple of ``n_cores``, provided that keeps shard sizes within ``CELLS_PER_TASK``."""
    min_cells, max_cells = CELLS_PER_TASK
    n_waves = math.ceil(n_cells / max_cells / n_cores)
    return max(min(n_waves * n_cores, math.ceil(n_cells / min_cells)), 1)


def _multiply_batches(
    batches: Iterator[pa.RecordBatch], cells_per_step: int = CELLS_PER_STEP
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums per pair for each batch of a task. Spark combines them map-side before the shuffle."""
    for cells in rebatch_by_key(batches, "group", cells_per_step):
        yield from _sum_products(cells)


def _sum_products(cells: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield sums per pair for a batch of complete groups. Members are indexed in order, so ``a < b`` in every batch."""
    members = cells["member"].unique().sort()
    n_members = len(members)
    member_idx = pc.index_in(cells["member"], members).to_numpy().astype(np.int64)
    left, right, starts, lengths = _pair_index_ranges(cells, member_idx, n_members)
    a, b = member_idx[left], member_idx[right]
    if has_values := "value" in cells.column_names:
        left_values, right_values = (
            cells["value"].to_numpy()[side] for side in (left, right)
        )

    for i, j in iter_sparse_product_indices(a, starts, lengths):
        pair_idx, pair_keys = pd.factorize(a[i] * n_members + b[j], size_hint=n_members)
        sums = [np.bincount(pair_idx)]
        if has_values:
            x, y = left_values[i], right_values[j]
            sums += [
                np.bincount(pair_idx, terms) for terms in (x, y, x * x, y * y, x * y)
            ]
        pair_columns = {
            "a": members.take(pair_keys // n_members),
            "b": members.take(pair_keys % n_members),
        }
        yield pa.record_batch(pair_columns | dict(zip(MOMENTS, sums)))


def _pair_index_ranges(
    cells: pa.Table, member: np.ndarray, n_members: int
) -> tuple[np.ndarray, ...]:
    """Return cell indices and ranges such that ``left[i]`` pairs with ``right[starts[i] : starts[i] + lengths[i]]``.

    A bucket holds one group's cells on one side of a task. A cell pairs with the greater members of the opposite
    bucket, or of its own bucket if ``side`` is 0. Sorting by bucket and member makes those cells contiguous.
    """
    side = cells["side"].to_numpy()
    is_run_start = np.zeros(len(cells), bool)
    is_run_start[find_run_starts(cells["group"])] = is_run_start[
        find_run_starts(cells["task"])
    ] = True
    bucket = 2 * np.cumsum(is_run_start) + (side > 0)
    left = right = np.argsort(bucket * n_members + member)
    bucket, member = bucket[left], member[left]
    sort_keys = bucket * n_members + member
    partner_bucket = bucket ^ (side != 0)
    if "passive" in cells.column_names:
        # Copy the active cells into extra buckets, and pair passive cells only with those copies.
        is_passive = cells["passive"].to_numpy()[left]
        n_buckets = bucket[-1] + 2
        right = np.append(left, left[~is_passive])
        sort_keys = np.append(sort_keys, sort_keys[~is_passive] + n_buckets * n_members)
        partner_bucket += is_passive * n_buckets
    starts = np.searchsorted(
        sort_keys, partner_bucket * n_members + member, side="right"
    )
    return (
        left,
        right,
        starts,
        np.searchsorted(sort_keys, (partner_bucket + 1) * n_members) - starts,
    )
