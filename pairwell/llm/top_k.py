"""Exact top-k inner-product search using the three-phase uniform threshold algorithm (Cao and Wang, PODC 2004).

The dimensions are split into m slices. Each slice gives a query a list of partial scores, and a candidate's score is
the sum of its m partial scores.

1. Each candidate block emits the top entries of its local lists with their full scores. The k-th best of those is the
   cutoff, a lower bound on the true k-th best score.
2. The cutoff is sent to all blocks, which emit the entries of at least cutoff / m. A candidate without such an entry
   cannot reach the cutoff. Candidates seen in every list raise the cutoff; the others get an upper bound.
3. Candidates whose upper bound still reaches the cutoff are scored exactly.

If an unseen entry were bounded by the threshold alone, a fixed fraction of all pairs would be left for phase 3. It is
bounded by the upper edge of its cell in a coarse histogram of the list instead (after Michel et al., VLDB 2005), and
each block prunes the candidates that this rules out. The bound never underestimates, so no result is lost.

Each query block is scored against each candidate block by matrix multiplication; the full score matrix is never
shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pairwell.llm.columns import let
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.tasks import compute_partition_count
from pairwell.workspace import materialize

# Below this squared norm, the inner product of two vectors cannot overflow a long.
MAX_SQUARED_LENGTH = 2.0**61

# Takes a query block, the candidate ids and the partial scores indexed by (list, query, candidate). Returns the query
# and candidate indices of the pairs to emit, an upper bound on each pair's score, and whether that bound is exact.
Selector = Callable[[pa.StructArray, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning and pruning settings, which do not affect the result.

    More lists lower the threshold and leave more candidates to score exactly. More histogram cells between zero and
    the threshold leave fewer.
    """

    n_lists: int = 2
    queries_per_block: int = 512
    candidates_per_block: int = 4096
    n_cells: int = 8


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Quantize an embedding by computing ``floor(scale * x)`` for every component.

    Return null if the vector is null, has a null or non-finite component, or has a norm that could overflow a score.
    """

    def floor_if_in_range(scaled: Column) -> Column:
        squared_length = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
        return when(
            squared_length < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
        )

    return let(
        transform(embedding, lambda x: x.cast("double") * scale), floor_if_in_range
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id. A query
    never matches its own id, and gets all candidates if there are fewer than ``k``. Rows with a null id or vector are
    dropped. Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are treated as zero-padded.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = Lookup.of(_deduplicate_by_id(queries).toDF("query_id", "query"))
    candidates = materialize(
        _limit_duplicate_vectors(_deduplicate_by_id(candidates), k)
    )
    search = _Search(queries, candidates, layout)

    local_top_k = search.reports(queries.frame, partial(_top_k_per_list, k=k))
    phase1_top_k = materialize(_top_k_per_query(local_top_k.drop("exact"), k))

    queries_with_cutoffs = join_lookup(
        queries.frame, _cutoffs(phase1_top_k), "query_id"
    )
    bounds = materialize(
        search.reports(
            queries_with_cutoffs, partial(_above_threshold, n_cells=layout.n_cells)
        )
    )
    phase2_top_k = materialize(
        _top_k_per_query(
            phase1_top_k.drop("rank").union(bounds.where("exact").drop("exact")), k
        )
    )

    inexact_bounds = join_lookup(
        bounds.where(~col("exact")), _cutoffs(phase2_top_k), "query_id"
    )
    unresolved_pairs = inexact_bounds.where(col("score") >= col("cutoff")).select(
        "query_id", "vec_id"
    )
    final_top_k = _top_k_per_query(
        phase2_top_k.drop("rank").union(search.resolve(unresolved_pairs)), k
    )
    return final_top_k.select("query_id", "rank", "vec_id", "score")


class _Search:
    """Scores queries against candidates, either by scanning all blocks or by looking up individual pairs by id."""

    def __init__(self, queries: Lookup, candidates: DataFrame, layout: SearchLayout):
        self.queries = queries
        self.candidates = candidates
        self.layout = layout
        self.n_query_blocks = max(
            math.ceil(queries.frame.count() / layout.queries_per_block), 1
        )
        self.n_blocks = max(
            math.ceil(candidates.count() / layout.candidates_per_block), 1
        )
        self.blocks = materialize(
            _pack_blocks(candidates, "vec_id", self.n_blocks).toDF(
                "block", "candidates"
            )
        )

    def reports(self, queries: DataFrame, select: Selector) -> DataFrame:
        """Return ``(query_id, vec_id, score, exact)`` for the pairs that ``select`` chooses from each block."""
        query_blocks = _pack_blocks(queries, "query_id", self.n_query_blocks).toDF(
            "query_block", "queries"
        )
        join_keys = ["query_block", "block"]
        n_tasks = compute_partition_count(
            queries.sparkSession, self.n_query_blocks * self.n_blocks, rows_per_task=64
        )
        left = query_blocks.withColumn(
            "block", _explode_range(self.n_blocks)
        ).repartition(n_tasks, *join_keys)
        right = self.blocks.withColumn(
            "query_block", _explode_range(self.n_query_blocks)
        ).repartition(n_tasks, *join_keys)
        tiles = left.join(disable_broadcast(right), join_keys).select(
            "queries", "candidates"
        )
        score_tiles = partial(_score_blocks, select=select, n_lists=self.layout.n_lists)
        return tiles.mapInArrow(
            score_tiles, "query_id long, vec_id long, score long, exact boolean"
        )

    def resolve(self, pairs: DataFrame) -> DataFrame:
        """Return ``(query_id, vec_id, score)`` with the exact score of each pair."""
        vectors = join_lookup(
            self.candidates.join(Lookup.of(pairs).side(), "vec_id"),
            self.queries,
            "query_id",
        )
        products = zip_with("query", "vector", lambda x, y: coalesce(x * y, lit(0)))
        score = aggregate(
            products, lit(0).cast("long"), lambda acc, product: acc + product
        )
        return vectors.select("query_id", "vec_id", score.alias("score"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    non_null = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return non_null.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids of each distinct vector.

    Identical vectors tie, so only the first ``k`` ids can be returned, plus one in case the query is among them.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return (
        vectors.withColumn("number", row_number)
        .where(col("number") <= k + 1)
        .drop("number")
    )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct candidates per query.

    Ranking precedes deduplication because Spark limits each group to ``k`` ranks before the shuffle.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scores.withColumn("rank", rank).where(col("rank") <= k).distinct()


def _cutoffs(ranked: DataFrame) -> Lookup:
    """Return the score and id of each query's lowest-ranked result so far."""
    aggregates = [
        F.min("score").alias("cutoff"),
        max_by("vec_id", "rank").alias("cutoff_id"),
    ]
    return Lookup.of(ranked.groupBy("query_id").agg(*aggregates))


def _pack_blocks(vectors: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return vectors.groupBy(pmod(xxhash64(key), lit(n_blocks))).agg(
        collect_list(struct("*"))
    )


def _explode_range(n: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n - 1)))


def _score_blocks(
    batches: Iterator[pa.RecordBatch], select: Selector, n_lists: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, candidates in (
            (left.values, right.values) for left, right in zip(*batch.columns)
        ):
            query_ids = queries.field("query_id").to_numpy()
            ids = candidates.field("vec_id").to_numpy()
            left, right = _to_matrix(queries.field("query")), _to_matrix(
                candidates.field("vector")
            )
            slices = (
                slice(offset, min(left.shape[1], right.shape[1]), n_lists)
                for offset in range(n_lists)
            )
            partials = np.stack(
                [_exact_product(left[:, dims], right[:, dims].T) for dims in slices]
            )
            rows, columns, scores, is_exact = select(queries, ids, partials)
            output = {
                "query_id": query_ids[rows],
                "vec_id": ids[columns],
                "score": scores,
                "exact": is_exact,
            }
            yield pa.record_batch(output).filter(query_ids[rows] != ids[columns])


def _top_k_per_list(
    queries: pa.StructArray, ids: np.ndarray, partials: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select the top ``k`` candidates of each list, plus one in case the query itself is among them."""
    n = min(k + 1, len(ids))
    is_top = np.zeros(partials.shape[1:], bool)
    for entries in partials:
        np.put_along_axis(
            is_top, np.argpartition(entries, -n, axis=1)[:, -n:], True, axis=1
        )
    rows, columns = np.nonzero(is_top)
    return (
        rows,
        columns,
        partials[:, rows, columns].sum(axis=0),
        np.ones(len(rows), bool),
    )


def _above_threshold(
    queries: pa.StructArray, ids: np.ndarray, partials: np.ndarray, n_cells: int
) -> tuple[np.ndarray, ...]:
    """Select the candidates with a partial score of at least cutoff / m and an upper bound that reaches the cutoff.

    A candidate that would lose the tie-break on id must exceed the cutoff.
    """
    min_scores = queries.field("cutoff").to_numpy()[:, None] + (
        ids > queries.field("cutoff_id").to_numpy()[:, None]
    )
    thresholds = -(-min_scores // len(partials))
    rows, columns = np.nonzero(partials.max(axis=0) >= thresholds)
    entries = partials[:, rows, columns]
    threshold = thresholds[rows, columns]
    meets_threshold = entries >= threshold
    cell_width = np.abs(threshold) // n_cells + 1
    bounds = np.where(
        meets_threshold, entries, entries + (threshold - 1 - entries) % cell_width
    ).sum(axis=0)
    meets_cutoff = bounds >= min_scores[rows, columns]
    return (
        rows[meets_cutoff],
        columns[meets_cutoff],
        bounds[meets_cutoff],
        meets_threshold.all(axis=0)[meets_cutoff],
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply integer matrices exactly. Doubles are much faster, so use them when no sum can reach 2^53."""
    if int(np.abs(left).sum(axis=1).max()) * int(np.abs(right).max(initial=0)) < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    return left @ right
