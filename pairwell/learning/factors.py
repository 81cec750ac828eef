"""Alternating least squares with weighted regularization (Zhou et al., 2008), for far more users than films.

In every iteration, MLlib's ALS shuffles each user's factors to every block of films they rated. This implementation
leaves users in their partitions and broadcasts the small item factor matrix. Each task solves for its users' factors
and accumulates the normal equations of their films, so an iteration shuffles one row per task and film.
"""

from collections.abc import Iterator
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, FloatType, StructType

from pairwell.operators.ranking import with_global_rank

CELLS_PER_STEP = 50_000
PROFILE_LIST_COLUMNS = ["items", "residuals"]


def init_user_factors(
    users: DataFrame, n_blocks: int, rank: int, seed: int
) -> DataFrame:
    """Return MLlib's initial ALS user factors as ``(user_id, start)``, taken from a zero-iteration fit."""
    indexed_users = with_global_rank(users.select("user_id"), ["user_id"], "user")
    dummy_ratings = indexed_users.select(
        "user", (col("user") % n_blocks).alias("item"), lit(0.0).alias("rating")
    )
    initial_factors = (
        ALS(rank=rank, maxIter=0, seed=seed)
        .setNumBlocks(n_blocks)
        .fit(dummy_ratings)
        .userFactors
    )
    return indexed_users.join(initial_factors.toDF("user", "start"), "user").drop(
        "user"
    )


def fit_factors(
    profiles: DataFrame, n_items: int, rank: int, iterations: int, regularization: float
) -> tuple[DataFrame, DataFrame]:
    """Fit on one materialized row per user, with array columns ``start``, ``items`` (zero-based) and ``residuals``.

    Returns the remaining user columns with ``user_factors``, and ``(item, film_factors)``.
    """
    item_factors = np.zeros((rank, n_items))
    for iteration in range(iterations):
        item_factors = _update_item_factors(
            profiles, item_factors, regularization, is_first=iteration == 0
        )
    table = pa.table(
        {"item": np.arange(n_items), "film_factors": _factors_to_arrow(item_factors)}
    )
    return _fit_user_factors(
        profiles.drop("start"), item_factors, regularization
    ), profiles.sparkSession.createDataFrame(table)


def _update_item_factors(
    profiles: DataFrame, item_factors: np.ndarray, regularization: float, is_first: bool
) -> np.ndarray:
    """Run one ALS iteration: solve for user factors (or use ``start`` if ``is_first``), then for item factors."""
    factors_bc, (rank, n_items) = (
        profiles.sparkSession.sparkContext.broadcast(item_factors),
        item_factors.shape,
    )
    sum_cols = [f"sum_{i}" for i in range((rank + 1) * (rank + 2) // 2)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_items, len(sum_cols)))
        for chunk, user_idx, item_idx, residual in _steps(batches):
            if is_first:
                user_factors = _factors_to_numpy(chunk["start"], rank)
            else:
                user_factors = _solve_normal_equations(
                    _build_normal_equations(
                        user_idx, factors_bc.value.take(item_idx, axis=1), residual
                    ),
                    rank,
                    regularization,
                )
            rated_items, local_item_idx = np.unique(item_idx, return_inverse=True)
            sums[rated_items] += _build_normal_equations(
                local_item_idx,
                user_factors.astype(float).take(user_idx, axis=1),
                residual,
            )
        rated_items = np.flatnonzero(sums[:, 0])
        yield pa.record_batch([rated_items, *sums[rated_items].T], ["item", *sum_cols])

    def solve_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = _solve_normal_equations(
                np.column_stack(batch.select(sum_cols).columns), rank, regularization
            )
            yield pa.record_batch(
                {"item": batch["item"], "factors": _factors_to_arrow(factors)}
            )

    schema = "item bigint" + "".join(f", {name} double" for name in sum_cols)
    partial_sums = profiles.select(
        [*PROFILE_LIST_COLUMNS, "start"] if is_first else PROFILE_LIST_COLUMNS
    ).mapInArrow(compute_partial_sums, schema)
    equations = partial_sums.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    solutions = equations.mapInArrow(
        solve_items, "item bigint, factors array<float>"
    ).toArrow()
    factors_bc.unpersist()
    updated_factors = np.zeros_like(item_factors)
    updated_factors[:, solutions["item"].to_numpy()] = _factors_to_numpy(
        solutions["factors"].combine_chunks(), rank
    )
    return updated_factors


def _fit_user_factors(
    profiles: DataFrame, item_factors: np.ndarray, regularization: float
) -> DataFrame:
    factors_bc = profiles.sparkSession.sparkContext.broadcast(item_factors)
    rank = len(item_factors)

    def solve_users(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, user_idx, item_idx, residual in _steps(batches):
            user_factors = _solve_normal_equations(
                _build_normal_equations(
                    user_idx, factors_bc.value.take(item_idx, axis=1), residual
                ),
                rank,
                regularization,
            )
            yield chunk.drop_columns(PROFILE_LIST_COLUMNS).append_column(
                "user_factors", _factors_to_arrow(user_factors)
            )

    schema = StructType(list(profiles.drop(*PROFILE_LIST_COLUMNS).schema)).add(
        "user_factors", ArrayType(FloatType())
    )
    return profiles.mapInArrow(solve_users, schema)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield profile chunks of about ``CELLS_PER_STEP`` ratings, with each rating's row index, item and residual."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(batch["items"].value_lengths().to_numpy()) // CELLS_PER_STEP
        )
        for start, length in zip(
            *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
        ):
            chunk = batch.slice(start, length)
            user_idx = chunk["items"].value_parent_indices().to_numpy()
            yield chunk, user_idx, *(
                chunk[name].flatten().to_numpy() for name in PROFILE_LIST_COLUMNS
            )


def _build_normal_equations(
    group_idx: np.ndarray, fixed_factors: np.ndarray, residual: np.ndarray
) -> np.ndarray:
    """Return one row per group: the rating count, the right-hand side, and the upper triangle of the Gram matrix."""
    products = chain(
        ((factor, residual) for factor in fixed_factors),
        combinations_with_replacement(fixed_factors, 2),
    )
    return np.array(
        [np.bincount(group_idx), *(np.bincount(group_idx, x * y) for x, y in products)]
    ).T


def _solve_normal_equations(
    equations: np.ndarray, rank: int, regularization: float
) -> np.ndarray:
    """Solve each row of ``_build_normal_equations`` output, returning one column of factors per row."""
    row, column = np.triu_indices(rank)
    packed_idx = np.empty((rank, rank), int)
    packed_idx[row, column] = packed_idx[column, row] = np.arange(len(row)) + rank + 1
    gram = equations[:, packed_idx]
    gram[:, range(rank), range(rank)] += regularization * equations[:, :1]
    return np.linalg.solve(gram, equations[:, 1 : rank + 1, None])[:, :, 0].T.astype(
        np.float32
    )


def _factors_to_numpy(factors: pa.ListArray, rank: int) -> np.ndarray:
    return factors.flatten().to_numpy().reshape(-1, rank).T


def _factors_to_arrow(factors: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, factors.size + 1, len(factors)),
        factors.T.astype(np.float32).ravel(),
    )
