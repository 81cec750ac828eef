"""Neighbour search that compares every user with a small panel of likely candidates.

A neighbour must have rated most of a user's titles, so the most active users are candidates for nearly
everybody. The panel contains those users plus a sample stratified by activity level. The least active members
are scored first because they are the cheapest, and a user's search stops once enough neighbours are found.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, lit, log2, xxhash64

from pairwell.functions.scores import (
    ROUND_HALF_UP_FACTOR,
    SCORE_DECIMALS,
    VARIANCE_TOLERANCE,
)
from pairwell.operators.lookup import Lookup
from pairwell.operators.neighbors import NeighborThresholds
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import RatingHistory, title_matrix
from pairwell.operators.sparse import rebatch_by_key
from pairwell.workspace import materialize

CELLS_PER_SEARCH = 250_000
PANEL_CHUNK_SIZE = 128
CELLS_PER_STEP = 2048
NEIGHBOR_DTYPE = np.dtype(
    [("user_id", "i8"), ("n_common", "i8"), ("correlation", "f8")]
)
SEARCH_RESULT_SCHEMA = "target_id bigint, varies boolean, neighbors array<struct<user_id bigint, n_common bigint, correlation double>>"


@dataclass(frozen=True)
class PanelSize:
    """Panel limits: the ``most_active`` users plus ``per_level`` per activity level, capped at ``max_cells`` cells."""

    most_active: int = 1024
    per_level: int = 128
    max_cells: int = 2_000_000


@dataclass(frozen=True)
class Profiles:
    """User ratings in a CSR-like layout: user ``i`` has ``lengths[i]`` cells starting at offset ``starts[i]``."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    titles: np.ndarray
    ratings: np.ndarray

    @classmethod
    def of(cls, cells: pa.Table, vocabulary: pa.Array) -> "Profiles":
        """Build profiles from cells grouped by user.

        Titles are encoded as indices into ``vocabulary``. Unknown titles map to ``len(vocabulary)``.
        """
        user_ids = cells["user_id"].to_numpy()
        starts = np.flatnonzero(
            np.append(True, user_ids[1:] != user_ids[:-1])[: len(user_ids)]
        )
        title_indices = (
            pc.index_in(cells["title_id"], vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        return cls(
            user_ids[starts],
            starts,
            np.diff(starts, append=len(user_ids)),
            title_indices,
            cells["rating"].to_numpy(),
        )


def select_panel(history: RatingHistory, size: PanelSize) -> pa.Table:
    """Select the panel and collect its user-title matrix cells. Activity levels are log2 buckets of films rated."""
    n_films = col("n_films")
    user_hash = xxhash64("user_id")
    by_user = history.by_film().groupBy("user_id")
    user_stats = by_user.agg(
        count("*").alias("n_films"), (F.min("rating") < F.max("rating")).alias("varies")
    )
    candidates = materialize(user_stats.where("varies")).withColumn(
        "level", floor(log2(greatest(n_films, lit(4))))
    )
    most_active = candidates.orderBy(n_films.desc(), user_hash).limit(size.most_active)
    selected = most_active.union(
        top_k(candidates, ["level"], [user_hash], size.per_level).drop("rank")
    ).distinct()
    # Both sides of the union are bounded, so a single-partition window is safe for the running total.
    cumulative_cells = F.sum("n_films").over(Window.orderBy("n_films", "user_id"))
    members = Lookup.of(
        selected.withColumn("n_cells", cumulative_cells).where(
            col("n_cells") <= size.max_cells
        )
    )
    return (
        title_matrix(history.totals_of(members, "user_id"), history.films)
        .toArrow()
        .sort_by("user_id")
    )


def search_panel(
    history: RatingHistory, panel: pa.Table, thresholds: NeighborThresholds, k: int
) -> DataFrame:
    """Return one row per user in the matrix with whether their ratings vary and up to ``k`` panel neighbours."""
    broadcast_panel = history.ratings.sparkSession.sparkContext.broadcast(panel)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = broadcast_panel.value["title_id"].unique()
        members = Profiles.of(broadcast_panel.value, vocabulary)
        for cells in rebatch_by_key(batches, "user_id", CELLS_PER_SEARCH):
            yield _search_batch(
                Profiles.of(cells, vocabulary),
                members,
                len(vocabulary) + 1,
                thresholds,
                k,
            )

    return (
        history.by_title()
        .sortWithinPartitions("user_id")
        .mapInArrow(search_partition, SEARCH_RESULT_SCHEMA)
    )


def _search_batch(
    users: Profiles,
    members: Profiles,
    n_titles: int,
    thresholds: NeighborThresholds,
    k: int,
) -> pa.RecordBatch:
    has_variance = np.minimum.reduceat(
        users.ratings, users.starts
    ) < np.maximum.reduceat(users.ratings, users.starts)
    min_overlap = np.maximum(users.lengths * thresholds.overlap_pct // 100, 2)
    n_found = np.zeros(len(users.ids), np.int64)
    neighbor_buffer = np.zeros((len(users.ids), k), NEIGHBOR_DTYPE)
    count_dtype = np.min_scalar_type(n_titles)

    for chunk in _iter_chunks(
        np.argsort(members.lengths, kind="stable"), PANEL_CHUNK_SIZE
    ):
        is_rated = np.zeros((n_titles, len(chunk)), count_dtype)
        ratings = np.zeros((n_titles, len(chunk)))
        for column, member in enumerate(chunk):
            span = slice(
                members.starts[member], members.starts[member] + members.lengths[member]
            )
            (
                is_rated[members.titles[span], column],
                ratings[members.titles[span], column],
            ) = (1, members.ratings[span])

        pending_rows = np.flatnonzero(
            has_variance & (n_found < k) & (min_overlap <= members.lengths[chunk].max())
        )
        for rows, cell_indices in _iter_dense_blocks(users, pending_rows):
            title_indices = users.titles[cell_indices]
            row, column = np.nonzero(
                is_rated[title_indices].sum(axis=1, dtype=count_dtype)
                >= min_overlap[rows[0]]
            )
            flat_idx = title_indices[row] * len(chunk) + column[:, None]
            n_common, correlation = _correlate(
                users.ratings[cell_indices][row],
                ratings.take(flat_idx),
                is_rated.take(flat_idx),
            )
            user_idx = rows[row]
            neighbor_id = members.ids[chunk][column]

            is_similar = (
                np.round(correlation * ROUND_HALF_UP_FACTOR, SCORE_DECIMALS)
                >= thresholds.min_correlation
            )
            is_match = is_similar & (neighbor_id != users.ids[user_idx])
            user_idx = user_idx[is_match]
            entries = np.rec.fromarrays(
                [neighbor_id, n_common, correlation], NEIGHBOR_DTYPE
            )[is_match]
            slot = (
                n_found[user_idx]
                + np.arange(len(user_idx))
                - np.searchsorted(user_idx, user_idx)
            )
            in_bounds = slot < k
            neighbor_buffer[user_idx[in_bounds], slot[in_bounds]] = entries[in_bounds]
            np.add.at(n_found, user_idx[in_bounds], 1)

    matches = neighbor_buffer[np.arange(k) < n_found[:, None]]
    entries = pa.StructArray.from_arrays(
        [pa.array(matches[name]) for name in NEIGHBOR_DTYPE.names], NEIGHBOR_DTYPE.names
    )
    neighbors = pa.ListArray.from_arrays(np.append(0, n_found.cumsum()), entries)
    return pa.record_batch(
        {"target_id": users.ids, "varies": has_variance, "neighbors": neighbors}
    )


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _iter_dense_blocks(
    users: Profiles, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small blocks of equal-length ``rows``, each with a user-by-cell array of its cell indices."""
    lengths = users.lengths[rows]
    for length in np.unique(lengths).tolist():
        for block_rows in _iter_chunks(
            rows[lengths == length], max(CELLS_PER_STEP // length, 1)
        ):
            yield block_rows, users.starts[block_rows, None] + np.arange(length)


def _correlate(
    x: np.ndarray, y: np.ndarray, overlap_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's co-rated title count and correlation as defined by ``pearson``, or NaN if undefined."""
    x = x * overlap_mask
    n, sum_x, sum_y = (np.einsum("ij->i", terms) for terms in (overlap_mask, x, y))
    sum_xx, sum_yy, sum_xy = (
        np.einsum("ij,ij->i", *factors) for factors in ((x, x), (y, y), (x, y))
    )
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    has_variance = (scaled_var_x > VARIANCE_TOLERANCE * n * (sum_xx + n)) & (
        scaled_var_y > VARIANCE_TOLERANCE * n * (sum_yy + n)
    )
    denominator = np.sqrt(np.where(has_variance, scaled_var_x * scaled_var_y, np.nan))
    return n, np.clip((n * sum_xy - sum_x * sum_y) / denominator, -1, 1)
