"""Index arithmetic for sparse matrix multiplication within a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRODUCTS_PER_STRIPE = 200_000


def find_run_starts(values: pa.ChunkedArray) -> np.ndarray:
    """Return the indices where a value differs from the previous one, treating nulls as equal."""
    return pc.run_end_encode(values.combine_chunks()).run_ends.to_numpy()[:-1]


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``key`` into tables of about ``target_rows`` rows, never splitting a key across tables."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            table = pa.Table.from_batches(pending)
            if len(run_starts := find_run_starts(table[key])):
                yield table.slice(0, run_starts[-1])
                pending = table.slice(run_starts[-1]).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def iter_sparse_product_indices(
    rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``(left, right)`` indices of all terms in a sparse product, one stripe of complete rows at a time.

    Left entry ``i`` contributes to output row ``rows[i]`` and pairs with the ``lengths[i]`` right entries
    starting at offset ``starts[i]``.
    """
    left_indices = np.flatnonzero(lengths)
    if not len(left_indices):
        return
    # Downcast because NumPy uses a linear-time radix sort for narrow integer types.
    left_indices = left_indices[
        np.argsort(
            rows[left_indices].astype(np.min_scalar_type(rows.max())), kind="stable"
        )
    ]
    stripe_ids = np.cumsum(np.bincount(rows, lengths)) // PRODUCTS_PER_STRIPE
    for stripe in np.split(
        left_indices, np.flatnonzero(np.diff(stripe_ids[rows[left_indices]])) + 1
    ):
        counts = lengths[stripe]
        yield np.repeat(stripe, counts), np.arange(counts.sum()) + np.repeat(
            starts[stripe] - (np.cumsum(counts) - counts), counts
        )
