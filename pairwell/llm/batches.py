"""Utilities for running NumPy and Arrow code over a text column in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_SIZE = 1 << 19
HASH_BASE = 0x9E3779B97F4A7C15


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, slice_size: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole rows, about ``slice_size`` bytes or elements each."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    # The UDF is deterministic, but marking it otherwise stops the optimizer from duplicating it in a downstream filter.
    return arrow_udf(apply, return_type).asNondeterministic()


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors do not need this package installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_slices(values: pa.Array, slice_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array. Each exceeds ``slice_size`` by at most its first value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy() + 1) // slice_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


class RollingHash:
    """Hashes any range of an array in constant time. The hash depends on the range's contents, not its position."""

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values), HASH_BASE, np.uint64).cumprod()
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers)])
        self.inverse_powers = np.full(
            len(values) + 1, pow(HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = (
            (self.sums[ends] - self.sums[starts])
            * self.inverse_powers[starts]
            * np.uint64(HASH_BASE)
        )
        return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(HASH_BASE)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts: each token's byte range and text index, and each text's token offsets."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    hash_range: RollingHash

    @classmethod
    def find(
        cls, data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
    ) -> "Tokens":
        """Tokenize ``data`` into runs of bytes where ``token_mask`` is true. Tokens never cross text boundaries."""
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = token_mask[1:] != token_mask[:-1]
        boundaries[offsets] = True
        starts = np.flatnonzero(token_mask & boundaries[:-1])
        ends = np.flatnonzero(token_mask & boundaries[1:]) + 1
        token_offsets = np.searchsorted(starts, offsets)
        hashes = RollingHash(data)(starts, ends)
        return cls(
            starts,
            ends,
            lengths_to_parent_indices(np.diff(token_offsets)),
            token_offsets,
            RollingHash(hashes),
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start token index and hash of every sliding window of ``length`` tokens within a text."""
        last_text_indices = self.owners[length - 1 :]
        starts = np.flatnonzero(
            self.owners[: len(last_text_indices)] == last_text_indices
        )
        return starts, self.hash_range(starts, starts + length)
