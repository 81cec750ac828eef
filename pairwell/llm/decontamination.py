"""Detect benchmark contamination in training documents and remove the affected passages or documents.

The benchmark's word windows (n-grams) are hashed and broadcast. Each task hashes the windows of its documents, looks
them up and verifies every hit against the benchmark text, so hash collisions cannot cause false positives. Documents
are never shuffled. A benchmark that exceeds the broadcast limit is partitioned, at the cost of one pass per partition.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased.
"""

import math
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from pairwell.llm.batches import Tokens, broadcast, sliced_udf, utf8_bytes
from pairwell.llm.columns import (
    covered_length,
    replace_spans,
    unique_column_name,
    sanitize_text,
)
from pairwell.workspace import materialize

# Lower-cases ASCII letters and maps separators to spaces before comparison.
BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
OVERLAP_SCHEMA = f"n_words long, word_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}, items array<string>"


@dataclass(frozen=True)
class OverlapRule:
    """Contamination thresholds and the size limit for each benchmark broadcast.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A document is
    contaminated if it has at least one matching window and matches cover at least ``min_percent`` percent of its words.
    """

    window_words: int = 13
    min_percent: int = 5
    broadcast_bytes: int = 8 << 20


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated``, overwriting columns with the same names.

    ``n_hit`` counts the words covered by matching windows; ``items`` lists the distinct ``item_id`` values of the
    matched items as sorted strings. Null text is treated as empty in both tables. Items with a null id produce hits
    but are not listed. All rows are preserved, including duplicates, and an empty benchmark produces no hits.
    """
    scanned_df, overlap_col = _scan(docs, benchmark, rule)
    overlap = col(overlap_col)
    return scanned_df.withColumns(
        {
            "n_words": overlap.n_words,
            "n_hit": covered_length(overlap.word_spans),
            "items": sort_array(overlap["items"]),
            "contaminated": _is_contaminated(overlap, rule),
        }
    ).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, leaving the rest unchanged."""
    scanned_df, overlap_col = _scan(docs, benchmark, rule)
    return scanned_df.where(~_is_contaminated(col(overlap_col), rule)).drop(overlap_col)


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Replace each matched passage with a newline. All rows are preserved; null and unmatched texts are unchanged."""
    scanned_df, overlap_col = _scan(docs, benchmark, rule)
    return scanned_df.withColumn(
        "text", replace_spans(make_valid_utf8("text"), col(overlap_col).spans, "\n")
    ).drop(overlap_col)


@dataclass(frozen=True)
class WindowSet:
    """An index of benchmark windows, sorted by hash and stored as byte ranges of the normalized text.

    ``occupied`` is a bitmap of hash prefixes that rejects most document windows with a single lookup.
    """

    text: bytes
    hashes: np.ndarray
    ranges: np.ndarray
    owners: np.ndarray
    item_ids: list[str | None]
    lengths: list[int]
    occupied: np.ndarray
    shift: int

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "WindowSet":
        """Build the index from a table with ``item_id`` and ``text`` columns."""
        text, words = _normalize_and_tokenize(
            *utf8_bytes(items["text"].combine_chunks())
        )
        n_words = np.diff(words.offsets)
        short_item_starts = words.offsets[:-1][(n_words > 0) & (n_words < window_words)]
        starts = np.concatenate([words.windows(window_words)[0], short_item_starts])
        lengths = np.minimum(n_words[words.owners[starts]], window_words)
        hashes = words.hash_range(starts, starts + lengths)
        ranges = np.column_stack(
            [words.starts[starts], words.ends[starts + lengths - 1]]
        ).astype(np.int32)

        n_bits = min(max(len(hashes).bit_length() + 7, 16), 25)
        occupied = np.zeros(1 << n_bits, bool)
        occupied[hashes >> (64 - n_bits)] = True
        order = np.argsort(hashes)
        item_indices = words.owners[starts[order]].astype(np.int32)
        item_ids = items["item_id"].to_pylist()
        distinct_lengths = np.unique(lengths).tolist()
        return cls(
            text,
            hashes[order],
            ranges[order],
            item_indices,
            item_ids,
            distinct_lengths,
            occupied,
            64 - n_bits,
        )

    def probe(self, words: Tokens) -> list[tuple[int, int, int]]:
        """Return sorted ``(start word, end word, hash)`` tuples for the windows whose hash is in the index."""
        hits = []
        for length in self.lengths:
            starts, hashes = words.windows(length)
            candidates = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            matches = candidates[
                self.hashes.take(
                    self.hashes.searchsorted(hashes[candidates]), mode="clip"
                )
                == hashes[candidates]
            ]
            hits += zip(
                starts[matches].tolist(),
                (starts[matches] + length).tolist(),
                hashes[matches].tolist(),
            )
        return sorted(hits)

    def verify(self, window_hash: int, passage: bytes) -> set[str | None]:
        """Return the ids of items with a window that exactly matches the words of ``passage``."""
        start, end = (
            self.hashes.searchsorted(np.uint64(window_hash), side)
            for side in ("left", "right")
        )
        words = passage.split()
        matches = (
            entry
            for entry in range(start, end)
            if self.text[slice(*self.ranges[entry])].split() == words
        )
        return {self.item_ids[self.owners[entry]] for entry in matches}


def _is_contaminated(overlap: Column, rule: OverlapRule) -> Column:
    return (size(overlap.word_spans) > 0) & (
        100 * covered_length(overlap.word_spans) >= rule.min_percent * overlap.n_words
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, str]:
    """Add an ``OVERLAP_SCHEMA`` struct column to ``docs`` and return the DataFrame and the column name."""
    overlap_col = unique_column_name(docs, "findings")
    part_overlap_col = unique_column_name(docs, "more_findings")
    first_part, *other_parts = _partition_benchmark(benchmark, rule.broadcast_bytes)
    scanned_df = docs.withColumn(overlap_col, _find_overlaps(first_part, rule))
    for part in other_parts:
        merged = col(overlap_col)
        for field in ("word_spans", "spans", "items"):
            merged = merged.withField(
                field,
                array_union(col(overlap_col)[field], col(part_overlap_col)[field]),
            )
        # Materialize intermediate results so a task never needs two benchmark partitions at once.
        scanned_df = (
            materialize(scanned_df)
            .withColumn(part_overlap_col, _find_overlaps(part, rule))
            .withColumn(overlap_col, merged)
            .drop(part_overlap_col)
        )
    return scanned_df, overlap_col


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items so that each partition, excluding its largest item, fits within ``max_bytes``."""
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    n_partitions = 1
    while True:
        partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))
        sizes_df = items_df.groupBy(partition_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_size = sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items_df.where(partition_id == i) for i in range(n_partitions)]
        n_partitions = math.ceil(n_partitions * largest_size / max_bytes)


def _find_overlaps(items_df: DataFrame, rule: OverlapRule) -> Column:
    windows = broadcast(
        items_df.sparkSession, WindowSet.of(items_df.toArrow(), rule.window_words)
    )
    return sliced_udf(lambda texts: _scan_slice(texts, windows.value), OVERLAP_SCHEMA)(
        sanitize_text("text")
    )


def _normalize_and_tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[bytes, Tokens]:
    text = data.tobytes().translate(BYTE_NORMALIZATION_TABLE)
    normalized = np.frombuffer(text, np.uint8)
    return text, Tokens.find(normalized, offsets, normalized != 0x20)


def _scan_slice(texts: pa.Array, windows: WindowSet) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    text, words = _normalize_and_tokenize(data, offsets)
    verify = cache(windows.verify)
    item_ids_by_doc = [set() for _ in texts]
    merged_spans = []
    for start, end, window_hash in windows.probe(words):
        if matched_ids := verify(
            window_hash, text[words.starts[start] : words.ends[end - 1]]
        ):
            item_ids_by_doc[words.owners[start]] |= matched_ids
            if merged_spans and start < merged_spans[-1][1]:
                merged_spans[-1][1] = max(merged_spans[-1][1], end)
            else:
                merged_spans.append([start, end])

    starts, ends = np.array(merged_spans, np.int64).reshape(-1, 2).T
    doc_indices = words.owners[starts]
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def build_spans(doc_starts: np.ndarray, *bounds: np.ndarray) -> pa.ListArray:
        relative = pa.StructArray.from_arrays(
            [pa.array(bound - doc_starts, pa.int32()) for bound in bounds],
            ["start", "end"],
        )
        return pa.ListArray.from_arrays(
            doc_indices.searchsorted(np.arange(len(texts) + 1)), relative
        )

    byte_offsets = (offsets[doc_indices], words.starts[starts], words.ends[ends - 1])
    columns = {
        "n_words": np.diff(words.offsets),
        "word_spans": build_spans(words.offsets[doc_indices], starts, ends),
        "spans": build_spans(
            *(
                position - continuation_bytes.searchsorted(position)
                for position in byte_offsets
            )
        ),
        "items": pa.array(
            [list(item_ids - {None}) for item_ids in item_ids_by_doc],
            pa.list_(pa.string()),
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
