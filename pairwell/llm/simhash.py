"""Near-duplicate detection with SimHash (Charikar, 2002), using exact comparison of fingerprint tiles.

Fingerprints are deduplicated first, so any number of copies is compared only once. The distinct fingerprints are
packed into tiles by population count (popcount). Two tiles are paired only if their popcounts differ by at most the
radius, and all Hamming distances between them are then computed with XOR and bit counts.

Popcount filtering alone would still compare a constant fraction of all pairs, so tiles are built within hash
partitions called zones. Fingerprints within radius r match on at least one of r + 1 bit bands, and each band's
values are hashed into enough zones to keep every zone small. No edges are missed, and the cost is linear in corpus
size until each band value has its own zone, which at radius 2 takes 17 billion distinct fingerprints.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftright,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from pairwell.llm.batches import lengths_to_parent_indices, sliced_udf
from pairwell.llm.columns import unique_column_name, sanitize_text
from pairwell.operators.graphs import connected_components
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.workspace import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 2
ZONE_SIZE = 8192
TILE_SIZE = 1024
N_SALTS = 1024
MAX_BUFFERED_EDGES = 1 << 20
BUCKET_KEY = ["band", "zone", "population"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``fingerprint``: the 64-bit SimHash of the text, as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in more than half
    of the shingles' XXH64 hashes (seed 42), including duplicates. A text with fewer than ``shingle_words`` words forms
    a single shingle. Null text or text with no words has fingerprint zero.
    """
    fingerprint_udf = sliced_udf(
        partial(_compute_simhashes, shingle_words=shingle_words), "long"
    )
    return docs.withColumn("fingerprint", fingerprint_udf(sanitize_text("text")))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each row of ``docs``, reading only ``doc_id`` and ``text``.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint zero and are matched like any other. Rows with
    duplicate ids are grouped by their own texts. A row with a null id can still connect other rows; a group with
    only null ids has a null ``component_id``.
    """
    rows = _fingerprint_rows(docs, shingle_words)
    groups = _group_fingerprints(rows, radius).select(
        "fingerprint", explode("salts").alias("salt"), "leader.doc_id"
    )
    labelled = rows.join(
        disable_broadcast(groups.withColumnRenamed("doc_id", "component_id")),
        ["fingerprint", "salt"],
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with nulls sorted last. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "number")
    groups = _group_fingerprints(_fingerprint_rows(docs, shingle_words), radius)
    leaders = groups.where(col("first.row_key") == col("leader.row_key")).select(
        col("leader.row_key").alias(key_col)
    )
    # Spark keeps only the first row per key before the shuffle, and the join reuses that shuffle.
    keyed_docs = docs.withColumns(
        {
            key_col: _row_key(),
            rank_col: xxhash64(to_json(struct("*").dropFields("text"))),
        }
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    deduplicated = keyed_docs.withColumn(
        rank_col, row_number().over(dedup_window)
    ).where(col(rank_col) == 1)
    return deduplicated.join(disable_broadcast(leaders), key_col, "left_semi").drop(
        key_col, rank_col
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    zone_size: int = ZONE_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``a < b`` between distinct fingerprints, with the same connectivity as all pairs within ``radius``."""
    if not 0 <= radius < 32:
        raise ValueError("the radius must lie between 0 and 31 bits")
    bucketed = _assign_buckets(fingerprints, radius, zone_size)
    tile_counts = Lookup.of(
        bucketed.groupBy(BUCKET_KEY).agg(ceil(count("*") / tile_size).alias("n_parts"))
    )
    # Split large buckets into multiple tiles, each with its own join key, to avoid skew.
    parts = join_lookup(bucketed, tile_counts, BUCKET_KEY).withColumn(
        "part", pmod(xxhash64("fingerprint"), "n_parts")
    )
    tiles = materialize(
        parts.groupBy(*BUCKET_KEY, "part").agg(
            collect_list("fingerprint").alias("tile")
        )
    )

    tile_key = struct("population", "part")
    candidate_popcount = explode(
        sequence("population", col("population") + radius)
    ).alias("population")
    probes = join_lookup(
        tiles.select(
            "band", "zone", candidate_popcount, tile_key.alias("origin"), "tile"
        ),
        tile_counts,
        BUCKET_KEY,
    )
    probes = probes.withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    other_tiles = disable_broadcast(tiles.withColumnRenamed("tile", "other"))
    pairs = (
        probes.where(col("origin") <= tile_key)
        .join(other_tiles, [*BUCKET_KEY, "part"])
        .select("tile", "other")
    )
    return pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    ).distinct()


def _row_key() -> Column:
    return unhex(
        sha2(
            concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text"), 224
        )
    )


def _fingerprint_rows(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Fingerprint each row. This is the only pass that tokenises text. The salt spreads duplicate texts across tasks."""
    salt = pmod(xxhash64("doc_id"), lit(N_SALTS)).cast("int").alias("salt")
    rows = with_fingerprints(
        docs.select("doc_id", "text", _row_key().alias("row_key"), salt), shingle_words
    )
    return materialize(rows.drop("text"))


def _group_fingerprints(rows: DataFrame, radius: int) -> DataFrame:
    """Return each fingerprint with its ``salts``, its ``first`` row and its component's first row (``leader``)."""
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    fingerprints = rows.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first"), collect_set("salt").alias("salts")
    )
    fingerprints = materialize(fingerprints)
    edges = build_fingerprint_edges(fingerprints, radius)
    # Use each fingerprint's first row as its node, so the smallest node in a component is the leader.
    for endpoint in ("a", "b"):
        nodes = fingerprints.select(
            col("fingerprint").alias(endpoint), col("first").alias(f"first_{endpoint}")
        )
        edges = edges.join(disable_broadcast(nodes), endpoint)
    edges = edges.select(
        least("first_a", "first_b").alias("a"),
        greatest("first_a", "first_b").alias("b"),
    )
    roots = connected_components(edges).withColumnRenamed("node", "first")
    return fingerprints.join(disable_broadcast(roots), "first", "left").withColumn(
        "leader", coalesce("root", "first")
    )


def _assign_buckets(fingerprints: DataFrame, radius: int, zone_size: int) -> DataFrame:
    """Return one row per fingerprint and band, with its BUCKET_KEY columns."""
    n_zones = max(math.ceil(fingerprints.count() / zone_size), 1)
    band_bits = min(64 // (radius + 1), 32)
    bands = [
        shiftright("fingerprint", band * band_bits).bitwiseAND((1 << band_bits) - 1)
        for band in range(radius + 1)
    ]
    zones = array(*(pmod(xxhash64(band), lit(n_zones)) for band in bands))
    popcount = bit_count("fingerprint").alias("population")
    return fingerprints.select(
        "fingerprint", posexplode(zones).alias("band", "zone"), popcount
    )


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's SimHash. Votes are counted per byte, as a histogram of byte values times their bit matrix."""
    hashes = [
        _shingle_hashes(text.lower().split(), shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    lengths = np.array([len(text_hashes) for text_hashes in hashes])
    bin_offsets = 256 * lengths_to_parent_indices(lengths)
    byte_columns = np.concatenate(hashes).view(np.uint8).reshape(-1, 8).T
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(float)
    votes = [
        np.bincount(bin_offsets + values, minlength=256 * len(texts)).reshape(-1, 256)
        @ bits
        for values in byte_columns
    ]
    return pa.array(np.packbits(2 * np.hstack(votes) > lengths[:, None]).view(np.int64))


def _shingle_hashes(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edge_buffer, n_buffered = [], 0
    for batch in batches:
        for left_tile, right_tile in zip(*batch.columns):
            left = left_tile.values.to_numpy()
            right = right_tile.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edge_buffer.append(np.stack([left[rows], right[columns]]))
            n_buffered += len(rows)
            if n_buffered >= MAX_BUFFERED_EDGES:
                yield _spanning_forest(np.hstack(edge_buffer))
                edge_buffer, n_buffered = [], 0
    if edge_buffer:
        yield _spanning_forest(np.hstack(edge_buffer))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a ``(2, n)`` edge array to one edge per non-root node, from the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
