"""SentencePiece encoding and decoding, with a lookup table of distinct chunks to speed up encoding.

Normalisation replaces spaces with word boundary markers. As long as no piece crosses a word boundary, a text can be
split into chunks (a word plus its leading markers), and its token ids are the concatenated ids of its chunks. Each
distinct chunk therefore only needs to be segmented once.

Spark counts chunks across the corpus and segments those that occur in more than one slice. The resulting table is
broadcast, and each task joins it to its own chunks and gathers the ids by position, so the texts are never
shuffled. A chunk missing from the table, because it occurs in only one slice or is too rare to fit the size limit,
is segmented once per slice. The ids are the same either way.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length
from sentencepiece import SentencePieceProcessor

from pairwell.llm.batches import broadcast, sliced_udf, iter_slices, utf8_bytes
from pairwell.llm.columns import sanitize_text, expand_struct
from pairwell.workspace import materialize

WORD_BOUNDARY_MARKER = "▁"
SLICE_BYTES = 4 << 20
TABLE_BYTES = 8 << 20

# Appending this to a serialised model overrides its normaliser (field 3), disabling the character map (2), the dummy
# prefix (3) and whitespace collapsing (4). Already normalised text is then segmented as is.
IDENTITY_NORMALIZER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, with and without its normaliser. It is broadcast, so executors need no model file."""

    processor: SentencePieceProcessor
    verbatim: SentencePieceProcessor

    @classmethod
    def read(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file; raise ``ValueError`` if one of its pieces can span two words."""
        serialized = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=serialized)
        for piece in processor.id_to_piece(list(range(len(processor)))):
            if re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece):
                raise ValueError(
                    f"the piece {piece!r} crosses a marker, so words cannot be encoded one by one"
                )
        return cls(
            processor,
            SentencePieceProcessor(model_proto=serialized + IDENTITY_NORMALIZER),
        )

    def chunks(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Normalise and split the texts. Return a flat array of chunks and each text's offsets into it."""
        data, offsets = utf8_bytes(
            pa.array(map(self.processor.normalize, texts.to_pylist()), pa.string())
        )
        first_byte, second_byte, third_byte = WORD_BOUNDARY_MARKER.encode()
        is_marker = (
            (data[:-2] == first_byte)
            & (data[1:-1] == second_byte)
            & (data[2:] == third_byte)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[3 : len(is_marker)] = is_marker[3:] & ~is_marker[:-3]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return chunks, chunk_offsets.searchsorted(offsets)

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids for each chunk."""
        ids = (
            self.verbatim.encode(chunks.to_pylist(), num_threads=1)
            if len(chunks)
            else []
        )
        return pa.array(ids, pa.list_(pa.int32()))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        texts = [
            (
                self.processor.decode(row.values.to_numpy().tolist())
                if row.is_valid
                else None
            )
            for row in ids
        ]
        return pa.array(texts, pa.string())


def encode(
    docs: DataFrame,
    model_path: str,
    table_bytes: int = TABLE_BYTES,
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece token ids of the full text, without BOS/EOS ids or sampling.

    Null or empty text has no ids. All rows are kept, including duplicates. An existing ``ids`` column is replaced.
    ``table_bytes`` limits the total size of the chunks in the broadcast table and does not affect the result.
    ``round_trip`` is equivalent to ``encode`` followed by ``decode``, but uses one Python worker per task, not two.
    """
    model = broadcast(docs.sparkSession, PieceModel.read(model_path))
    chunk_table = broadcast(
        docs.sparkSession,
        build_chunk_table(docs, model_path, table_bytes, text_col)
        .toArrow()
        .combine_chunks(),
    )

    def encode_texts(texts: pa.Array) -> pa.StructArray:
        ids = _encode_slice(texts, model.value, chunk_table.value)
        columns = (
            {"ids": ids, "decoded": model.value.decode(ids)}
            if round_trip
            else {"ids": ids}
        )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return expand_struct(
        docs, sliced_udf(encode_texts, schema, SLICE_BYTES)(sanitize_text(text_col))
    )


def decode(docs: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` text column. An empty id list decodes to an empty string, and null stays null."""
    model = broadcast(docs.sparkSession, PieceModel.read(model_path))
    return docs.withColumn(
        "decoded",
        sliced_udf(lambda ids: model.value.decode(ids), "string")(col(ids_col)),
    )


def build_chunk_table(
    docs: DataFrame,
    model_path: str,
    table_bytes: int = TABLE_BYTES,
    text_col: str = "text",
) -> DataFrame:
    """Return ``(chunk, ids)`` for chunks found in multiple slices. If not all fit, keep those in the most slices."""
    model = broadcast(docs.sparkSession, PieceModel.read(model_path))

    def iter_distinct_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch.column(0), SLICE_BYTES):
                yield pa.record_batch({"chunk": model.value.chunks(texts)[0].unique()})

    counts = (
        docs.select(sanitize_text(text_col))
        .mapInArrow(iter_distinct_chunks, "chunk string")
        .groupBy("chunk")
        .count()
    )
    # Bucketing counts on a log scale gives at most a few hundred levels, regardless of corpus size.
    recurring_chunks = materialize(
        counts.where("count > 1").select(
            "chunk", floor(8 * log2("count")).alias("level")
        )
    )
    selected_levels, total_bytes = [], 0
    for level, level_bytes in sorted(
        recurring_chunks.groupBy("level").agg(F.sum(octet_length("chunk"))).collect(),
        reverse=True,
    ):
        total_bytes += level_bytes
        if total_bytes <= table_bytes:
            selected_levels.append(level)
    segment_udf = sliced_udf(lambda chunks: model.value.segment(chunks), "array<int>")
    return recurring_chunks.where(col("level").isin(selected_levels)).select(
        "chunk", segment_udf(col("chunk")).alias("ids")
    )


def _encode_slice(
    texts: pa.Array, model: PieceModel, chunk_table: pa.Table
) -> pa.ListArray:
    chunks, offsets = model.chunks(texts)
    dict_encoded = chunks.dictionary_encode()
    # Build the hash table on the slice's chunks, which are the smaller side of the join.
    matches = pc.index_in(chunk_table["chunk"], dict_encoded.dictionary)
    matched_codes = matches.drop_null().to_numpy()
    unmatched_codes = np.setdiff1d(
        np.arange(len(dict_encoded.dictionary)), matched_codes, assume_unique=True
    )
    ids = [
        *chunk_table["ids"].filter(matches.is_valid()).chunks,
        model.segment(dict_encoded.dictionary.take(unmatched_codes)),
    ]
    row_by_code = np.argsort(np.concatenate([matched_codes, unmatched_codes]))
    ids_by_position = pa.concat_arrays(ids).take(
        row_by_code[dict_encoded.indices.to_numpy()]
    )
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(offsets), ids_by_position.values
    )
