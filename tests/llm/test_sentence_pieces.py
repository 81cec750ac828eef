"""Tests that chunked encoding matches SentencePiece's encoding of the full text."""

import hashlib
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from pairwell.llm import jobs
from pairwell.llm.sentence_pieces import PieceModel, build_chunk_table, decode, encode
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    enumerate_texts,
)


@pytest.fixture(scope="module")
def library(piece_model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_model)


@pytest.mark.parametrize("table_bytes", [0, 60, 1 << 20])
def test_encode_and_decode_match_sentencepiece_for_any_table_size(
    frame, piece_model, library, table_bytes
):
    rng = random.Random(5)
    fragments = [" ", " ", "  ", " " * 19, "▁", "\n", "\r", "\t"]
    fragments += ["the", "ing", "é", "😀", "ﬁ", "\x00", "<s>", "12", "{", "漢"]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "▁",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(400)),
    ]
    result = decode(
        encode(
            frame(enumerate_texts(texts), DOC_SCHEMA).repartition(3),
            piece_model,
            table_bytes,
        ),
        piece_model,
    )
    expected = [
        (i, ids, library.decode(ids))
        for i, ids in enumerate(library.encode([text or "" for text in texts]))
    ]
    assert sorted(result.select("doc_id", "ids", "decoded").collect()) == expected


def test_chunk_table_deduplicates_recurring_chunks_and_respects_size_limit(
    frame, piece_model, library
):
    df1, df2, df3 = (
        frame([(0, text)], DOC_SCHEMA)
        for text in ("the cat the end", "the cat sat", "the dog")
    )
    docs = df1.union(df2).union(df3)
    recurring_chunks = [(f"▁{word}", library.encode(word)) for word in ("cat", "the")]
    assert sorted(build_chunk_table(docs, piece_model).collect()) == recurring_chunks
    assert [
        row.chunk
        for row in build_chunk_table(docs, piece_model, table_bytes=8).collect()
    ] == ["▁the"]


def test_handles_edge_case_rows(frame, piece_model, library):
    result = encode(
        frame([(None, "a b", "old")] * 2, f"{DOC_SCHEMA}, ids string"), piece_model
    )
    assert result.collect() == [(None, "a b", library.encode("a b"))] * 2
    encoded_df = frame([(0, None), (1, [])], "doc_id long, ids array<int>")
    assert collect_by_id(decode(encoded_df, piece_model), "decoded") == {0: None, 1: ""}
    assert (
        decode(encode(frame([], DOC_SCHEMA), piece_model), piece_model).collect() == []
    )


def test_rejects_model_with_pieces_spanning_word_boundaries(piece_model, tmp_path):
    # Append one synthetic piece to the serialized model.
    piece = "of▁the".encode()
    path = tmp_path / "phrases.model"
    path.write_bytes(
        Path(piece_model).read_bytes()
        + bytes([10, len(piece) + 2, 10, len(piece)])
        + piece
    )
    with pytest.raises(ValueError, match="crosses a marker"):
        PieceModel.read(str(path))


def test_job_hashes_match_sentencepiece_output(spark, small_data_dir, library):
    def hash_text(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_by_id(
        jobs.read_corpus_table(spark, small_data_dir, "documents"), "text"
    )
    encoded = sorted((doc_id, library.encode(text)) for doc_id, text in texts.items())
    expected = [
        (doc_id, len(ids), hash_text(",".join(map(str, ids))), hash_text(texts[doc_id]))
        for doc_id, ids in encoded
    ]
    assert sorted(jobs.tokenize_round_trip(spark, small_data_dir).collect()) == expected
