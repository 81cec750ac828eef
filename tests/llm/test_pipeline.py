"""Tests for the corpus pipeline with injected defects. The texts, benchmark item and email address are synthetic."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, generate_prose

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, n_replaced int"
BENCHMARK_TEXT = generate_prose(500, 30)


@pytest.fixture
def folder(frame, tmp_path) -> str:
    frame([(i, 1) for i in range(0, 40, 2)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    frame([(0, BENCHMARK_TEXT)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_or_transforms_expected_documents(
    spark, frame, folder, piece_model
):
    texts = {i: generate_prose(i, 100 + 40 * i) for i in range(40)}
    texts |= {i: generate_prose(i, 80).replace(" ", "$$$ ") for i in range(40, 50)} | {
        50: None,
        51: "",
    }
    texts |= {
        60: texts[3],
        61: texts[39] + " Ta.",
        70: generate_prose(70, 90) + " " + BENCHMARK_TEXT,
    }
    texts |= {
        80: generate_prose(80, 200) + " Ask Mr. Smithington at jo@example.com",
        None: generate_prose(90, 200),
    }
    rows = [
        (doc_id, text, None, "web", len(text or ""), 7, 8)
        for doc_id, text in texts.items()
    ]
    docs, dropped_ids = frame(rows + rows[:1], DOCUMENT_SCHEMA), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_docs = spark.read.parquet(f"{folder}/{name}")
        assert output_docs.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_docs.select("doc_id"))
                .collect()
            )
        )
        docs = output_docs
    assert dropped_ids == [list(range(40, 52)), [0, 60, 61], [70], []]
    assert all(row[2:] == (None, "web", len(row.text), 7, 8) for row in docs.collect())

    final_texts = collect_by_id(docs, "text")
    assert [
        doc_id for doc_id, text in final_texts.items() if text != texts[doc_id]
    ] == [80]
    assert "Smithington" not in final_texts[80] and "jo@example" not in final_texts[80]
    tokenizer = SentencePieceProcessor(model_file=piece_model)
    _, encode = corpus_pipeline.STAGES[-1]
    assert collect_by_id(encode(spark, docs, folder), "ids") == {
        doc_id: tokenizer.encode(text) for doc_id, text in final_texts.items()
    }


@pytest.mark.parametrize(
    ("name", "n_kept"),
    list(zip(dict(corpus_pipeline.STAGES), [12, 5, 21, 21, 21], strict=True)),
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, frame, folder, name, n_kept
):
    # Three of the seven texts have no words. None of the IDs are labelled, so the classifier keeps the other four.
    rows = [
        (doc_id, text, None, None, None, None, None)
        for text in EDGE_CASE_TEXTS
        for doc_id in (None, 1, 1)
    ]
    assert (
        len(
            dict(corpus_pipeline.STAGES)[name](
                spark, frame(rows, DOCUMENT_SCHEMA), folder
            ).collect()
        )
        == n_kept
    )


def test_empty_corpus_returns_empty_result(spark, frame, folder):
    frame([], DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result.collect() == []
    )
