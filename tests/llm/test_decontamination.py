"""Tests for benchmark overlap against a brute-force n-gram search. All benchmark items are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from pairwell.llm import batches, jobs
from pairwell.llm.decontamination import (
    OverlapRule,
    benchmark_overlap,
    remove_benchmark_passages,
    drop_contaminated,
)
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    enumerate_texts,
)
from tests.support import get_physical_plan

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlap(texts: dict, items: list[tuple], ngram_size: int = 13) -> dict:
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ):
        for start in range(max(len(words) - ngram_size + 1, 1)):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                str(item_id)
            )
    result = {}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in texts.items()):
        hits, matched_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    hits.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        result[doc_id] = (
            len(words),
            len(hits),
            sorted(matched_ids),
            bool(hits) and 20 * len(hits) >= len(words),
        )
    return result


def collect_overlap_by_id(result) -> dict:
    return {
        row.doc_id: (row.n_words, row.n_hit, row["items"], row.contaminated)
        for row in result.collect()
    }


@pytest.fixture
def random_case() -> tuple[list, list]:
    rng = random.Random(4)

    def generate_text(n_words: int) -> str:
        words = rng.choices(["a", "B", "b", "é", "É", "7", "ab"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    texts = [generate_text(rng.randint(0, 90)) for _ in range(80)]
    return enumerate_texts(texts + EDGE_CASE_TEXTS), enumerate_texts(
        [generate_text(n) for n in range(2, 14)]
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 100])
def test_overlap_matches_brute_force_with_single_or_multiple_broadcasts(
    frame, random_case, broadcast_bytes
):
    docs, items = random_case
    result = benchmark_overlap(
        frame(docs, DOC_SCHEMA),
        frame(items, ITEM_SCHEMA),
        OverlapRule(5, broadcast_bytes=broadcast_bytes),
    )
    assert collect_overlap_by_id(result) == brute_force_overlap(dict(docs), items, 5)


def test_hash_collisions_cause_no_false_positives(frame, random_case, monkeypatch):
    monkeypatch.setattr(batches, "HASH_BASE", 1)
    assert (
        len(
            set(
                batches.RollingHash(np.array([1, 2, 2, 1], np.uint8))(
                    np.array([0, 2]), np.array([2, 4])
                )
            )
        )
        == 1
    )
    docs, items = random_case
    result = benchmark_overlap(
        frame(docs, DOC_SCHEMA), frame(items, ITEM_SCHEMA), OverlapRule(5)
    )
    assert collect_overlap_by_id(result) == brute_force_overlap(dict(docs), items, 5)


def test_drops_documents_at_five_percent_overlap_and_removes_passages(frame):
    items = frame([(1, "Blue whale?")], ITEM_SCHEMA)
    texts = [
        "x " * 38 + "blue whale",
        "x " * 39 + "blue whale",
        "😀 é, BLUE-whale! blue é",
        None,
    ]
    docs = frame(enumerate_texts(texts), DOC_SCHEMA)
    assert collect_by_id(drop_contaminated(docs, items), "text") == {
        1: texts[1],
        3: None,
    }
    cleaned = collect_by_id(remove_benchmark_passages(docs, items), "text")
    assert cleaned == {
        0: "x " * 38 + "\n",
        1: "x " * 39 + "\n",
        2: "😀 é, \n! blue é",
        3: None,
    }


def test_overlap_handles_nulls_duplicates_and_empty_inputs(frame):
    docs = frame(
        [(None, "a b", "x", "y")] * 2, f"{DOC_SCHEMA}, items string, findings string"
    )
    items = frame(
        [(None, "a"), (10, "b"), (10, "b"), (9, "B"), (3, None), (4, "...")],
        ITEM_SCHEMA,
    )
    result = benchmark_overlap(docs, items)
    assert [(row.n_hit, row["items"], row.findings) for row in result.collect()] == [
        (2, ["10", "9"], "y")
    ] * 2
    assert collect_overlap_by_id(benchmark_overlap(docs, frame([], ITEM_SCHEMA))) == {
        None: (2, 0, [], False)
    }
    assert benchmark_overlap(frame([], DOC_SCHEMA), items).collect() == []


def test_find_contamination_matches_brute_force_without_shuffle(spark, data_dir):
    texts = collect_by_id(jobs.read_corpus_table(spark, data_dir, "documents"), "text")
    expected = brute_force_overlap(
        texts, jobs.read_corpus_table(spark, data_dir, "benchmark").collect()
    )
    result = jobs.find_contamination(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result) and any(
        contaminated for *_, contaminated in expected.values()
    )
    assert sorted(result.collect()) == [
        (
            doc_id,
            n_words,
            n_hit,
            len(items),
            hashlib.sha256(",".join(items).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, (n_words, n_hit, items, contaminated) in sorted(expected.items())
    ]
