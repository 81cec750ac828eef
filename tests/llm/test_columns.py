"""Tests for the array and span expressions shared by the operators."""

import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, lit

from pairwell.llm.columns import (
    covered_length,
    find_matches,
    replace_spans,
    prefix_scan,
    unique_column_name,
)
from tests.llm.support import DOC_SCHEMA, collect_by_id, enumerate_texts


def test_prefix_scan_returns_running_totals_for_any_length(frame):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    result = frame(
        enumerate_texts(arrays), "doc_id long, values array<int>"
    ).withColumn("totals", prefix_scan(col("values")))
    assert collect_by_id(result, "totals") == {
        i: list(accumulate(array)) for i, array in enumerate(arrays)
    }


def test_find_matches_returns_code_point_offsets(frame):
    texts = ["", "none", "12", "😀12 é 345𝒳6", "7 " * 3000]
    result = frame(enumerate_texts(texts), DOC_SCHEMA).withColumn(
        "found", find_matches(col("text"), r"\d+")
    )
    expected = {
        i: [(*match.span(), match[0]) for match in re.finditer(r"\d+", text)]
        for i, text in enumerate(texts)
    }
    assert collect_by_id(result, "found") == expected


def test_overlapping_spans_are_merged_for_length_and_replacement(frame):
    rng = random.Random(1)
    text = "ab😀defghijklmnopqrsé"
    span_lists = [
        [tuple(sorted(rng.sample(range(len(text) + 1), 2))) for _ in range(i % 4)]
        for i in range(40)
    ]
    df = frame(
        enumerate_texts(span_lists),
        "doc_id long, spans array<struct<start: int, end: int>>",
    )
    result = df.select(
        "doc_id",
        covered_length(col("spans")),
        replace_spans(lit(text), col("spans"), "#"),
    )
    for i, length, replaced in result.collect():
        covered = {
            position for start, end in span_lists[i] for position in range(start, end)
        }
        assert length == len(covered)
        assert replaced == re.sub(
            "#+", "#", "".join("#" if j in covered else c for j, c in enumerate(text))
        )


def test_unique_column_name_avoids_case_insensitive_collisions(frame):
    assert unique_column_name(frame([], "Score int, score_ int"), "score") == "score__"
