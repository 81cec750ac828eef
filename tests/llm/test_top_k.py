"""Tests that threshold-based top-k search matches brute-force scoring of all pairs."""

import math
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pairwell.llm import jobs
from pairwell.llm.top_k import SearchLayout, quantize, top_k
from tests.llm.support import collect_by_id, enumerate_texts
from tests.support import watch_writes

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries):
        scores = sorted(
            (-sum(x * y for x, y in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(("n_lists", "largest"), [(1, 2), (2, 2), (3, 50), (2, 2**28)])
def test_search_is_exact_with_ties_duplicates_and_negative_scores(
    frame, n_lists, largest
):
    rng = random.Random(n_lists)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(5)] + [largest]
        for _ in range(150)
    ]
    vectors += [vectors[0]] * 60 + [[0] * 6, [0] * 5 + [-largest], [1], []]
    rng.shuffle(vectors)
    rows = enumerate_texts(vectors)
    df = frame(rows, VECTOR_SCHEMA)
    result = top_k(
        df, df, 4, SearchLayout(n_lists, queries_per_block=70, candidates_per_block=25)
    )
    assert sorted(result.collect()) == brute_force_top_k(rows, rows, 4)


def test_blocks_emit_bounded_number_of_candidates_per_query(spark, frame):
    rng = random.Random(5)
    rows = enumerate_texts(
        [[round(rng.gauss(0, 100)) for _ in range(16)] for _ in range(20_000)]
    )
    df = frame(rows, VECTOR_SCHEMA)
    candidate_counts = []

    def record_candidate_count(written_df: DataFrame, path: str) -> None:
        if "exact" in written_df.columns:
            candidate_counts.append(spark.read.parquet(path).count())

    with watch_writes(record_candidate_count):
        result = top_k(df.where("vec_id < 10"), df, 5)
    assert sorted(result.collect()) == brute_force_top_k(rows[:10], rows, 5)
    assert 50 <= sum(candidate_counts) < 250


def test_search_is_exact_with_broadcasts_disabled(frame, without_broadcasts):
    rng = random.Random(6)
    rows = enumerate_texts(
        [[rng.randint(-99, 99) for _ in range(6)] for _ in range(120)]
    )
    df = frame(rows, VECTOR_SCHEMA)
    assert sorted(
        top_k(df, df, 3, SearchLayout(3, 50, 50, n_cells=1)).collect()
    ) == brute_force_top_k(rows, rows, 3)


def test_handles_edge_case_rows(frame):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, -9]),
        (2, [4, 4]),
        (3, None),
        (None, [9, 9]),
    ]
    df = frame(
        [(*row, 0, 0) for row in rows], f"{VECTOR_SCHEMA}, score int, query_id int"
    )
    assert sorted(top_k(df, df).collect()) == [(1, 1, 2, -15), (2, 1, 1, -15)]
    assert (
        top_k(df, frame([], VECTOR_SCHEMA)).collect()
        == top_k(frame([], VECTOR_SCHEMA), df).collect()
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(frame):
    vectors = [[0.5, -0.0001], [], None, [1.0, None], [math.nan], [math.inf], [1e30]]
    df = frame(enumerate_texts(vectors), "doc_id long, embedding array<float>")
    quantized = collect_by_id(
        df.withColumn("vector", quantize(col("embedding"))), "vector"
    )
    assert [quantized[i] for i in range(7)] == [
        [512, -1],
        [],
        None,
        None,
        None,
        None,
        None,
    ]


def test_job_returns_top_k_for_every_hundredth_vector(spark, small_data_dir):
    embeddings = collect_by_id(
        jobs.read_corpus_table(spark, small_data_dir, "embeddings"),
        "embedding",
        "vec_id",
    )
    rows = [
        (i, [math.floor(1024 * x) for x in embedding])
        for i, embedding in embeddings.items()
    ]
    expected = brute_force_top_k([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert sorted(jobs.search_embeddings(spark, small_data_dir).collect()) == expected
