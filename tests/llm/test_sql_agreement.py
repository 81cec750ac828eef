"""Tests that corpus jobs with reference SQL return the same rows as DuckDB. The edge-case rows are synthetic."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pairwell.llm import jobs
from tests.llm.support import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    enumerate_texts,
    generate_prose,
)
from tests.support import make_arrow_table, assert_same_rows, get_reference_sql

TABLE_SCHEMAS = {
    "documents": DOC_SCHEMA,
    "benchmark": "item_id string, text string",
    "embeddings": "vec_id long, embedding array<float>",
}


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    item = generate_prose(1, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        item.upper(),
        f"{generate_prose(2, 900)} {item}",
        f"É short, ITEM! {item} é short item",
    ]
    vectors = [
        [0.5, -0.25],
        [0.5, -0.25],
        [0.0, 0.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
        [-1.0],
        [],
    ]
    tables = {
        "documents": [*enumerate_texts(texts), (7, item.upper()), (None, item)],
        "benchmark": [
            ("10", item),
            ("9", item),
            ("9", item),
            (None, "x"),
            ("a", "é short item"),
            ("b", None),
        ],
        "embeddings": [(50 * i, vector) for i, vector in enumerate_texts(vectors)]
        + [(0, vectors[0]), (None, [1.0, 1.0])],
    }
    input_dir = tmp_path_factory.mktemp("odd")
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, TABLE_SCHEMAS[name]),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("job", [jobs.search_embeddings, jobs.find_contamination])
def test_job_matches_reference_sql(request, spark, job, tables):
    input_dir = request.getfixturevalue(tables)
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        expected = pa.table(connection.sql(get_reference_sql(job)).arrow())
    assert len(expected) > 0
    assert_same_rows(job(spark, input_dir), expected)
