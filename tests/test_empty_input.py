"""Tests that every job handles empty tables: reports return their fixed rows and other jobs return none."""

import re
from pathlib import Path

import pytest

from pairwell.cli import discover_jobs
from pairwell.sources.tables import SCHEMAS
from tests.support import (
    InputFolder,
    assert_same_rows,
    run_selected_jobs,
    run_duckdb_query,
    get_reference_sql,
)

JOBS_DOC_PATH = Path(__file__).resolve().parents[1] / "docs" / "jobs.md"

pytestmark = pytest.mark.parametrize("job", discover_jobs().values())


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return InputFolder(tmp_path_factory.mktemp("empty")).add(
        **{table: [] for table in SCHEMAS}
    )


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    with run_selected_jobs(
        request, lambda job: job(spark, empty_dir).toArrow()
    ) as futures:
        yield futures


def test_job_on_empty_tables(job, results, empty_dir):
    query = get_reference_sql(job)
    assert_same_rows(
        results[job].result(), run_duckdb_query(empty_dir, query) if query else []
    )


def test_job_columns_match_documentation(job, results):
    doc_match = re.search(
        rf"^\| `{job.__name__}` \|.*\| (.*) \|$",
        JOBS_DOC_PATH.read_text(),
        re.MULTILINE,
    )
    assert results[job].result().column_names == doc_match[1].replace("**", "").split(
        ", "
    )
