"""Every job that has a statement in SQL gives the same rows as DuckDB, through a plan fit for large data."""

import threading

import pytest

from pairwell.cli import discover_jobs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_selected_jobs,
    run_duckdb_query,
    get_reference_sql,
    watch_writes,
)

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

pytestmark = pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if get_reference_sql(job)]
)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Per job, its rows and the plans that it wrote or returned. Streams write from other threads, and share theirs."""
    running, in_streams = threading.local(), []

    def run(job):
        running.plans = []
        result = job(spark, data_dir)
        return result.toArrow(), [
            *running.plans,
            get_physical_plan(result),
            *(in_streams if "stream" in job.__name__ else []),
        ]

    with watch_writes(
        lambda frame, _: getattr(running, "plans", in_streams).append(
            get_physical_plan(frame)
        )
    ):
        with run_selected_jobs(request, run) as futures:
            yield futures


def test_job_agrees_with_sql(job, outcomes, data_dir):
    table, _ = outcomes[job].result()
    assert len(table) > 0
    assert_same_rows(table, run_duckdb_query(data_dir, get_reference_sql(job)))


def test_no_plan_has_a_cross_join_or_python_per_row(job, outcomes):
    _, plans = outcomes[job].result()
    assert len(plans) > 1 or "Writes" not in job.__doc__
    assert not [node for node in FORBIDDEN_PLAN_NODES for plan in plans if node in plan]
