"""Helpers for building inputs and comparing results."""

import importlib.util
import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pairwell.operators.lookup import BROADCAST_CONFIG_KEY
from pairwell.sources.tables import SCHEMAS

NAN = float("nan")
NO_BROADCASTS = {
    BROADCAST_CONFIG_KEY: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def day(offset: int) -> datetime:
    """Return midnight ``offset`` days after Monday, 4 January 2010."""
    return datetime(2010, 1, 4) + timedelta(days=offset)


def line(
    invoice: str | None, code: str | None, quantity: int | None = 1, **overrides: object
) -> tuple:
    """Build an invoice line that passes cleaning unless ``overrides`` make it invalid."""
    fields = {
        "description": f"name of {code}",
        "quantity": quantity,
        "at": day(0),
        "price": 2.5,
        "customer": 7,
    }
    return invoice, code, *{**fields, "country": "Germany", **overrides}.values()


def make_basket_lines(
    baskets: Iterable[str], prefix: str = "", **overrides: object
) -> list[tuple]:
    """Build invoice lines from baskets given as strings with one letter per product."""
    return [
        line(f"{prefix}{i}", code, **overrides)
        for i, codes in enumerate(baskets)
        for code in codes
    ]


def make_arrow_table(records: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


class InputFolder:
    """A directory of input tables that supports appending files incrementally."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def add(self, **tables: list[tuple]) -> str:
        """Append one Parquet file to each named table and return the directory path."""
        for table, records in tables.items():
            table_dir = self.folder / f"{table}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            # Write to a hidden file and rename it, so a running stream never reads a partial file.
            pq.write_table(make_arrow_table(records, table), table_dir / "_draft")
            (table_dir / "_draft").rename(
                table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            )
        return self.path


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set Spark config keys. They are unset on exit, so use only keys the session leaves at their defaults."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@contextmanager
def run_selected_jobs(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[Callable, Future]]:
    """Submit ``run`` for each ``job`` in the module's selected tests. Small jobs mostly wait, so run them concurrently."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "job" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run, job)
            for job in dict.fromkeys(test.callspec.params["job"] for test in tests)
        }
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watch_writes(observe: Callable[[DataFrame, str], object]) -> Iterator[None]:
    """Call ``observe(df, path)`` after each Parquet write, since a job returns only a scan of the written files."""
    original_write = DataFrameWriter.parquet

    def write_and_observe(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        observe(writer._df, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_observe)
        yield


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum a metric over the nodes of its final plan whose names start with ``node_prefix``."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        name, children = node.nodeName(), node.children()
        total += (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        nodes += [children.apply(i) for i in range(children.size())]
        nodes += (
            [node.executedPlan()]
            if name == "AdaptiveSparkPlan"
            else [node.plan()] if "QueryStage" in name else []
        )
    return total


def get_reference_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, if any: the constant named after the job in its sibling ``_sql`` module."""
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return pa.table(connection.sql(sql).arrow())


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted so that floating-point noise does not affect the order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(result, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match as multisets, within floating-point tolerance. Two tables must also have the same columns."""
    if isinstance(expected, (DataFrame, pa.Table)):
        assert actual.schema.names == expected.schema.names
        actual, expected = _drop_common_rows(actual, expected)
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _drop_common_rows(*results: DataFrame | pa.Table) -> list[pa.Table]:
    """Use DuckDB to drop exact matches from both sides, which eliminates most rows of a large result."""
    with duckdb.connect() as connection:
        for name, result in zip("ab", results):
            connection.register(
                name, result.toArrow() if isinstance(result, DataFrame) else result
            )
        return [
            pa.table(connection.sql(f"FROM {left} EXCEPT ALL FROM {right}").arrow())
            for left, right in ("ab", "ba")
        ]


def _sort_key(row: Iterable) -> list:
    key = []
    for value in row:
        if value is None or value != value:
            key.append((0, value is None))
        elif isinstance(value, list):
            key.append((1, _sort_key(value)))
        else:
            key.append((1, round(value, 8) if isinstance(value, float) else value))
    return key


def _close(got: object, wanted: object) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
