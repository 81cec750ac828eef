"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from pairwell.session import build_session
from pairwell.sources.store import TableStore
from pairwell.sources.tables import SCHEMAS
from tests.support import NO_BROADCASTS, InputFolder, make_arrow_table, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
        # Use a time zone with daylight saving to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Build a DataFrame from rows and either a schema or the name of an input table."""
    return lambda records, schema: spark.createDataFrame(
        make_arrow_table(records, schema), SCHEMAS.get(schema, schema)
    )


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> InputFolder:
    return InputFolder(tmp_path / "in put")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time failure just before or just after the next ``TableStore.commit``."""
    original_commit = TableStore.commit

    def inject_failure(after: bool = False) -> None:
        def failing_commit(store: TableStore, version: int | None = None) -> None:
            monkeypatch.setattr(TableStore, "commit", original_commit)
            if after:
                original_commit(store, version)
            raise InterruptedError("simulated stop")

        monkeypatch.setattr(TableStore, "commit", failing_commit)

    return inject_failure


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Treat every table as too large to broadcast."""
    with session_settings(spark, NO_BROADCASTS):
        yield
