"""Fixtures for the corpus tests."""

from collections.abc import Callable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from pairwell.llm.jobs import default_tokenizer_path
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def frame(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[list[tuple], str], DataFrame]:
    """Build a Parquet-backed DataFrame. With literal rows, Spark would evaluate expressions before optimizing them."""

    def create_parquet_df(records: list[tuple], schema: str) -> DataFrame:
        path = tmp_path_factory.mktemp("rows") / "rows.parquet"
        pq.write_table(make_arrow_table(records, schema), path)
        return spark.read.schema(schema).parquet(str(path))

    return create_parquet_df


@pytest.fixture(scope="session")
def piece_model() -> str:
    return default_tokenizer_path()
