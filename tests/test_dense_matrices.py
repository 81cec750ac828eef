"""Tests that dense matrices keep every entry and that row group sizing limits reader memory as width grows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_repeat, size
from pairwell.sources import sinks
from tests.support import rows

MATRIX_SIZE = 2500
MAX_ROW_GROUP_ENTRIES = 2_000_000


def get_max_row_group_entries(spark, output_dir, table_name):
    """Return the largest value count, including nulls, of any column in any row group of a stored table."""
    footers = [
        pq.read_metadata(path)
        for path in Path(
            sinks.get_latest_version_path(spark, output_dir, table_name)
        ).glob("*.parquet")
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return max(
        row_group.column(i).num_values
        for row_group in row_groups
        for i in range(row_group.num_columns)
    )


def test_oversized_row_is_written_to_its_own_row_group(spark, output):
    width = MAX_ROW_GROUP_ENTRIES + 1
    matrix_df = spark.range(0, 3, 1, 1).select(
        array_repeat("id", width).alias("values")
    )
    assert (
        rows(
            sinks.write_matrix(matrix_df, output, "matrix", width).select(
                size("values")
            )
        )
        == [(width,)] * 3
    )
    assert get_max_row_group_entries(spark, output, "matrix") == width
