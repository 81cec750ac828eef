"""Input table schemas, with batch and streaming readers."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substring_index
from pyspark.sql.types import StructType

from pairwell.functions.times import parse_timestamp
from pairwell.sources.sinks import read_csv
from pairwell.sources.workbooks import (
    DEFAULT_SHEET,
    parse_workbooks,
    skipped_workbooks,
    workbook_lines,
)
from pairwell.workspace import exists, materialize

SCHEMAS = {
    "retail_lines": (
        "invoice string, stock_code string, description string, quantity bigint, "
        "invoice_date timestamp_ntz, price double, customer_id bigint, country string"
    ),
    "cart_lines": "cart_id bigint, stock_code string, added_at timestamp_ntz, country string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_extendedprice double",
    "movies": "item_id bigint, title string, genres string",
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "taste_ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp_ntz",
    "target_users": "user_id bigint, requested_at timestamp_ntz",
    "retail_workbooks": "file_name string, received_at timestamp_ntz, xlsx_bytes binary",
    "movie_files": "file_name string, received_at timestamp_ntz, csv_text string",
    "rating_files": "file_name string, received_at timestamp_ntz, csv_text string",
}

# Stored types that the Parquet reader converts losslessly to a declared type.
COMPATIBLE_TYPES = {"int": "bigint", "float": "double", "timestamp": "timestamp_ntz"}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has an incompatible type."""


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column declared for ``table``, with a compatible type."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in StructType.fromDDL(SCHEMAS[table]):
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name, "missing")
        if expected_type not in (actual_type, COMPATIBLE_TYPES.get(actual_type)):
            errors.append(
                f"{field.name} should be {expected_type} but is {actual_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def read_table(
    spark: SparkSession, data_dir: str, table: str, **export_options: str
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder, after validating its schema.

    If it does not exist, fall back to a raw export: ``movies.csv``, ``ratings.csv`` or ``retail_lines.xlsx``.
    The XLSX reader accepts a ``sheet`` option.
    """
    path = f"{data_dir}/{table}.parquet"
    if table in RAW_EXPORT_READERS and not exists(spark, path):
        suffix, read_export = RAW_EXPORT_READERS[table]
        if exists(spark, export_path := f"{data_dir}/{table}.{suffix}"):
            return read_export(spark, export_path, **export_options)
    validate_schema(spark.read.parquet(path), table)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, received_at, content)`` for a file, or for each file in a folder."""
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        convert_timezone(None, lit("UTC"), "modificationTime").alias("received_at"),
        "content",
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or a folder that receives new files, as a stream."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(_build_stream_glob(data_dir, table))


def count_available_rows(spark: SparkSession, data_dir: str, table: str) -> int:
    """Count the rows currently available to ``stream_table``."""
    if not exists(spark, f"{data_dir}/{table}.parquet"):
        return 0
    return (
        spark.read.schema(SCHEMAS[table])
        .parquet(_build_stream_glob(data_dir, table))
        .count()
    )


def _build_stream_glob(data_dir: str, table: str) -> str:
    """Build a glob for the table path, since the streaming file source accepts a single file only as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir)) + f"/{{{table}.parquet}}"


def _read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["movies"])


def _read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings CSV. It has no multiline fields, so Spark can split a single large file across tasks."""
    raw_ratings = read_csv(
        spark,
        path,
        "user_id bigint, item_id bigint, rating double, rated_at string",
        multiLine="false",
    )
    return raw_ratings.withColumn("rated_at", parse_timestamp(col("rated_at")))


def _read_retail_xlsx(
    spark: SparkSession, path: str, sheet: str = DEFAULT_SHEET
) -> DataFrame:
    parsed = materialize(
        parse_workbooks(
            read_files(spark, path).withColumnRenamed("content", "xlsx_bytes"), sheet
        )
    )
    if skipped := skipped_workbooks(parsed).first():
        raise SchemaError(
            f"{skipped.file_name} cannot stand in for retail_lines: {skipped.reason}"
        )
    return workbook_lines(parsed).drop("file_name", "row_no")


RAW_EXPORT_READERS = {
    "movies": ("csv", _read_movies_csv),
    "ratings": ("csv", _read_ratings_csv),
    "retail_lines": ("xlsx", _read_retail_xlsx),
}
