"""Read and write versioned result tables under a job's output folder.

Each write creates a new version, such as ``<folder>/<name>/v000001``, and adds a completion marker as its last
step. Readers use the highest complete version. Overwrites are therefore atomic, a failed job leaves the
previous result readable, and nothing is ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5, regexp_replace, substring
from pyspark.sql.types import StructType

from pairwell.workspace import exists, list_folder, resolve_hadoop_path

COMPLETION_MARKER = "_COMPLETE"
VERSION_NAME_FORMAT = "v{:06d}"
PARTITION_KEY = "partition_key"
REPLACED_PARTITIONS_DIR = "_replaced"
DRAFTS, EARLIER_EXPORTS = "_drafts", "_earlier"
ENTRIES_PER_ROW_GROUP = 2_000_000

# Quotes are doubled rather than escaped with a backslash, and leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@contextmanager
def new_version(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield the path for the next version, and mark it complete if the block exits without an error."""
    table_path = f"{folder}/{name}"
    path = f"{table_path}/{VERSION_NAME_FORMAT.format(max(_list_versions(spark, table_path), default=0) + 1)}"
    yield path
    file_system, marker_path = resolve_hadoop_path(spark, f"{path}/{COMPLETION_MARKER}")
    file_system.createNewFile(marker_path)


def get_latest_version_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the path of the latest complete version, or raise ``FileNotFoundError`` if there is none."""
    for version in sorted(_list_versions(spark, f"{folder}/{name}"), reverse=True):
        path = f"{folder}/{name}/{VERSION_NAME_FORMAT.format(version)}"
        if exists(spark, f"{path}/{COMPLETION_MARKER}"):
            return path
    raise FileNotFoundError(f"{folder} holds no complete version of {name}")


def write_table(
    frame: DataFrame, folder: str, name: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write a new version of a Parquet table and read it back."""
    with new_version(frame.sparkSession, folder, name) as path:
        frame.write.options(**(options or {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_matrix(frame: DataFrame, folder: str, name: str, n_columns: int) -> DataFrame:
    """Write a table whose rows each hold an array of up to ``n_columns`` entries, using ``write_table``.

    Spark decodes thousands of rows per batch regardless of their width, but never more than one row group. Nulls
    take almost no disk space, so row groups are sized by entry count instead of bytes.
    """
    rows_per_group = max(ENTRIES_PER_ROW_GROUP // max(n_columns, 1), 1)
    return write_table(
        frame, folder, name, {"parquet.block.row.count.limit": str(rows_per_group)}
    )


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest complete version of a table written by ``write_table``."""
    return spark.read.parquet(get_latest_version_path(spark, folder, name))


@contextmanager
def new_export(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path, and move it to ``<folder>/<name>`` if the block exits without an error.

    Intended for consumers that need an unversioned path. Any previous export, even a partial one, moves to ``_earlier``.
    """
    export_id = uuid.uuid4().hex
    staging_path = f"{folder}/{DRAFTS}/{name}-{export_id}"
    yield staging_path
    if exists(spark, f"{folder}/{name}"):
        _move(
            spark, f"{folder}/{name}", f"{folder}/{EARLIER_EXPORTS}/{name}-{export_id}"
        )
    _move(spark, staging_path, f"{folder}/{name}")


def export_parquet(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Export Parquet files to an unversioned folder and read them back."""
    with new_export(frame.sparkSession, folder, name) as path:
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(f"{folder}/{name}")


def export_csv(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Export CSV files to an unversioned folder and read them back."""
    with new_export(frame.sparkSession, folder, name) as path:
        frame.write.options(**CSV_OPTIONS, lineSep="\n").csv(path)
    return read_csv(frame.sparkSession, f"{folder}/{name}", frame.schema, lineSep="\n")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read well-formed CSV files with headers. An empty field is null, and ``""`` is an empty string.

    Pass ``multiLine="false"`` if no field contains a line break; Spark can then split a large file.
    """
    # With the default nullValue, the reader would also parse quoted empty strings as null.
    reader_options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **options,
    }
    return spark.read.schema(schema).options(**reader_options).csv(path)


def write_partitioned(frame: DataFrame, folder: str, name: str, by: str) -> DataFrame:
    """Write a table partitioned by the string column ``by`` and read it back."""
    keyed_df = frame.withColumn(PARTITION_KEY, _partition_key(col(by))).hint(
        "rebalance", PARTITION_KEY
    )
    with new_version(frame.sparkSession, folder, name) as path:
        keyed_df.write.partitionBy(PARTITION_KEY).parquet(path)
    return read_partitioned(frame.sparkSession, folder, name, frame.schema)


def replace_partition(
    frame: DataFrame, folder: str, name: str, partition_value: str
) -> DataFrame:
    """Overwrite one partition with ``frame``, which may be empty, and return the written rows."""
    spark = frame.sparkSession
    key = spark.range(1).select(_partition_key(lit(partition_value))).first()[0]
    return write_table(
        frame,
        f"{get_latest_version_path(spark, folder, name)}/{REPLACED_PARTITIONS_DIR}",
        key,
    )


def read_partitioned(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    partition_value: str | None = None,
) -> DataFrame:
    """Read a partitioned table, pruning to a single partition if ``partition_value`` is given."""
    path = get_latest_version_path(spark, folder, name)
    df = spark.read.schema(
        StructType(list(schema)).add(PARTITION_KEY, "string")
    ).parquet(path)
    for key in list_folder(spark, f"{path}/{REPLACED_PARTITIONS_DIR}"):
        try:
            replacement = read_result(spark, f"{path}/{REPLACED_PARTITIONS_DIR}", key)
        except FileNotFoundError:
            continue
        df = df.where(col(PARTITION_KEY) != key).union(
            replacement.select(*schema.names, lit(key))
        )
    if partition_value is not None:
        df = df.where(col(PARTITION_KEY) == _partition_key(lit(partition_value)))
    return df.drop(PARTITION_KEY)


def _move(spark: SparkSession, source: str, target: str) -> None:
    (file_system, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if not (
        file_system.mkdirs(target_path.getParent())
        and file_system.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def _list_versions(spark: SparkSession, table_path: str) -> list[int]:
    return [
        int(name[1:])
        for name in list_folder(spark, table_path)
        if name[0] == "v" and name[1:].isdecimal()
    ]


def _partition_key(value: Column) -> Column:
    """Build a short ASCII folder name from any string, distinct even for values that differ only in case."""
    prefix = substring(regexp_replace(value, "[^A-Za-z0-9]", ""), 1, 40)
    return concat(prefix, lit("-"), md5(value))
