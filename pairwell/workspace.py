"""Shared storage for intermediate results.

A result that is needed more than once is written under ``spark.checkpoint.dir`` and read back.
Unlike a cached block, it survives executor loss, and its size is known afterwards.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, struct

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local sessions fall back to a temp directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pairwell-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in shared storage."""
    return f"{get_shared_root(spark)}/pairwell/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in shared storage."""
    return output_dir or new_shared_path(spark, "output")


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a local, HDFS or object store location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Results must be written elsewhere by then."""
    token = _scoped_scratch.set([])
    try:
        yield
    finally:
        folders = _scoped_scratch.get()
        _scoped_scratch.reset(token)
        for folder in folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.cancelDeleteOnExit(path)
            file_system.delete(path, True)


def write_scratch(frame: DataFrame, options: dict[str, str]) -> tuple[DataFrame, str]:
    """Write to a new scratch directory, deleted on scope or application exit. Return the stored rows and the path."""
    spark = frame.sparkSession
    folder = new_shared_path(spark, "scratch")
    if (scoped_folders := _scoped_scratch.get()) is not None:
        scoped_folders.append(folder)
    frame.write.options(**options).parquet(folder)
    file_system, path = resolve_hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    return spark.read.schema(frame.schema).parquet(folder), folder


def materialize(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage."""
    materialized, _ = write_scratch(frame, {})
    return materialized


@contextmanager
def held_on_disk(frame: DataFrame) -> Iterator[None]:
    """Eagerly persist ``frame`` to executor disk and unpersist it on exit. Results must be written before then.

    Unlike ``materialize``, this preserves the partitioning and the lineage Spark needs to recompute lost partitions.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only uses a persisted DataFrame's partitioning once it has been computed.
        frame.count()
        yield
    finally:
        frame.unpersist()


def create_literal_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Build a small table of settings or fitted values. Unlike ``createDataFrame``, this needs no Python worker."""
    structs = [struct(*map(lit, row)).cast(f"struct<{schema}>") for row in rows]
    # The limit gives the optimizer the row count, so it can eliminate joins with an empty table.
    return spark.tvf.inline(array(*structs).cast(f"array<struct<{schema}>>")).limit(
        len(rows)
    )
