"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Ratings compress to a few bytes per row: even a small file is worth splitting, and too large to broadcast.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.fileCompressionFactor": "4",
    # Jobs run many short queries, so cache their generated code and avoid the overhead of web UI metadata.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with ``settings`` overriding the defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("pairwell").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
