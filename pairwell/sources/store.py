"""Mutable Parquet tables with atomic multi-table commits.

Every write goes to a new folder, called a fragment or piece. A commit atomically publishes a small manifest
listing the fragments of each table. A job that fails before committing leaves the last commit intact. Only one
writer at a time is supported. Nothing is ever deleted: fragments that no recent commit references can be expired.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from pairwell.operators.lookup import get_broadcast_threshold, bloom_filter_join
from pairwell.workspace import create_literal_table, resolve_hadoop_path

# Once a table has this many fragments, the newer ones are compacted to keep reads cheap and manifests small.
MAX_PIECES = 16
# Fragments are sorted by the first key column and use small pages, so key filters benefit from Parquet page skipping.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}
MAX_PUSHDOWN_KEYS = 160
FRAGMENT_COLUMN = "_piece"


@dataclass(frozen=True)
class Table:
    """A table definition. If ``keys`` is set, added rows are upserted on those columns."""

    name: str
    schema: str
    keys: tuple[str, ...] = ()


class TableStore:
    """A snapshot of the tables under ``root`` at the last commit, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = -1
        self._pieces: dict[str, list[str]] = {}
        file_system, pattern = resolve_hadoop_path(spark, f"{root}/_commits/*.json")
        commits = file_system.globStatus(pattern)
        if commits:
            stream = file_system.open(commits[-1].getPath())
            try:
                manifest = json.loads(stream.readAllBytes())
            finally:
                stream.close()
            self.version = manifest["version"]
            self._pieces = manifest["tables"]

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return self.version < 0

    def read(self, table: Table) -> DataFrame:
        """Return the current rows of ``table``."""
        return self._resolve(table, self._pieces.get(table.name, []))

    def read_matching(
        self, table: Table, lookup_df: DataFrame, join_keys: tuple[str, ...] = ()
    ) -> DataFrame:
        """Semi-join the current rows with a materialized ``lookup_df`` on ``join_keys`` (default: the table's keys).

        The smallest values of the table's first key are pushed down as IN filters, and the rest as a range filter. Keys
        such as invoice numbers increase over time, so the scan stays selective when a batch has late-arriving rows.
        """
        sort_key = table.keys[0]
        key_values = [
            row[0]
            for row in lookup_df.select(sort_key)
            .distinct()
            .orderBy(sort_key)
            .take(MAX_PUSHDOWN_KEYS)
        ]
        pushdown_filter = _chunked_isin(sort_key, key_values)
        if len(key_values) == MAX_PUSHDOWN_KEYS:
            pushdown_filter |= col(sort_key) > key_values[-1]
        return (
            self.read(table)
            .where(pushdown_filter)
            .join(lookup_df, list(join_keys or table.keys), "left_semi")
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self._pieces[table.name] = []
        return self._write_piece(table, df)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df``, or upsert it if the table has keys, and return the written rows."""
        if len(self._pieces.get(table.name, [])) >= MAX_PIECES:
            self._merge_newest(table)
        return self._write_piece(table, df)

    def commit(self, version: int | None = None) -> None:
        """Atomically publish all pending writes as ``version``, which defaults to the next version number."""
        version = self.version + 1 if version is None else version
        file_system, commit_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_commits/{version:012d}.json"
        )
        _, staging_path = resolve_hadoop_path(
            self.spark, f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        )
        stream = file_system.create(staging_path)
        try:
            stream.write(
                json.dumps({"version": version, "tables": self._pieces}).encode()
            )
        finally:
            stream.close()
        if file_system.exists(commit_path) or not file_system.rename(
            staging_path, commit_path
        ):
            raise RuntimeError(
                f"version {version} of {self.root} was committed by another writer"
            )
        self.version = version

    def _resolve(self, table: Table, fragments: list[str]) -> DataFrame:
        """Return the latest row per key. The first and largest fragment is only filtered, never aggregated."""
        if len(fragments) < 2 or not table.keys:
            return self._scan(table, fragments).drop(FRAGMENT_COLUMN)
        base = self._scan(table, fragments[:1]).drop(FRAGMENT_COLUMN)
        changes = self._scan(table, fragments[1:])
        value_struct = struct(
            *(name for name in base.columns if name not in table.keys)
        )
        latest_rows = (
            changes.groupBy(*table.keys)
            .agg(max_by(value_struct, FRAGMENT_COLUMN).alias("row"))
            .select(*table.keys, "row.*")
        )
        if self._n_bytes(table, fragments[0]) > get_broadcast_threshold(self.spark):
            unchanged_rows = bloom_filter_join(
                base, changes.select(*table.keys), "left_anti"
            )
        else:
            unchanged_rows = base.join(
                changes.select(*table.keys), list(table.keys), "left_anti"
            )
        return latest_rows.unionByName(unchanged_rows).select(base.columns)

    def _merge_newest(self, table: Table) -> None:
        """Compact recent fragments. To limit write amplification, include one only when newer ones total half its size."""
        fragments = self._pieces[table.name]
        sizes = [self._n_bytes(table, fragment) for fragment in fragments]
        start_index = next(
            (i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])),
            len(fragments) - 2,
        )
        self._pieces[table.name] = fragments[:start_index]
        merged = self._resolve(table, fragments[start_index:])
        self._write_piece(
            table,
            (
                merged.repartitionByRange(*table.keys)
                if table.keys
                else merged.hint("rebalance")
            ),
        )

    def _n_bytes(self, table: Table, fragment: str) -> int:
        file_system, path = resolve_hadoop_path(
            self.spark, f"{self.root}/{table.name}/{fragment}"
        )
        return file_system.getContentSummary(path).getLength()

    def _write_piece(self, table: Table, df: DataFrame) -> DataFrame:
        fragments = self._pieces.setdefault(table.name, [])
        fragment = f"{self.version + 1:012d}-{uuid.uuid4().hex}"
        columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(table.schema)
        ]
        df = df.select(*columns, lit(len(fragments)).alias(FRAGMENT_COLUMN))
        writer = (
            df.sortWithinPartitions(table.keys[0]).write.options(**SMALL_PAGE_OPTIONS)
            if table.keys
            else df.write
        )
        writer.parquet(f"{self.root}/{table.name}/{fragment}")
        fragments.append(fragment)
        return self._scan(table, [fragment]).drop(FRAGMENT_COLUMN)

    def _scan(self, table: Table, fragments: list[str]) -> DataFrame:
        schema = f"{table.schema}, {FRAGMENT_COLUMN} int"
        if not fragments:
            return create_literal_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{table.name}/{fragment}" for fragment in fragments)
        )


def open_store(
    spark: SparkSession, root: str, initialize: Callable[[TableStore], object]
) -> TableStore:
    """Open a store. If it has no commits yet, populate it with ``initialize`` and commit."""
    store = TableStore(spark, root)
    if store.is_new:
        initialize(store)
        store.commit()
    return store


def _chunked_isin(column_name: str, values: list) -> Column:
    """Build an IN filter in chunks of up to ten values, since Parquet checks longer lists only by min/max range."""
    if len(values) <= 10:
        return col(column_name).isin(values)
    return _chunked_isin(column_name, values[::2]) | _chunked_isin(
        column_name, values[1::2]
    )
