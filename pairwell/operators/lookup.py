"""Joins between a large, skewed fact table and a smaller lookup table of known size."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    xxhash64,
)

from pairwell.workspace import resolve_hadoop_path, write_scratch

BROADCAST_CONFIG_KEY = "spark.pairwell.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024
MIN_SALTS = 16
REPLICATED_BYTES_PER_TASK = 8 * 1024 * 1024
STABLE_TYPES = ("int", "bigint", "string", "date", "timestamp_ntz")
CHECKPOINT_INTERVAL = 5
# The Bloom filter is a table of indexed 64-bit words. Each key sets three bits in one word.
BLOOM_KEYS_PER_WORD = 4
BLOOM_BYTES_PER_WORD = 16

# Disable compression and dictionary encoding so that the size on disk reflects the size in memory.
PLAIN_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v1",
}


@dataclass(frozen=True)
class Lookup:
    """A materialized table and an upper bound on its size in bytes."""

    frame: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` to scratch storage and measure its size."""
        materialized_df, directory = write_scratch(df, PLAIN_PARQUET_OPTIONS)
        file_system, path = resolve_hadoop_path(df.sparkSession, directory)
        return cls(materialized_df, file_system.getContentSummary(path).getLength())

    def where(self, condition: Column) -> "Lookup":
        """Filter rows, keeping the same size bound."""
        return replace(self, frame=self.frame.where(condition))

    def select(self, *columns: Column | str) -> "Lookup":
        """Select columns, keeping the same size bound."""
        return replace(self, frame=self.frame.select(*columns))

    def distinct(self) -> "Lookup":
        """Deduplicate rows, keeping the same size bound."""
        return replace(self, frame=self.frame.distinct())

    def fits_broadcast(self) -> bool:
        """Return whether the table is within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.frame.sparkSession)

    def side(self) -> DataFrame:
        """Return the table with a hint for a join without hot keys: broadcast if it fits, otherwise sort-merge."""
        return (
            broadcast(self.frame)
            if self.fits_broadcast()
            else disable_broadcast(self.frame)
        )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(BROADCAST_BYTES)))


def join_lookup(
    facts: DataFrame, lookup: Lookup, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``lookup`` without shuffling all rows of a hot key into one task.

    A lookup within the broadcast threshold is broadcast. A larger one is replicated once per salt, and each
    key's fact rows are distributed across the replicas. ``how`` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else on
    if lookup.fits_broadcast():
        return facts.join(broadcast(lookup.frame), join_keys, how)
    # Spread a hot key over as many tasks as possible without the replicated lookup outgrowing the fact table.
    n_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = max(
        min(n_partitions, n_partitions * REPLICATED_BYTES_PER_TASK // lookup.n_bytes),
        MIN_SALTS,
    )
    salted_facts = facts.withColumn(
        "_salt", pmod(build_salt_column(facts, join_keys), lit(n_salts))
    )
    replicated_lookup = lookup.frame.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted_facts.join(
        disable_broadcast(replicated_lookup), [*join_keys, "_salt"], how
    ).drop("_salt")


def bloom_filter_join(facts: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Run an exact left_semi or left_anti join against materialized keys, using a Bloom filter to reduce the shuffle.

    Intended for key sets of any size that match a small fraction of ``facts``. The filter is capped at the broadcast
    threshold and rules out most rows, so only possible matches are shuffled. For left_anti, ``facts`` is read twice.
    """
    join_keys = keys_df.columns
    n_words = min(
        keys_df.count() // BLOOM_KEYS_PER_WORD + 1,
        get_broadcast_threshold(facts.sparkSession) // BLOOM_BYTES_PER_WORD,
    )
    if not n_words or facts.select(join_keys).dtypes != keys_df.dtypes:
        return facts.join(keys_df, join_keys, how)
    key_hash = xxhash64(*join_keys)
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    x, y, z = (call_function("shiftleft", one, position) for position in bit_positions)
    word_index = pmod(shiftright(key_hash, 18), lit(n_words))
    bitmask = x.bitwiseOR(y).bitwiseOR(z)
    bloom_filter = broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    may_match = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    joined = facts.join(bloom_filter, may_match, "left_semi").join(
        disable_broadcast(keys_df), join_keys, how
    )
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(facts.join(bloom_filter, may_match, "left_anti"))
    )


def build_salt_column(facts: DataFrame, join_keys: list[str]) -> Column:
    """Build a salt that varies across rows with the same join key and is deterministic across task retries.

    Computed floats and array order can be nondeterministic, so floats are excluded and arrays are sorted. Falls back
    to the source partition id if there are no stable non-key columns to hash.
    """
    hash_columns = []
    for name, data_type in facts.dtypes:
        column = col("`" + name.replace("`", "``") + "`")
        if (
            name not in join_keys
            and data_type.removeprefix("array<").removesuffix(">") in STABLE_TYPES
        ):
            hash_columns.append(
                column if data_type in STABLE_TYPES else sort_array(column)
            )
    return F.hash(*hash_columns) if hash_columns else spark_partition_id()


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the data.

    Spark could otherwise broadcast it based on its much smaller compressed size.
    """
    return df.hint("merge")


def iterate_lookup(
    state: Lookup, step: Callable[[Lookup], DataFrame], iterations: int
) -> Lookup:
    """Apply ``step`` repeatedly, checkpointing the state every ``CHECKPOINT_INTERVAL`` iterations and at the end.

    ``step`` must read its input once and return the same keys with updated numeric values, so that the measured
    size bound stays valid between checkpoints.
    """
    for remaining in reversed(range(iterations)):
        state = (
            replace(state, frame=step(state))
            if remaining % CHECKPOINT_INTERVAL
            else Lookup.of(step(state))
        )
    return state
