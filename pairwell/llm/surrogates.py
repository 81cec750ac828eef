"""Pseudonymise personal data with realistic surrogates derived from a secret key. Uses only built-in functions.

Surrogates are assigned once for the whole corpus. An entity therefore gets the same surrogate regardless of where
it appears or how it is formatted, no two entities share a surrogate, and no surrogate equals a real entity in the
corpus. Unless there is a collision, a surrogate depends only on the key and the entity, so it is stable across runs.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    format_string,
    left,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from pairwell.llm.columns import unique_column_name, sanitize_text
from pairwell.llm.lookalikes import generate_surrogate, match_mention_format
from pairwell.llm.personal_data import find_mentions, mention_parts, replace_mentions
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.workspace import materialize

ENTITY_KEY = ["kind", "value"]
# Each round tries a larger batch of candidates for the entities that still have no surrogate.
ATTEMPT_ROUNDS = (range(0, 2), range(2, 6), range(6, 14), range(14, 46))


def replace_personal_data(
    docs: DataFrame, secret_key: str, count_col: str = "n_replaced"
) -> DataFrame:
    """Pseudonymise ``text``, and add or replace ``count_col`` with the number of mentions replaced.

    Covers names, email and IP addresses, and phone, card, social security and bank account numbers. Texts without
    mentions, including null and empty texts, are unchanged. All rows are kept regardless of ``doc_id``, and
    duplicate rows get the same text. Anyone with ``secret_key``, or its digest from the query plans, can verify a
    guess at an original value, so keep both private.

    Only mentions are shuffled, unless the edits are too large to broadcast, in which case the texts are shuffled once.
    """
    row_key_col = unique_column_name(docs, "row_key")
    edits_col = unique_column_name(docs, "edits")
    parts = materialize(_explode_mention_parts(docs))
    surrogates = Lookup.of(assign_surrogates(parts, secret_key))
    edits_by_row = Lookup.of(
        _collect_replacements(parts, surrogates).toDF(row_key_col, edits_col)
    )
    docs_with_edits = docs.withColumn(row_key_col, _row_key()).join(
        edits_by_row.side(), row_key_col, "left"
    )
    rewritten_text = replace_mentions(
        sanitize_text("text"), col(edits_col).mention, col(edits_col).replacement
    )
    return docs_with_edits.withColumns(
        {
            "text": when(col(edits_col).isNotNull(), rewritten_text).otherwise(
                col("text")
            ),
            count_col: coalesce(array_size(edits_col), lit(0)).cast("long"),
        }
    ).drop(row_key_col, edits_col)


def assign_surrogates(parts: DataFrame, secret_key: str) -> DataFrame:
    """Return ``(kind, value, surrogate, is_tag)`` for each distinct entity in a ``(kind, value, gender)`` table.

    A candidate is rejected if it collides with a real entity or an assigned surrogate. Collisions between candidates
    are resolved in favour of the earliest attempt. If a format runs out of available values, the entity falls back
    to a unique tag such as ``[ssn-3f09...]``.
    """
    pending = (
        parts.dropna(subset="value")
        .groupBy(*ENTITY_KEY)
        .agg(F.min("gender").alias("gender"))
    )
    pending = materialize(pending)
    reserved = pending.select("kind", col("value").alias("surrogate"))
    round_results = []
    for attempts in ATTEMPT_ROUNDS:
        round_results.append(
            materialize(_resolve_collisions(pending, reserved, secret_key, attempts))
        )
        reserved = reserved.union(round_results[-1].select("kind", "surrogate"))
        pending = materialize(
            pending.join(disable_broadcast(round_results[-1]), ENTITY_KEY, "left_anti")
        )
        if pending.isEmpty():
            break
    fallback_tag = format_string(
        "[%s-%s]", "kind", left(_seed(secret_key, lit(-1)), lit(24))
    )
    assigned = pending.select(
        *ENTITY_KEY, fallback_tag.alias("surrogate"), lit(True).alias("is_tag")
    )
    for round_result in round_results:
        assigned = assigned.union(round_result.withColumn("is_tag", lit(False)))
    return assigned


def _row_key() -> Column:
    """Hash the id and text into a join key. The id is included only to spread duplicate texts across tasks."""
    return unhex(
        sha2(
            concat(xxhash64("doc_id").cast("string"), lit(":"), sanitize_text("text")),
            224,
        )
    )


def _seed(secret_key: str, attempt: Column) -> Column:
    return sha2(
        concat_ws(
            "|",
            lit(hashlib.sha256(secret_key.encode()).hexdigest()),
            *ENTITY_KEY,
            attempt
        ),
        256,
    )


def _explode_mention_parts(docs: DataFrame) -> DataFrame:
    mentions = docs.select(
        _row_key().alias("row_key"),
        find_mentions(sanitize_text("text")).alias("mentions"),
    )
    # Use an outer explode: with an inner one, Spark adds a filter that evaluates the whole search a second time.
    mentions = mentions.select(
        "row_key", posexplode_outer("mentions").alias("position", "mention")
    ).dropna()
    parts = posexplode(mention_parts(col("mention"))).alias("number", "part")
    return mentions.select("row_key", "position", parts).select(
        "row_key", "position", "number", "part.*"
    )


def _resolve_collisions(
    pending: DataFrame, reserved: DataFrame, secret_key: str, attempts: range
) -> DataFrame:
    attempt = col("attempt")
    seeded = pending.withColumn("attempt", explode(lit(list(attempts)))).withColumn(
        "seed", _seed(secret_key, attempt)
    )
    surrogate = generate_surrogate(
        col("kind"), col("value"), col("gender"), col("seed"), attempt
    )
    candidates = seeded.select(*ENTITY_KEY, "attempt", surrogate.alias("surrogate"))
    available = candidates.join(
        disable_broadcast(reserved), ["kind", "surrogate"], "left_anti"
    )
    deduplicated = available.groupBy("kind", "surrogate").agg(
        F.min(struct("attempt", "value")).alias("first")
    )
    return deduplicated.groupBy("kind", "first.value").agg(
        min_by("surrogate", "first.attempt").alias("surrogate")
    )


def _collect_replacements(parts: DataFrame, surrogates: Lookup) -> DataFrame:
    """Collect the ordered ``(mention, replacement)`` pairs per row key. ``collect_set`` deduplicates repeated rows."""

    def collect_sorted_set(*fields: Column | str) -> Column:
        return sort_array(collect_set(struct(*fields)))

    replacement = (
        when(col("surrogate").isNull(), col("written"))
        .when(col("is_tag"), col("surrogate"))
        .otherwise(match_mention_format(col("written"), col("kind"), col("surrogate")))
    )
    replaced = join_lookup(parts, surrogates, ENTITY_KEY, "left").withColumn(
        "replacement", replacement
    )
    mentions = replaced.groupBy("row_key", "position").agg(
        collect_sorted_set("number", "written", "replacement").alias("parts")
    )
    old_text = array_join("parts.written", " ")
    new_text = array_join("parts.replacement", " ")
    return mentions.groupBy("row_key").agg(
        collect_sorted_set(
            "position", old_text.alias("mention"), new_text.alias("replacement")
        )
    )
