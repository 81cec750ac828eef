"""Tests for shared storage, size-aware joins, ranking, sampling and dense exports."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, pmod, repeat

from pairwell.operators.lookup import (
    BROADCAST_CONFIG_KEY,
    Lookup,
    join_lookup,
    build_salt_column,
)
from pairwell.operators.ranking import sample_keys, top_k, with_global_rank
from pairwell.plans.ratings_sql import PREPARE_RATINGS
from pairwell.sources.sinks import write_table
from pairwell.workspace import CHECKPOINT_SETTING, materialize, get_shared_root
from tests.support import assert_same_rows, rows, session_settings


def make_fake_session(master, checkpoint_dir=None):
    """Build a minimal session stub for resolving the shared directory, since a real session cannot change its master."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_materialize_writes_to_configured_directory(spark):
    root = spark.conf.get(CHECKPOINT_SETTING)
    assert [
        root in path for path in materialize(spark.range(0, 10, 1, 2)).inputFiles()
    ] == [True, True]


def test_shared_directory_is_required_unless_session_is_local():
    assert (
        get_shared_root(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_root(make_fake_session("yarn"))
    local_session = make_fake_session("local[2]")
    assert (
        get_shared_root(local_session)
        == get_shared_root(local_session)
        == local_session.sparkContext.folder
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, without_broadcasts, how):
    facts = frame(
        [(key, n % 40) for n, key in enumerate([1] * 100 + [2, 3, None])],
        "key int, n int",
    )
    lookup_df = frame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (9, "e")], "key int, label string"
    )
    assert_same_rows(
        join_lookup(facts, Lookup.of(lookup_df), "key", how),
        facts.join(lookup_df, "key", how),
    )


@pytest.mark.parametrize("other", ["id AS `a.b`", "array(string(id), 'x')", "0.5D"])
def test_salting_distributes_hot_key_regardless_of_other_columns(spark, other):
    facts = spark.range(0, 200, 1, 8).selectExpr("'hot' AS key", other)
    assert (
        facts.select(pmod(build_salt_column(facts, ["key"]), lit(16)))
        .distinct()
        .count()
        >= 8
    )


def test_broadcasts_lookup_only_if_uncompressed_size_is_within_limit(spark, capsys):
    lookup = Lookup.of(spark.range(1000).withColumn("text", repeat(lit("x"), 1000)))
    assert lookup.n_bytes > 1_000_000
    for limit, expected in (
        (2_000_000, "BroadcastHashJoin"),
        (1_000_000, "SortMergeJoin"),
    ):
        with session_settings(spark, {BROADCAST_CONFIG_KEY: str(limit)}):
            join_lookup(spark.range(5), lookup, "id").explain()
        assert expected in capsys.readouterr().out


def test_top_k_limits_groups_before_shuffle(spark, capsys):
    top_k(
        spark.range(100).withColumn("key", col("id") % 2), ["key"], ["id"], 3
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.rindex("WindowGroupLimit")


def test_global_ranks_are_consecutive_across_partitions(frame):
    values = random.Random(1).sample(range(500), 500)
    with session_settings(
        frame([], "x int").sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        ranked = with_global_rank(
            frame([(value,) for value in values], "x int"), [desc("x")]
        )
    assert len(ranked.inputFiles()) > 1
    assert rows(ranked) == [(value, 500 - value) for value in range(500)]


def test_samples_are_deterministic_nested_and_uniform(spark):
    def collect_sample(population, n, seed):
        return [
            key
            for _, key in rows(
                sample_keys(population, "id", n, seed).select("draw_no", "id")
            )
        ]

    sample = collect_sample(spark.range(2000), 400, seed=42)
    shuffled_with_duplicates = spark.range(2000).union(spark.range(100)).repartition(5)
    assert (
        collect_sample(shuffled_with_duplicates, 10, seed=42)
        == sample[:10]
        != collect_sample(spark.range(2000), 10, seed=43)
    )
    assert len(set(sample)) == 400
    assert all(
        70 <= sum(key // 500 == quartile for key in sample) <= 130
        for quartile in range(4)
    )
    assert sorted(collect_sample(spark.range(3), 10, seed=42)) == [0, 1, 2]
