"""Tests that streaming jobs match the full batch result regardless of arrival order, batching or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from pairwell.operators.baskets import BASKET_KEY, net_quantities
from pairwell.sources.store import TableStore
from pairwell.sources.tables import stream_table
from pairwell.state.baskets import BASKETS, upsert_baskets
from pairwell.streaming.films import (
    stream_rating_files,
    stream_rating_matrix,
    stream_seed_recommendations,
    stream_trending_titles,
)
from pairwell.streaming.shop import (
    stream_baskets,
    stream_cart_recommendations,
    stream_clean_lines,
    stream_pair_rules,
)
from pairwell.streaming.sinks import STATE_STORE_DEFAULTS, maintain_tables
from tests.support import (
    assert_same_rows,
    make_basket_lines,
    day,
    line,
    rows,
    run_duckdb_query,
    get_reference_sql,
)


def split_into_random_batches(data_dir, table, n_batches=3):
    """Split the table's rows into random batches, so that most rows arrive late and invoices span batches."""
    records = rows(run_duckdb_query(data_dir, f"FROM {table}"))
    random.Random(1).shuffle(records)
    return [records[start::n_batches] for start in range(n_batches)]


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (stream_baskets, "retail_lines"),
        (stream_pair_rules, "retail_lines"),
        (stream_rating_files, "rating_files"),
        (stream_rating_matrix, "ratings"),
        (stream_trending_titles, "ratings"),
    ],
)
def test_resumed_stream_matches_batch_result(
    spark, inputs, output, small_data_dir, stream, table
):
    inputs.add(movies=rows(run_duckdb_query(small_data_dir, "FROM movies")))
    for records in split_into_random_batches(small_data_dir, table):
        result = stream(spark, inputs.add(**{table: records}), output_dir=output)
    assert TableStore(spark, output).version == 2
    assert_same_rows(
        result, run_duckdb_query(small_data_dir, get_reference_sql(stream))
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_lines_are_processed_exactly_once_after_failure(
    spark, inputs, output, stop_at_commit, after_commit
):
    max_bigint = 2**63 - 1
    stop_at_commit(after_commit)
    inputs.add(
        retail_lines=[line("1", "a", 2), line("1", "b", max_bigint), line("2", "a")]
    )
    with pytest.raises(StreamingQueryException, match="simulated stop"):
        stream_baskets(spark, inputs.path, output_dir=output)
    inputs.add(
        retail_lines=[line("1", "a", -2, at=day(-400)), line("1", "b", max_bigint)]
    )
    assert rows(stream_baskets(spark, inputs.path, output_dir=output)) == [
        ("Germany", "1", ["b"], 4, day(-400), day(0)),
        ("Germany", "2", ["a"], 1, day(0), day(0)),
    ]


def test_later_negative_quantity_retracts_pair(spark, inputs, output):
    inputs.add(retail_lines=make_basket_lines(["ab", "ac"]))
    assert stream_pair_rules(spark, inputs.path, output_dir=output).count() == 4
    rules = stream_pair_rules(
        spark, inputs.add(retail_lines=[line("1", "a", -1)]), output_dir=output
    )
    assert rows(rules) == [("a", "b", 1, 0.5, 1.0, 2.0), ("b", "a", 1, 0.5, 1.0, 2.0)]


def test_fences_are_not_refitted_on_restart(spark, inputs, output):
    initial_lines = [line(str(n), "a", 1 + n % 2 * 2) for n in range(10)]
    stream_clean_lines(spark, inputs.add(retail_lines=initial_lines), output_dir=output)
    cleaned_lines = stream_clean_lines(
        spark, inputs.add(retail_lines=[line("x", "a", 500)] * 10), output_dir=output
    )
    assert_same_rows(
        cleaned_lines,
        [(*record, False) for record in initial_lines]
        + [(*line("x", "a", 6), True)] * 10,
    )


def test_emits_one_row_per_cart_event(spark, inputs, output):
    inputs.add(
        retail_lines=make_basket_lines(["ab", "c"]), cart_lines=[(1, "a", None, None)]
    )
    stream_cart_recommendations(spark, inputs.path, output_dir=output)
    inputs.add(
        cart_lines=[
            (1, "a", None, None),
            (2, None, day(0), "Peru"),
            (2, "c", day(0), "Peru"),
        ]
    )
    assert rows(stream_cart_recommendations(spark, inputs.path, output_dir=output)) == [
        (1, "a", None, "b", "name of b", 2.0),
        (1, "a", None, "b", "name of b", 2.0),
        (2, None, day(0), None, None, None),
        (2, "c", day(0), None, None, None),
    ]


def test_late_arriving_older_rating_does_not_replace_seed(spark, inputs, output):
    inputs.add(movies=[(1, None, None), (2, None, None)])
    inputs.add(
        ratings=[
            (1, 1, 5.0, day(5)),
            (1, 2, 1.0, day(5)),
            (2, 1, 1.0, day(5)),
            (2, 2, 5.0, day(5)),
        ]
    )
    stream_seed_recommendations(spark, inputs.path, output_dir=output)
    inputs.add(ratings=[(1, 2, 5.0, day(4)), (1, 2, 5.0, None), (2, 99, 5.0, day(6))])
    recommendations = stream_seed_recommendations(spark, inputs.path, output_dir=output)
    assert rows(recommendations) == [(1, 1, day(5), [2]), (2, 99, day(6), [])]


def test_running_stream_ingests_new_files(spark, inputs, output):
    lines = stream_table(
        spark, inputs.add(retail_lines=[line("1", "b")]), "retail_lines"
    )
    query = maintain_tables(
        net_quantities(lines, BASKET_KEY), output, upsert_baskets, interval="1 second"
    )
    try:
        query.processAllAvailable()
        inputs.add(retail_lines=[line("1", "a")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(TableStore(spark, output).read(BASKETS).select("invoice", "items")) == [
        ("1", ["a", "b"])
    ]


def test_stream_leaves_session_config_unchanged(spark, inputs):
    stream_baskets(spark, inputs.add(retail_lines=[]))
    assert [spark.conf.get(key, None) for key in STATE_STORE_DEFAULTS] == [None] * len(
        STATE_STORE_DEFAULTS
    )
