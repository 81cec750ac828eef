"""Tests for merging incoming files into stored state: incremental loads, failure recovery and idempotency."""

import random
from collections import Counter

import pytest

from pairwell.plans import refresh_sql
from pairwell.plans.refresh import (
    refresh_item_similarities,
    refresh_itemsets,
    upsert_catalog,
    upsert_latest_ratings,
)
from tests.brute_force import find_frequent_itemsets, count_itemsets
from tests.support import NAN, assert_same_rows, day, rows, run_duckdb_query


def make_csv_file(name, received_day, *records):
    return name, day(received_day), "\n".join(["header", *records])


def test_upsert_keeps_latest_rating(spark, inputs, output):
    stored_ratings = [
        (1, 1, 3.0, day(5)),
        (1, 2, 3.0, day(5)),
        (1, 3, 3.0, None),
        (1, 4, NAN, day(9)),
        (1, 5, 3.0, day(5)),
    ]
    first_file = make_csv_file(
        "a.csv",
        0,
        f"1,1,5,{day(4)}",
        f"1,2,4,{day(5)}",
        f"1,3,1,{day(0)}",
        "1,4,2,",
        f"1,5,,{day(9)}",
    )
    inputs.add(ratings=stored_ratings, rating_files=[first_file])
    upsert_latest_ratings(spark, inputs.path, output_dir=output)
    inputs.add(
        rating_files=[
            make_csv_file(
                "b.csv", 0, f"1,4,1,{day(1)}", f"1,2,3.5,{day(5)}", f"1,5,3,{day(5)}"
            )
        ]
    )
    assert rows(upsert_latest_ratings(spark, inputs.path, output_dir=output)) == [
        (1, 1, 3.0, day(5), "unchanged"),
        (1, 2, 4.0, day(5), "updated"),
        (1, 3, 1.0, day(0), "updated"),
        (1, 4, 1.0, day(1), "inserted"),
        (1, 5, 3.0, day(5), "unchanged"),
    ]


def test_refreshed_similarities_match_full_recompute(
    spark, inputs, output, stop_at_commit
):
    rng = random.Random(1)
    stored_ratings = [
        (rng.randrange(700), film, rng.randint(1, 10) / 2, None)
        for film in [1, 2, 3] * 1000 + [1, 2]
    ]
    new_records = [
        f"{rng.randrange(720)},{rng.randint(1, 4)},{rng.randint(1, 5)},"
        for _ in range(80)
    ]
    inputs.add(
        movies=[(1, "a", None), (2, "b", None), (3, "just rare", None), (4, None, None)]
    )
    inputs.add(ratings=stored_ratings, rating_files=[])
    baseline = refresh_item_similarities(spark, inputs.path, output_dir=output)
    assert rows(baseline.select("item_id", "rank", "previous_rank")) == [
        (1, 1, 1),
        (2, 1, 1),
    ]

    inputs.add(
        rating_files=[
            make_csv_file("a.csv", 0, *new_records),
            make_csv_file("resent.csv", 1, *new_records[:9]),
        ]
    )
    stop_at_commit()
    with pytest.raises(InterruptedError):
        refresh_item_similarities(spark, inputs.path, output_dir=output)
    expected = run_duckdb_query(inputs.path, refresh_sql.REFRESH_ITEM_SIMILARITIES)
    assert set(expected["item_id"].to_pylist()) == {1, 2, 3, 4}
    for _ in range(2):
        assert_same_rows(
            refresh_item_similarities(spark, inputs.path, output_dir=output), expected
        )


def build_german_baskets(lines):
    """Build baskets for Germany, capping quantities at the fences for stored lines with percentile values 1 and 3."""
    net_quantities = Counter()
    for invoice, code, _, quantity, *_, country in lines:
        if country == "Germany" and code != "POST":
            net_quantities[invoice, code] += min(max(quantity, -2), 6)
    invoices = {invoice for invoice, _ in net_quantities}
    return [
        {
            code
            for (invoice, code), total in net_quantities.items()
            if invoice == basket_id and total > 0
        }
        for basket_id in invoices
    ]


def itemset_changes(lines_before, lines_after):
    old_baskets = build_german_baskets(lines_before)
    new_baskets = build_german_baskets(lines_after)
    old_itemsets = find_frequent_itemsets(old_baskets, 0.01).keys()
    new_itemsets = find_frequent_itemsets(new_baskets, 0.01).keys()
    return {
        (
            ",".join(items),
            count_itemsets(old_baskets)[items],
            count_itemsets(new_baskets)[items],
            status,
        )
        for status, itemsets in {
            "kept": old_itemsets & new_itemsets,
            "new": new_itemsets - old_itemsets,
            "lost": old_itemsets - new_itemsets,
        }.items()
        for items in itemsets
    }
