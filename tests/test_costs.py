"""Tests that small requests and small incremental loads scan, shuffle and write little data."""

from pathlib import Path

import pyarrow.dataset
import pytest

from pairwell.plans.films import recommend_hybrid
from pairwell.plans.neighbors import target_profiles
from pairwell.plans.refresh import refresh_itemsets
from pairwell.sources.store import TableStore
from pairwell.state.baskets import QUANTITIES
from pairwell.state.pair_rules import PAIR_RULES, update_pair_rules
from pairwell.streaming.shop import stream_pair_rules
from pairwell.workspace import get_shared_root
from tests.support import make_basket_lines, day, sum_plan_metric, rows, watch_writes
from tests.workbook_builder import build_retail_workbook

N_USERS = 5000


@pytest.fixture
def one_request(inputs):
    ratings = [
        (user, film, float(5 - film), None)
        for user in range(N_USERS)
        for film in range(4)
    ]
    return inputs.add(
        movies=[(film, str(film), None) for film in range(4)],
        ratings=ratings,
        target_users=[(1, None)],
    )


def test_single_user_hybrid_request_writes_only_small_tables(spark, one_request):
    row_counts = []
    with watch_writes(
        lambda _, path: row_counts.append(pyarrow.dataset.dataset(path).count_rows())
    ):
        assert recommend_hybrid(spark, one_request).count() == 2
    assert max(row_counts) <= 4


def test_target_profiles_shuffles_only_target_rows_and_film_counts(spark, one_request):
    shuffle_counts = []
    with watch_writes(
        lambda df, _: shuffle_counts.append(
            sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
        )
    ):
        assert target_profiles(spark, one_request).count() == 4
    assert 0 < sum(shuffle_counts) < 100


def test_single_line_update_scans_small_fraction_of_stored_baskets(
    frame, spark, output
):
    def make_quantities(lines):
        return frame(
            [("Germany", *line, 1, 1, day(0), day(0)) for line in lines],
            QUANTITIES.schema,
        )

    store = TableStore(spark, output)
    n_stored = 120_000
    scan_counts = []
    update_pair_rules(
        store,
        make_quantities((str(n // 2), "ab"[n % 2]) for n in range(n_stored)),
        0.01,
    )
    store.commit()
    with watch_writes(
        lambda df, _: scan_counts.append(
            sum_plan_metric(df, "Scan parquet", "numOutputRows")
        )
    ):
        update_pair_rules(store, make_quantities([("777", "c")]), 0.01)
    assert rows(store.read(PAIR_RULES).select("antecedent", "n_together")) == [
        ("a", 60_000),
        ("b", 60_000),
    ]
    assert 0 < sum(scan_counts) < n_stored / 20


def test_stream_cleans_up_micro_batch_scratch_dirs(spark, inputs, output):
    def list_scratch_dirs():
        return set(Path(get_shared_root(spark)).glob("pairwell/scratch-*"))

    dirs_before = list_scratch_dirs()
    assert (
        stream_pair_rules(
            spark, inputs.add(retail_lines=make_basket_lines(["ab"])), output_dir=output
        ).count()
        == 2
    )
    assert list_scratch_dirs() == dirs_before


def test_small_incremental_load_avoids_full_history_scan(spark, inputs, output):
    inputs.add(
        retail_lines=make_basket_lines(["ab", "cd"] * 30_000), retail_workbooks=[]
    )
    refresh_itemsets(spark, inputs.path, output_dir=output)
    inputs.add(
        retail_workbooks=[
            ("a.xlsx", day(0), build_retail_workbook(make_basket_lines(["abx"], "new")))
        ]
    )
    scan_counts = []
    with watch_writes(
        lambda df, _: scan_counts.append(
            sum_plan_metric(df, "Scan parquet", "numOutputRows")
        )
    ):
        assert ("a,b", 30_000, 30_001, "kept") in rows(
            refresh_itemsets(spark, inputs.path, output_dir=output)
        )
    assert 0 < sum(scan_counts) < 3000
