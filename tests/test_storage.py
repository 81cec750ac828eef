"""Tests for result table sinks and the table store."""

from pathlib import Path

import pyarrow.dataset
import pytest

from pairwell.sources.sinks import (
    export_csv,
    export_parquet,
    new_export,
    new_version,
    read_partitioned,
    read_result,
    replace_partition,
    write_partitioned,
    write_table,
)
from pairwell.sources.store import Table, TableStore
from tests.support import assert_same_rows, rows

PRICES = Table("prices", "code int, price int", keys=("code",))
EVENTS = Table("events", "n int")


def test_read_result_returns_latest_complete_version(spark, output):
    with pytest.raises(FileNotFoundError):
        read_result(spark, output, "numbers")
    first_version = write_table(spark.range(2), output, "numbers")
    with pytest.raises(InterruptedError), new_version(spark, output, "numbers") as path:
        spark.range(50).write.parquet(path)
        raise InterruptedError
    assert rows(read_result(spark, output, "numbers")) == [(0,), (1,)]
    write_table(spark.range(7, 8), output, "numbers")
    assert rows(read_result(spark, output, "numbers")) == [(7,)]
    assert rows(first_version) == [(0,), (1,)]


def test_csv_round_trip_preserves_strings(spark, frame, output):
    titles = [
        None,
        "",
        " padded ",
        'A "B", C',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "#1",
    ]
    titles += [
        "null",
        "\\N",
        "\t",
        "Café",
        "Cafe" + chr(0x301),
        chr(0xFEFF),
        "x" * 5000,
    ]
    records = [(title, n, n / 7, title) for n, title in enumerate(titles)]
    df = frame(records, "title string, n bigint, score double, again string").coalesce(
        1
    )
    assert rows(export_csv(df, output, "titles")) == rows(records)
    text = next(Path(output, "titles").glob("*.csv")).read_text(encoding="utf-8")
    assert text.startswith("title,n,score,again\n")
    assert '"A ""B"", C"' in text


@pytest.mark.parametrize(
    ("export", "file_format"), [(export_parquet, "parquet"), (export_csv, "csv")]
)
def test_external_readers_see_only_latest_complete_export(
    spark, output, export, file_format
):
    export(spark.range(5), output, "numbers")
    with pytest.raises(InterruptedError), new_export(spark, output, "numbers") as path:
        spark.range(50).write.save(path, file_format)
        raise InterruptedError
    assert (
        pyarrow.dataset.dataset(f"{output}/numbers", format=file_format).count_rows()
        == 5
    )
    export(spark.range(7), output, "numbers")
    assert rows(
        pyarrow.dataset.dataset(f"{output}/numbers", format=file_format).to_table()
    ) == rows(spark.range(7))
    assert spark.read.load(f"{output}/numbers", file_format, header=True).count() == 7


def test_partitions_are_read_and_replaced_independently(spark, frame, output):
    countries = ["Germany", "germany", "Germany ", "", "Türkiye", "../a=b", "x" * 400]
    df = frame([(country, 1) for country in countries], "country string, n int")
    assert_same_rows(write_partitioned(df, output, "rules", "country"), df)

    replace_partition(
        frame([("Germany", 2)], "country string, n int"), output, "rules", "Germany"
    )
    replace_partition(df.limit(0), output, "rules", "germany")
    expected = [("Germany", 2)] + [(country, 1) for country in countries[2:]]
    assert_same_rows(read_partitioned(spark, output, "rules", df.schema), expected)
    assert rows(read_partitioned(spark, output, "rules", df.schema, "Germany")) == [
        ("Germany", 2)
    ]
    assert rows(read_partitioned(spark, output, "rules", df.schema, "")) == [("", 1)]
    assert_same_rows(write_partitioned(df, output, "rules", "country"), df)


def test_writes_become_visible_atomically_on_commit(spark, frame, output):
    store = TableStore(spark, output)
    store.replace(PRICES, frame([(1, 10), (2, 20)], PRICES.schema))
    store.add(EVENTS, frame([(1,)], EVENTS.schema))
    assert rows(TableStore(spark, output).read(PRICES)) == []
    store.commit()

    TableStore(spark, output).add(EVENTS, frame([(99,)], EVENTS.schema))
    store = TableStore(spark, output)
    store.add(PRICES, frame([(2, None), (3, 30)], PRICES.schema))
    store.add(EVENTS, frame([(1,)], EVENTS.schema))
    store.commit()
    assert rows(TableStore(spark, output).read(PRICES)) == [(1, 10), (2, None), (3, 30)]
    assert rows(TableStore(spark, output).read(EVENTS)) == [(1,), (1,)]


def test_compaction_preserves_latest_upsert(spark, frame, output, monkeypatch):
    monkeypatch.setattr("pairwell.sources.store.MAX_PIECES", 3)
    store = TableStore(spark, output)
    for step in range(1, 6):
        store.add(PRICES, frame([(0, -step), (step, step)], PRICES.schema).coalesce(1))
    assert rows(store.read(PRICES)) == [
        (0, -5),
        *((step, step) for step in range(1, 6)),
    ]
    assert len({Path(path).parent for path in store.read(PRICES).inputFiles()}) == 3


def test_small_upserts_do_not_rewrite_base_files(spark, frame, output):
    store = TableStore(spark, output)
    base_files = store.add(
        PRICES, spark.range(100_000).selectExpr("id AS code", "0 AS price")
    ).inputFiles()
    for step in range(1, 21):
        store.add(PRICES, frame([(step % 3, step)], PRICES.schema).coalesce(1))
    files = store.read(PRICES).inputFiles()
    assert set(base_files) < set(files) and len(files) < len(base_files) + 10
    assert rows(store.read(PRICES).where("code < 4")) == [
        (0, 18),
        (1, 19),
        (2, 20),
        (3, 0),
    ]


def test_appends_are_compacted_without_deduplication(spark, frame, output, monkeypatch):
    monkeypatch.setattr("pairwell.sources.store.MAX_PIECES", 3)
    for step in range(8):
        store = TableStore(spark, output)
        assert rows(store.add(EVENTS, frame([(step % 2,)], EVENTS.schema))) == [
            (step % 2,)
        ]
        store.commit()
    events = TableStore(spark, output).read(EVENTS)
    assert rows(events) == [(0,)] * 4 + [(1,)] * 4
    assert len({Path(path).parent for path in events.inputFiles()}) <= 3


@pytest.mark.parametrize("n_wanted", [0, 25, 600])
def test_read_matching_handles_small_and_large_key_sets(spark, frame, output, n_wanted):
    store = TableStore(spark, output)
    store.add(PRICES, frame([(code, 0) for code in range(2000)], PRICES.schema))
    store.add(PRICES, frame([(3, 1)], PRICES.schema))
    lookup_keys = [(3 * n,) for n in range(n_wanted)]
    result = store.read_matching(PRICES, frame(lookup_keys, "code int"))
    assert rows(result) == [(code, int(code == 3)) for (code,) in lookup_keys]


def test_rejects_concurrent_commit_of_same_version(spark, output):
    first_writer = TableStore(spark, output)
    second_writer = TableStore(spark, output)
    first_writer.commit()
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.commit()
