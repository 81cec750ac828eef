"""Tests for the two end-to-end jobs and the CLI."""

from pathlib import Path

import pytest

from pairwell.cli import discover_jobs, main
from pairwell.operators.rules import format_rule_sides
from pairwell.plans import (
    films_sql,
    mining_sql,
    ratings_sql,
    shop_sql,
    transactions_sql,
)
from pairwell.plans.films import (
    export_recommendations,
    film_recommender_job,
    recommend_for_sampled_users,
)
from pairwell.plans.ingest_sql import LOAD_RATING_FILES
from pairwell.plans.inputs import read_film_tables
from pairwell.plans.refresh_sql import UPSERT_CATALOG
from pairwell.plans.shop import basket_recommender_job
from pairwell.sources.sinks import read_result
from pairwell.sources.tables import SchemaError, read_table
from tests.support import (
    assert_same_rows,
    make_basket_lines,
    day,
    line,
    rows,
    run_duckdb_query,
)
from tests.workbook_builder import build_retail_workbook, workbook


def list_table_names(output_dir):
    return {path.name for path in Path(output_dir).iterdir()}


def test_basket_job_matches_reference_sql_on_combined_lines(
    spark, small_data_dir, inputs, output, tmp_path
):
    new_lines = make_basket_lines(["xy"] * 9, "new", quantity=900) + [
        line("new0", "67420A")
    ]
    drop_folder = tmp_path / "workbooks"
    drop_folder.mkdir()
    (drop_folder / "branch.xlsx").write_bytes(build_retail_workbook(new_lines))
    # Truncate a workbook to simulate a corrupt file.
    (drop_folder / "cut off.xlsx").write_bytes(build_retail_workbook(new_lines)[:99])
    main(
        [
            "basket_recommender_job",
            small_data_dir,
            output,
            "--drop-folder",
            str(drop_folder),
            "--show",
            "0",
        ]
    )

    existing_lines, cart_lines = (
        rows(run_duckdb_query(small_data_dir, f"FROM {table}"))
        for table in ("retail_lines", "cart_lines")
    )
    inputs.add(retail_lines=existing_lines + new_lines, cart_lines=cart_lines)
    queries = {
        "null_counts": transactions_sql.RETAIL_NULL_COUNTS,
        "numeric_summary": transactions_sql.DESCRIBE_NUMERIC,
        "clean_lines": transactions_sql.CLEAN_TRANSACTIONS,
        "suggestions": shop_sql.RECOMMEND_FOR_PRODUCTS,
    }
    for name, query in queries.items():
        assert_same_rows(
            read_result(spark, output, name), run_duckdb_query(inputs.path, query)
        )
    rules_df = format_rule_sides(read_result(spark, output, "rules")).drop("n_baskets")
    assert_same_rows(rules_df, run_duckdb_query(inputs.path, mining_sql.MINE_RULES))
    assert rows(read_result(spark, output, "skipped_workbooks")) == [
        ("cut off.xlsx", "unreadable")
    ]
    assert list_table_names(output) == {
        *queries,
        "rules",
        "baskets",
        "itemsets",
        "workbook_lines",
        "skipped_workbooks",
    }


def test_film_job_recovers_from_failure_on_rerun(
    spark, small_data_dir, inputs, output, monkeypatch
):
    def simulate_failure(*_):
        raise InterruptedError("simulated stop")

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("pairwell.plans.films.hybrid_lists", simulate_failure)
        film_recommender_job(spark, small_data_dir, output_dir=output)
    result_df = film_recommender_job(spark, small_data_dir, output_dir=output)

    all_ratings_sql = f"FROM ratings UNION ALL SELECT * EXCLUDE (file_name) FROM ({LOAD_RATING_FILES})"
    inputs.add(
        movies=[
            film[:3] for film in rows(run_duckdb_query(small_data_dir, UPSERT_CATALOG))
        ],
        ratings=rows(run_duckdb_query(small_data_dir, all_ratings_sql)),
        target_users=rows(run_duckdb_query(small_data_dir, "FROM target_users")),
    )
    assert_same_rows(
        result_df, run_duckdb_query(inputs.path, films_sql.RECOMMEND_HYBRID)
    )
    titles_sql = f"SELECT title, n_films, n_rows FROM ({ratings_sql.TITLE_POPULARITY})"
    queries = {
        "title_matrix": ratings_sql.PREPARE_RATINGS,
        "film_matrix": ratings_sql.RATING_MATRIX_BY_ID,
        "rare_titles": f"{titles_sql} WHERE is_rare",
        "common_titles": f"{titles_sql} WHERE NOT is_rare",
    }
    for name, query in queries.items():
        assert_same_rows(
            read_result(spark, output, name), run_duckdb_query(inputs.path, query)
        )
    assert {
        "rejected_movies",
        "rejected_ratings",
        "recommendations",
    } <= list_table_names(output)


def test_cli_passes_targets_and_thresholds(spark, inputs, output):
    ratings = [
        (1, 1, 5.0, None),
        (1, 2, 1.0, None),
        (2, 1, 5.0, None),
        (2, 2, 2.0, None),
    ]
    inputs.add(
        movies=[(1, "a", None), (2, "b", None)],
        ratings=ratings,
        movie_files=[],
        rating_files=[],
    )
    main(
        [
            "film_recommender_job",
            inputs.path,
            output,
            "--targets",
            "2",
            "404",
            "--min-count",
            "1",
            "--show",
            "0",
        ]
    )
    assert rows(read_result(spark, output, "recommendations")) == [
        (2, "user_based", 1, 1, "a", 5.0)
    ]


def test_recommend_for_products_accepts_single_workbook_input(spark, tmp_path, output):
    lines = [line("1", 40575), line("1", "40576A"), line("2", 61720)]
    (tmp_path / "retail_lines.xlsx").write_bytes(build_retail_workbook(lines))
    main(
        [
            "recommend_for_products",
            str(tmp_path),
            output,
            "--products",
            "40575",
            "61720",
            "--show",
            "0",
        ]
    )
    assert rows(read_result(spark, output, "suggestions")) == [
        ("40575", "name of 40575", "40576A", "name of 40576A", 2.0)
    ]


def test_read_table_rejects_workbook_with_missing_sheet(spark, tmp_path):
    (tmp_path / "retail_lines.xlsx").write_bytes(workbook({"Other": ""}))
    with pytest.raises(SchemaError, match="missing_sheet"):
        read_table(spark, str(tmp_path), "retail_lines")


def test_basket_job_applies_sheet_option_to_single_workbook_input(spark, tmp_path):
    (tmp_path / "retail_lines.xlsx").write_bytes(
        build_retail_workbook([line("1", "a")])
    )
    with pytest.raises(SchemaError, match="missing_sheet"):
        basket_recommender_job(
            spark, str(tmp_path), sheet="No such sheet", products=("a",)
        )


def test_repeated_export_overwrites_parquet_and_csv_outputs(
    spark, small_data_dir, output
):
    counts = [
        export_recommendations(spark, small_data_dir, output_dir=output).count()
        for _ in range(2)
    ]
    parquet_count = spark.read.parquet(f"{output}/recommendations").count()
    csv_count = spark.read.csv(
        f"{output}/recommendations_csv", header=True, multiLine=True, escape='"'
    ).count()
    assert counts == [parquet_count + csv_count] * 2 and parquet_count == csv_count > 0


def test_film_tables_can_be_read_from_csv(spark, tmp_path):
    (tmp_path / "movies.csv").write_bytes(
        b'movieId,title,genres\r\n1,"A ""B"", C (1999)",\r\n'
    )
    (tmp_path / "ratings.csv").write_text(
        "userId,movieId,rating,timestamp\n1,1,5,1262563200\n2,1,,2010-01-05 00:00:00"
    )
    movies_df, ratings_df = read_film_tables(spark, str(tmp_path))
    assert rows(movies_df) == [(1, 'A "B", C (1999)', None)]
    assert rows(ratings_df) == [(1, 1, 5.0, day(0)), (2, 1, None, day(1))]


def test_report_is_written_under_job_name(spark, small_data_dir, output, capsys):
    main(["retail_null_counts", small_data_dir, output])
    assert "n_missing" in capsys.readouterr().out
    assert read_result(spark, output, "retail_null_counts").count() == 8


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in discover_jobs())], ids=" ".join
)
def test_every_command_has_help(arguments, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*arguments, "--help"])
    assert "usage: pairwell" in capsys.readouterr().out
