"""Tests for quantiles, outlier fences and outlier capping."""

import math
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairwell.operators.outliers import Fence, cap_outliers, fit_fences
from pairwell.operators.profiling import describe_numeric
from pairwell.operators.quantiles import exact_quantiles
from pairwell.plans.transactions import approx_outlier_fences
from pairwell.plans.transactions_sql import WITH_VALID_LINES
from tests.support import NAN, assert_same_rows, rows, run_duckdb_query

QUANTILE_LEVELS = (0, 0.01, 0.3, 0.5, 0.99, 1)
INFINITY = float("inf")


def column(frame, values, data_type="double"):
    return frame([(value,) for value in values], f"x {data_type}")


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e300, 1e300), min_size=1, max_size=40))
def test_quantiles_match_linear_interpolation(frame, values):
    quantiles = exact_quantiles(
        column(frame, [*values, None, NAN]), ["x"], QUANTILE_LEVELS
    )["x"]
    sorted_values = [Fraction(value) for value in sorted(values)]
    for level in QUANTILE_LEVELS:
        position = Fraction(str(level)) * (len(values) - 1)
        lower = sorted_values[math.floor(position)]
        upper = sorted_values[math.ceil(position)]
        assert quantiles[level].value == lower + (upper - lower) * (position % 1)


def test_quantiles_are_exact_for_tightly_clustered_values(frame):
    rng = np.random.default_rng(1)
    clustered = 1e6 + np.concatenate(
        [rng.random(1500) * 1e-6, rng.random(1500), np.zeros(1500)]
    )
    gaussian = rng.normal(size=len(clustered))
    quantiles = exact_quantiles(
        frame(list(zip(clustered, gaussian)), "x double, y double"),
        ["x", "y"],
        QUANTILE_LEVELS,
    )
    for name, values in {"x": clustered, "y": gaussian}.items():
        assert [quantiles[name][level].below for level in QUANTILE_LEVELS] == list(
            np.quantile(values, QUANTILE_LEVELS, method="lower")
        )
        assert [quantiles[name][level].above for level in QUANTILE_LEVELS] == list(
            np.quantile(values, QUANTILE_LEVELS, method="higher")
        )


def test_rejects_quantile_levels_outside_unit_interval(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(column(frame, [1.0]), ["x"], [1.5])


@pytest.mark.parametrize(
    ("whole", "low", "high", "data_type"),
    [(["x"], -36, 65, "bigint"), ([], -36.5, 65.5, "double")],
)
def test_fences_optionally_truncate_toward_zero_and_capping_preserves_nulls(
    frame, whole, low, high, data_type
):
    df = column(frame, [1, 2, 3, 100, None], "bigint")
    fences = fit_fences(df, ["x"], whole, shares=(0.25, 0.75))
    assert fences == {"x": Fence(1.75, 27.25, low, high)}
    capped = cap_outliers(df, fences)
    assert capped.dtypes == [("x", data_type)]
    assert_same_rows(capped, [(1,), (2,), (3,), (high,), (None,)])


def test_infinite_values_are_capped_unless_percentile_is_infinite(frame):
    df = column(frame, [*map(float, range(200)), INFINITY])
    assert max(rows(cap_outliers(df, fit_fences(df, ["x"])))) == (198 + 1.5 * 196,)
    mostly_infinite = column(frame, [1.0, INFINITY, INFINITY])
    assert_same_rows(
        cap_outliers(mostly_infinite, fit_fences(mostly_infinite, ["x"])),
        mostly_infinite,
    )


def test_capping_is_noop_when_fences_exceed_type_range(frame):
    df = column(frame, [-(2**62), 1, 2**62 + 1], "bigint")
    assert_same_rows(cap_outliers(df, fit_fences(df, ["x"], ["x"])), df)


def test_summary_of_single_value_has_null_stddev(frame):
    summary = describe_numeric(
        column(frame, [4.0, NAN, None]), ["x"], shares=[0.5, 0.999]
    )
    assert summary.columns == [
        "column_name",
        "n",
        "mean",
        "std",
        "min_value",
        "p50",
        "p99_9",
        "max_value",
    ]
    assert_same_rows(summary, [("x", 1, 4.0, None, 4.0, 4.0, 4.0, 4.0)])


def test_approx_fences_stay_within_rank_error_bound(spark, data_dir):
    valid_lines = run_duckdb_query(data_dir, f"{WITH_VALID_LINES} FROM kept")
    estimates = rows(approx_outlier_fences(spark, data_dir))
    assert [row[0] for row in estimates] == ["price", "quantity"]
    for name, n, p01, p99, low, high in estimates:
        sorted_values = sorted(valid_lines[name].to_pylist())
        assert n == len(sorted_values)
        for level, estimate in ((0.01, p01), (0.99, p99)):
            min_rank = math.floor((level - 0.001) * n)
            max_rank = math.ceil((level + 0.001) * n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )
        bounds = p01 - 1.5 * (p99 - p01), p99 + 1.5 * (p99 - p01)
        assert [low, high] == pytest.approx(
            [math.trunc(bound) if name == "quantity" else bound for bound in bounds]
        )
