"""Compute outlier fences and cap values at them."""

import math
from collections.abc import Collection, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when
from pyspark.sql.types import IntegralType

from pairwell.functions.missing import is_present
from pairwell.operators.quantiles import Quantile, Quantiles, exact_quantiles
from pairwell.workspace import create_literal_table

# The fences are p01 - 1.5 * (p99 - p01) and p99 + 1.5 * (p99 - p01).
LOW_PERCENTILE, HIGH_PERCENTILE = 1.0, 99.0
FENCE_PROBABILITIES = (LOW_PERCENTILE / 100, HIGH_PERCENTILE / 100)
FENCE_MULTIPLIER = Fraction(3, 2)

FENCE_SCHEMA = (
    "column_name string, p01 double, p99 double, low_fence double, high_fence double"
)


@dataclass(frozen=True)
class Fence:
    """The lower and upper bounds for a column's values, and the two quantiles they were derived from."""

    low_quantile: float
    high_quantile: float
    low: float
    high: float

    def clamp(self, value: float) -> float:
        """Clamp ``value`` to the range ``[low, high]``."""
        return min(max(value, self.low), self.high)


# Keyed by column name. A column without values has no fence and is left unchanged.
Fences = dict[str, Fence]


def percentiles_to_probabilities(
    low_percentile: float, high_percentile: float
) -> tuple[float, float]:
    """Convert two percentiles to probabilities, using exact decimal division."""
    if not 0 <= low_percentile <= high_percentile <= 100:
        raise ValueError(
            f"percentiles must rise from 0 to 100, unlike {low_percentile} and {high_percentile}"
        )
    return float(Fraction(str(low_percentile)) / 100), float(
        Fraction(str(high_percentile)) / 100
    )


def fences_from_quantiles(
    quantiles: Quantiles,
    integer_columns: Collection[str] = (),
    shares: tuple[float, float] = FENCE_PROBABILITIES,
) -> Fences:
    """Compute fences for every column in ``quantiles``. Fences for ``integer_columns`` are truncated toward zero."""
    fences = {}
    for name, column_quantiles in quantiles.items():
        lower, upper = (column_quantiles[probability].value for probability in shares)
        bounds = (-math.inf, math.inf)
        if math.isfinite(lower) and math.isfinite(upper):
            margin = FENCE_MULTIPLIER * (upper - lower)
            bounds = [
                math.trunc(bound) if name in integer_columns else bound
                for bound in (lower - margin, upper + margin)
            ]
        fences[name] = Fence(*map(float, (lower, upper, *bounds)))
    return fences


def fit_fences(
    df: DataFrame,
    columns: Sequence[str],
    integer_columns: Collection[str] = (),
    shares: tuple[float, float] = FENCE_PROBABILITIES,
) -> Fences:
    """Compute fences from the exact quantiles of ``columns``."""
    return fences_from_quantiles(
        exact_quantiles(df, columns, shares), integer_columns, shares
    )


def cap_outliers(df: DataFrame, fences: Fences) -> DataFrame:
    """Cap values at their column's fences. Missing values become null. Supports streaming DataFrames."""
    return df.withColumns(
        {name: _cap_column(df, name, fence) for name, fence in fences.items()}
    )


def is_outlier(fences: Fences) -> Column:
    """Return whether any column in ``fences`` is outside its bounds."""
    is_out_of_bounds = lit(False)
    for name, fence in fences.items():
        is_out_of_bounds |= ~col(name).between(fence.low, fence.high)
    return is_out_of_bounds


def cap_quantiles(quantiles: Quantiles, fences: Fences) -> Quantiles:
    """Return the quantiles of the capped data. Capping preserves the order of values, so no scan is needed."""

    def cap_quantile(quantile: Quantile, fence: Fence) -> Quantile:
        return replace(
            quantile,
            below=fence.clamp(quantile.below),
            above=fence.clamp(quantile.above),
        )

    capped = {
        name: {
            probability: cap_quantile(quantile, fence)
            for probability, quantile in quantiles[name].items()
        }
        for name, fence in fences.items()
    }
    return quantiles | capped


def build_fence_table(spark: SparkSession, fences: Fences) -> DataFrame:
    """Return the fences as a DataFrame with one row per column."""
    return create_literal_table(
        spark, [(name, *astuple(fence)) for name, fence in fences.items()], FENCE_SCHEMA
    )


def count_outliers(df: DataFrame, fences: Fences) -> DataFrame:
    """Return the ``build_fence_table`` columns plus counts of rows strictly below and above each column's fences."""
    schema = f"{FENCE_SCHEMA}, n_below bigint, n_above bigint"
    column_stats = [
        struct(
            *map(lit, (name, *astuple(fence))),
            count_if(col(name) < fence.low),
            count_if(is_present(df, name) & (col(name) > fence.high)),
        )
        for name, fence in fences.items()
    ]
    return df.agg(
        array(*column_stats).cast(f"array<struct<{schema}>>").alias("rows")
    ).select(inline("rows"))


def _cap_column(df: DataFrame, name: str, fence: Fence) -> Column:
    value = col(name)
    data_type = df.schema[name].dataType
    low, high = lit(fence.low), lit(fence.high)
    if (
        isinstance(data_type, IntegralType)
        and fence.low.is_integer()
        and fence.high.is_integer()
    ):
        # A fence that overflows the type becomes null. Comparisons with null are never true, so it caps nothing.
        low = low.try_cast(data_type)
        high = high.try_cast(data_type)
    return when(
        is_present(df, name),
        when(value < low, low).when(value > high, high).otherwise(value),
    )
