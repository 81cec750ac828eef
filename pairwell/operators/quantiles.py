"""Exact quantiles without sorting or shuffling the values.

The built-in ``percentile`` collects all distinct values in one task. Here, one scan builds a histogram with narrow
logarithmic buckets, which locates the bucket of every target rank. If that bucket contains more than one distinct
value, another scan splits only that bucket. Prices and quantities usually need one scan, and continuous columns
two or three. The number of buckets does not depend on the number of rows.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    log1p,
    percentile_approx,
    rint,
    signum,
    when,
)

from pairwell.functions.missing import is_present

BUCKETS_PER_LOG_UNIT = 512
BUCKETS_PER_SPLIT = 2048


@dataclass(frozen=True)
class Quantile:
    """The two sorted values around zero-based rank ``probability * (n - 1)``, and the interpolation fraction."""

    below: float
    above: float
    fraction: Fraction = Fraction(0)

    @property
    def value(self) -> Fraction | float:
        """The interpolated value, free of rounding error when both bounds are finite."""
        if self.below == self.above or math.isinf(self.below):
            return Fraction(self.below) if math.isfinite(self.below) else self.below
        if math.isinf(self.above):
            return self.above
        return (
            Fraction(self.below)
            + (Fraction(self.above) - Fraction(self.below)) * self.fraction
        )


# Keyed by column name, then probability. Columns with no values are omitted.
Quantiles = dict[str, dict[float, Quantile]]


class _Bucket(NamedTuple):
    low: float
    high: float
    n: int


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float]
) -> Quantiles:
    """Compute linearly interpolated quantiles for several columns at once, ignoring null and NaN."""
    if not all(0 <= prob <= 1 for prob in probs):
        raise ValueError(f"quantile shares must lie between 0 and 1: {probs}")
    numeric_df = df.select(*(col(name).cast("double") for name in columns))
    values_df = numeric_df.unpivot([], list(columns), "name", "value")
    values_df = values_df.where(is_present(values_df, "value"))
    value = col("value")
    log_bucket = rint(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    histograms = _build_histograms(values_df.withColumn("bucket", log_bucket))

    while True:
        bounds = {
            name: {prob: _find_quantile_buckets(buckets, prob) for prob in probs}
            for name, buckets in histograms.items()
        }
        unresolved = {
            (name, bucket)
            for name, column_bounds in bounds.items()
            for below, above, _ in column_bounds.values()
            for bucket in (below, above)
            if bucket.low < bucket.high
        }
        if not unresolved:
            break
        for name, sub_buckets in _build_histograms(
            _split_buckets(values_df, sorted(unresolved))
        ).items():
            histograms[name] = sorted(
                [
                    bucket
                    for bucket in histograms[name]
                    if (name, bucket) not in unresolved
                ]
                + sub_buckets
            )

    return {
        name: {
            prob: Quantile(below.low, above.low, fraction)
            for prob, (below, above, fraction) in column_bounds.items()
        }
        for name, column_bounds in bounds.items()
    }


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float], rank_error: float
) -> tuple[Quantiles, int]:
    """Return quantiles accurate to ``rank_error * n`` ranks and the row count, in one scan with a mergeable sketch."""
    sketches = [
        percentile_approx(
            when(is_present(df, name), col(name)),
            list(probs),
            math.ceil(2 / rank_error),
        )
        for name in columns
    ]
    n_rows, *estimates = df.agg(count("*"), *sketches).first()
    quantiles = {
        name: {prob: Quantile(value, value) for prob, value in zip(probs, values)}
        for name, values in zip(columns, estimates)
        if values
    }
    return quantiles, n_rows


def _build_histograms(values_df: DataFrame) -> dict[str, list[_Bucket]]:
    histograms = defaultdict(list)
    bucket_stats = values_df.groupBy("name", "bucket").agg(
        F.min("value"), F.max("value"), count("*")
    )
    for name, *bucket in sorted(bucket_stats.drop("bucket").collect()):
        histograms[name].append(_Bucket(*bucket))
    return histograms


def _split_buckets(
    values_df: DataFrame, buckets: list[tuple[str, _Bucket]]
) -> DataFrame:
    """Return the values in ``buckets`` assigned to sub-buckets. A bucket's min and max are always separated."""
    value = col("value")
    sub_bucket_exprs = [
        when(
            (col("name") == name) & value.between(low, high),
            index * (BUCKETS_PER_SPLIT + 1)
            + floor((value - low) / (high - low) * BUCKETS_PER_SPLIT),
        )
        for index, (name, (low, high, _)) in enumerate(buckets)
    ]
    return values_df.withColumn("bucket", coalesce(*sub_bucket_exprs)).where(
        isnotnull("bucket")
    )


def _find_quantile_buckets(
    buckets: list[_Bucket], prob: float
) -> tuple[_Bucket, _Bucket, Fraction]:
    cumulative_counts = list(accumulate(bucket.n for bucket in buckets))
    rank = Fraction(str(prob)) * (cumulative_counts[-1] - 1)
    below, above = (
        buckets[bisect_right(cumulative_counts, index)]
        for index in (math.floor(rank), math.ceil(rank))
    )
    return below, above, rank % 1
