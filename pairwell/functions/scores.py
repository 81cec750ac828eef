"""Pearson correlation from additive moments, and fixed-precision score comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

SCORE_DECIMALS = 6
# Floating-point error can put a halfway value, such as 127/128, just below the midpoint. This factor makes it round up.
ROUND_HALF_UP_FACTOR = 1 + 1e-13

MOMENTS = ("n_common", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")

# A variance below this fraction of the mean square is floating-point noise, so the variable is treated as constant.
VARIANCE_TOLERANCE = 1e-12


def round_score(score: Column | str) -> Column:
    """Round a score for comparison, so that summation order cannot affect ties or threshold checks."""
    return F.round(
        (col(score) if isinstance(score, str) else score) * ROUND_HALF_UP_FACTOR,
        SCORE_DECIMALS,
    )


def reaches(score: Column, threshold: float) -> Column:
    """Return whether the rounded score is at least ``threshold``. For speed, only borderline scores are rounded."""
    margin = 10.0**-SCORE_DECIMALS
    meets_lower_bound = ~isnan(score) & (score >= threshold - margin)
    return meets_lower_bound & (
        (score >= threshold + margin) | (round_score(score) >= threshold)
    )


def moment_sums(x: Column, y: Column) -> list[Column]:
    """Build the ``MOMENTS`` aggregates for paired values. The results are additive across disjoint sets of rows."""
    sums = (count("*"), F.sum(x), F.sum(y), F.sum(x * x), F.sum(y * y), F.sum(x * y))
    return [total.alias(name) for total, name in zip(sums, MOMENTS)]


def pearson() -> Column:
    """Compute Pearson correlation from the ``MOMENTS`` columns; null for one observation or a constant variable.

    The built-in ``corr`` raises on a constant variable in ANSI mode, and its aggregation state cannot be persisted.
    """
    n, sum_x, sum_y, sum_xx, sum_yy, sum_xy = (col(name) for name in MOMENTS)
    scaled_var_x = n * sum_xx - sum_x * sum_x
    scaled_var_y = n * sum_yy - sum_y * sum_y
    has_variance = (scaled_var_x > VARIANCE_TOLERANCE * n * (sum_xx + n)) & (
        scaled_var_y > VARIANCE_TOLERANCE * n * (sum_yy + n)
    )
    corr = try_divide(n * sum_xy - sum_x * sum_y, sqrt(scaled_var_x * scaled_var_y))
    return when(has_variance & ~isnan(corr), greatest(lit(-1.0), least(lit(1.0), corr)))
