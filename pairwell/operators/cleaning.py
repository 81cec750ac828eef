"""Clean invoice lines: apply four filters, then cap outliers in quantity and price."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from pairwell.functions.missing import is_present
from pairwell.operators.outliers import (
    FENCE_PROBABILITIES,
    Fences,
    cap_outliers,
    cap_quantiles,
    fences_from_quantiles,
    fit_fences,
)
from pairwell.operators.profiling import (
    SUMMARY_PROBABILITIES,
    aggregate_rows,
    describe_numeric,
)
from pairwell.operators.quantiles import exact_quantiles

# The stock code for postage, and the letter that marks an invoice as a cancellation.
POSTAGE_CODE = "POST"
CANCELLATION_PREFIX = "C"

CAPPED_COLUMNS = ("quantity", "price")
INTEGER_COLUMNS = ("quantity",)
NUMERIC_COLUMNS = ("quantity", "price", "customer_id")


def line_rejection_rules(lines: DataFrame) -> dict[str, Column]:
    """Map each rejection reason to its predicate, in the order in which they are applied."""
    return {
        "postage": col("stock_code").eqNullSafe(POSTAGE_CODE),
        "incomplete": ~reduce(
            and_, (is_present(lines, name) for name in lines.columns)
        ),
        "cancelled": col("invoice").contains(CANCELLATION_PREFIX),
        "unpriced": col("price") <= 0,
    }


def drop_postage(lines: DataFrame) -> DataFrame:
    """Drop postage lines, applying only the first filter."""
    return lines.where(~line_rejection_rules(lines)["postage"])


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that pass all filters, without capping outliers. Also supports streaming DataFrames."""
    return lines.where(
        reduce(
            and_, (~is_rejected for is_rejected in line_rejection_rules(lines).values())
        )
    )


def fit_line_fences(
    valid_lines: DataFrame, probabilities: tuple[float, float] = FENCE_PROBABILITIES
) -> Fences:
    """Compute outlier fences for quantity and price from the exact quantiles at ``probabilities``."""
    return fit_fences(valid_lines, CAPPED_COLUMNS, INTEGER_COLUMNS, probabilities)


def clean_lines(
    lines: DataFrame, probabilities: tuple[float, float] = FENCE_PROBABILITIES
) -> DataFrame:
    """Drop invalid lines and cap outliers. Fences are fitted on all of ``lines``, so filter by country afterwards."""
    valid_lines = filter_valid_lines(lines)
    return cap_outliers(valid_lines, fit_line_fences(valid_lines, probabilities))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines, each with the first ``reason`` that applies."""
    return _with_rejection_reason(lines).where(isnotnull("reason"))


def filter_funnel(lines: DataFrame) -> DataFrame:
    """Count the input, dropped and output rows of each filter."""
    steps, rows_in = [], count("*")
    for step_no, reason in enumerate(line_rejection_rules(lines), start=1):
        dropped = count_if(col("reason") == reason)
        steps.append(
            {
                "step_no": lit(step_no),
                "reason": lit(reason),
                "rows_in": rows_in,
                "rows_dropped": dropped,
                "rows_out": rows_in - dropped,
            }
        )
        rows_in = rows_in - dropped
    return aggregate_rows(_with_rejection_reason(lines), steps)


def describe_capping(valid_lines: DataFrame) -> tuple[DataFrame, Fences]:
    """Return summary statistics before and after capping, and the fences. Quantiles are computed once and reused."""
    quantiles = exact_quantiles(valid_lines, NUMERIC_COLUMNS, SUMMARY_PROBABILITIES)
    fences = {
        name: fence
        for name, fence in fences_from_quantiles(quantiles, INTEGER_COLUMNS).items()
        if name in CAPPED_COLUMNS
    }
    before = describe_numeric(valid_lines, NUMERIC_COLUMNS, quantiles=quantiles)
    after = describe_numeric(
        cap_outliers(valid_lines, fences),
        NUMERIC_COLUMNS,
        quantiles=cap_quantiles(quantiles, fences),
    )
    summary = before.select(lit("before").alias("stage"), "*").union(
        after.select(lit("after"), "*")
    )
    return summary, fences


def _with_rejection_reason(lines: DataFrame) -> DataFrame:
    reasons = (
        when(is_rejected, reason)
        for reason, is_rejected in line_rejection_rules(lines).items()
    )
    return lines.withColumn("reason", coalesce(*reasons))
