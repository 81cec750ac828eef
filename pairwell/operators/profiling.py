"""Data profiling. Each summary uses a single aggregation, regardless of the number of columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    stddev_samp,
    struct,
)

from pairwell.functions.missing import is_present, nan_to_null
from pairwell.operators.quantiles import Quantiles, exact_quantiles

SUMMARY_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def aggregate_rows(df: DataFrame, row_exprs: Sequence[dict[str, Column]]) -> DataFrame:
    """Compute several rows of aggregates in one scan. Every row is returned, even for empty input."""
    structs = [
        struct(*(expr.alias(name) for name, expr in row.items())) for row in row_exprs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return aggregate_rows(
        df,
        [
            {
                "column_name": lit(name),
                "n_missing": count_if(~is_present(df, name)),
                "n_rows": count("*"),
            }
            for name in df.columns
        ],
    )


def describe_numeric(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float] = SUMMARY_PROBABILITIES,
    quantiles: Quantiles | None = None,
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles of each column.

    ``shares`` lists the quantile probabilities. Pass ``quantiles`` to reuse precomputed values.
    """
    if quantiles is None:
        quantiles = exact_quantiles(df, columns, shares)

    def percentile_literal(name: str, prob: float) -> Column:
        return lit(
            float(quantiles[name][prob].value) if name in quantiles else None
        ).cast("double")

    def build_summary_exprs(name: str) -> dict[str, Column]:
        value = nan_to_null(col(name).cast("double"))
        return {
            "column_name": lit(name),
            "n": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "min_value": F.min(value),
            **{
                f"p{prob * 100:02g}".replace(".", "_"): percentile_literal(name, prob)
                for prob in shares
            },
            "max_value": F.max(value),
        }

    return aggregate_rows(df, [build_summary_exprs(name) for name in columns])


def find_rows_occurring_once(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows that occur exactly once in the union of both DataFrames, treating nulls as equal."""
    row_counts = (
        left.unionByName(right).groupBy(*left.columns).agg(count("*").alias("_n"))
    )
    return row_counts.where(col("_n") == 1).drop("_n")
