"""Jobs that profile and clean retail invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pairwell.operators import cleaning, outliers
from pairwell.operators.outliers import (
    HIGH_PERCENTILE,
    LOW_PERCENTILE,
    percentiles_to_probabilities,
)
from pairwell.operators.products import (
    get_first_descriptions,
    find_description_conflicts,
)
from pairwell.operators.profiling import null_counts
from pairwell.operators.quantiles import approximate_quantiles
from pairwell.plans.inputs import read_valid_lines
from pairwell.sources.sinks import write_table
from pairwell.sources.tables import read_table
from pairwell.workspace import resolve_output_folder


def clean_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    low_percentile: float = LOW_PERCENTILE,
    high_percentile: float = HIGH_PERCENTILE,
) -> DataFrame:
    """Drop postage, incomplete, cancelled and unpriced lines, and cap outliers. Writes ``clean_lines``."""
    lines = read_table(spark, data_dir, "retail_lines")
    cleaned_lines = cleaning.clean_lines(
        lines, percentiles_to_probabilities(low_percentile, high_percentile)
    )
    return write_table(
        cleaned_lines, resolve_output_folder(spark, output_dir), "clean_lines"
    )


def retail_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, excluding postage, to show the impact of dropping incomplete lines."""
    return null_counts(
        cleaning.drop_postage(read_table(spark, data_dir, "retail_lines"))
    )


def cleaning_funnel(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count the lines that each filter removes. Writes ``funnel``, and ``rejected_lines`` with rejection reasons."""
    output_folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "retail_lines")
    write_table(cleaning.rejected_lines(lines), output_folder, "rejected_lines")
    return write_table(cleaning.filter_funnel(lines), output_folder, "funnel")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the numeric columns with exact percentiles, before and after capping."""
    summary, _ = cleaning.describe_capping(read_valid_lines(spark, data_dir))
    return summary


def outlier_fences(
    spark: SparkSession,
    data_dir: str,
    *,
    low_percentile: float = LOW_PERCENTILE,
    high_percentile: float = HIGH_PERCENTILE,
) -> DataFrame:
    """Compute exact outlier fences for quantity and price, and count the lines outside them."""
    valid_lines = read_valid_lines(spark, data_dir)
    return outliers.count_outliers(
        valid_lines,
        cleaning.fit_line_fences(
            valid_lines, percentiles_to_probabilities(low_percentile, high_percentile)
        ),
    )


def approx_outlier_fences(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate outlier fences in a single scan, from quantiles with a relative rank error of at most ``rank_error``."""
    valid_lines = read_valid_lines(spark, data_dir)
    quantiles, n_lines = approximate_quantiles(
        valid_lines, cleaning.CAPPED_COLUMNS, outliers.FENCE_PROBABILITIES, rank_error
    )
    fences = outliers.build_fence_table(
        spark, outliers.fences_from_quantiles(quantiles, cleaning.INTEGER_COLUMNS)
    )
    return fences.select(
        "column_name", lit(n_lines).cast("long").alias("n"), *fences.columns[1:]
    )


def cap_continuous_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the extended price of order items, a high-cardinality column, at exact outlier fences."""
    items = read_table(spark, data_dir, "lineitem").withColumnRenamed(
        "l_extendedprice", "capped_price"
    )
    fences = outliers.fit_fences(
        items.where(F.abs("capped_price") < float("inf")), ["capped_price"]
    )
    if not fences:
        return items.withColumns(
            dict.fromkeys(
                ["capped_price", "low_fence", "high_fence"], lit(None).cast("double")
            )
        )
    fence = fences["capped_price"]
    fence_columns = {"low_fence": lit(fence.low), "high_fence": lit(fence.high)}
    return outliers.cap_outliers(items, fences).withColumns(fence_columns)


def product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest recorded description for each stock code."""
    return get_first_descriptions(read_valid_lines(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stock codes and descriptions that are not one-to-one, where baskets by code and by description differ."""
    return find_description_conflicts(read_valid_lines(spark, data_dir))
