"""Build baskets from invoice lines. A basket contains an invoice's products with a positive net quantity."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, when

# An invoice with lines in two countries counts as two baskets. Sorts run faster with the more selective key first.
BASKET_KEY = ("invoice", "country")


def net_quantities(
    lines: DataFrame, keys: Sequence[str] = ("invoice",), item: str = "stock_code"
) -> DataFrame:
    """Sum quantities per basket and product, net of returns. Also supports streaming DataFrames."""
    line_quantities = lines.na.drop(subset=[*keys, item]).withColumns(
        {
            "n_lines": lit(1),
            "first_at": col("invoice_date"),
            "last_at": col("invoice_date"),
        }
    )
    return merge_quantities(line_quantities, keys, item)


def merge_quantities(
    quantities: DataFrame, keys: Sequence[str] = ("invoice",), item: str = "stock_code"
) -> DataFrame:
    """Merge partial ``net_quantities`` aggregates into one row per basket and product."""
    return quantities.groupBy(*keys, item).agg(
        F.sum("quantity").alias("quantity"), *_line_aggregates()
    )


def collect_baskets(
    quantities: DataFrame, keys: Sequence[str] = ("invoice",), item: str = "stock_code"
) -> DataFrame:
    """Aggregate ``net_quantities`` into one row per basket with its sorted ``items``.

    Empty baskets are kept because they count towards the denominator of support.
    """
    items = sort_array(collect_list(when(col("quantity") > 0, col(item))))
    # Map-side aggregation does not reduce shuffle size for collect_list, so repartition the rows first.
    return (
        quantities.repartition(*keys)
        .groupBy(*keys)
        .agg(items.alias("items"), *_line_aggregates())
    )


def build_baskets(
    lines: DataFrame, keys: Sequence[str] = ("invoice",), item: str = "stock_code"
) -> DataFrame:
    """Build baskets from invoice lines. Lines are summed first, so a basket collects at most one row per product."""
    return collect_baskets(net_quantities(lines, keys, item), keys, item)


def country_baskets(
    lines: DataFrame, country: str, item: str = "stock_code"
) -> DataFrame:
    """Build one country's baskets of stock codes, or of another ``item`` column."""
    return build_baskets(lines.where(col("country") == country), item=item)


def _line_aggregates() -> list[Column]:
    return [
        F.sum("n_lines").alias("n_lines"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    ]
