"""Jobs that build baskets and analyze product co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, explode_outer, lit

from pairwell.functions.itemsets import n_items
from pairwell.operators.baskets import (
    BASKET_KEY,
    build_baskets,
    country_baskets,
    net_quantities,
)
from pairwell.operators.itemsets import MIN_SUPPORT, frequent_items
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.together import (
    BasketCounts,
    find_bundles,
    compute_pagerank,
    find_top_cooccurrences,
)
from pairwell.operators.wide import column_legend, pivot_wide, row_values
from pairwell.plans.inputs import DEFAULT_COUNTRY, read_all_baskets, read_clean_lines
from pairwell.sources.sinks import write_table
from pairwell.workspace import materialize, resolve_output_folder


def basket_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net quantity per invoice and product. A product is in the basket if its net quantity is positive."""
    quantities = net_quantities(read_clean_lines(spark, data_dir), BASKET_KEY)
    in_basket = col("quantity") > 0
    return quantities.select(
        "country",
        "invoice",
        "stock_code",
        "quantity",
        "n_lines",
        in_basket.alias("in_basket"),
    )


def baskets_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stock codes bought, net of returns, per country and invoice."""
    return read_all_baskets(spark, data_dir).select(
        "country",
        "invoice",
        col("items").alias("codes"),
        n_items("items").alias("n_codes"),
        "n_lines",
    )


def baskets_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the descriptions of the products bought, net of returns, per invoice."""
    baskets = build_baskets(read_clean_lines(spark, data_dir), item="description")
    return baskets.select(
        "invoice",
        col("items").alias("descriptions"),
        n_items("items").alias("n_descriptions"),
    )


def basket_matrix_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
    key: str = "stock_code",
) -> DataFrame:
    """Export one country's baskets as 0/1 flags of its frequent products, for tools that require a dense matrix.

    Writes ``basket_matrix``, with one column per product, and the column mapping ``basket_matrix_columns``.
    ``key`` is the column that identifies a product: ``stock_code`` or ``description``.
    """
    output = resolve_output_folder(spark, output_dir)
    baskets = materialize(
        country_baskets(read_clean_lines(spark, data_dir), country, key).select(
            "invoice", "items"
        )
    )
    column_mapping = column_legend(frequent_items(baskets, min_support).toDF(key), key)
    column_mapping = write_table(column_mapping, output, "basket_matrix_columns")
    basket_items = baskets.select(
        "invoice", explode_outer("items").alias(key), lit(1).alias("value")
    )
    cells = join_lookup(basket_items, Lookup.of(column_mapping), key, "left")
    matrix = write_table(
        pivot_wide(cells, "invoice", column_mapping.count(), default=0),
        output,
        "basket_matrix",
    )
    flags = matrix.select("invoice", row_values(matrix, "int").alias("flags"))
    return flags.withColumn("n_present", n_items(array_remove("flags", 0)))


def bought_together(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """List the top co-occurring products for each product, including those too infrequent to appear in a rule."""
    return find_top_cooccurrences(
        BasketCounts.of(read_all_baskets(spark, data_dir)), count
    )


def product_bundles(
    spark: SparkSession,
    data_dir: str,
    *,
    min_together: int = 3,
    min_share_pct: int = 10,
) -> DataFrame:
    """Group products into bundles using the connected components of the thresholded co-occurrence graph."""
    return find_bundles(
        BasketCounts.of(read_all_baskets(spark, data_dir)), min_together, min_share_pct
    )


def anchor_products(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score products by PageRank in the co-occurrence graph, for fallback suggestions when no rule matches."""
    return compute_pagerank(
        BasketCounts.of(read_all_baskets(spark, data_dir)), iterations
    )
