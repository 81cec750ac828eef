"""Product co-occurrence graph, built from basket counts per product and per product pair."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
)

from pairwell.operators.cooccurrence import symmetrize_pairs, aggregate_pairs
from pairwell.operators.graphs import connected_components, page_rank
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.ranking import top_k
from pairwell.operators.rules import rule_metrics
from pairwell.workspace import materialize


@dataclass(frozen=True)
class BasketCounts:
    """Product and pair counts over materialized baskets, each with a unique ``group`` ID."""

    baskets: DataFrame

    @classmethod
    def of(cls, baskets: DataFrame) -> "BasketCounts":
        """Assign a unique ID to each basket and materialize the result."""
        return cls(
            materialize(
                baskets.select(monotonically_increasing_id().alias("group"), "items")
            )
        )

    def products(self) -> DataFrame:
        """Return the number of baskets containing each product as ``(stock_code, n_holding)``."""
        codes = self.baskets.select(explode("items").alias("stock_code"))
        return codes.groupBy("stock_code").agg(F.count("*").alias("n_holding"))

    def pairs(self) -> DataFrame:
        """Return ``(a, b, freq)`` for each co-occurring product pair, with ``a < b``."""
        basket_items = self.baskets.select("group", explode("items").alias("member"))
        return aggregate_pairs(basket_items).withColumnRenamed("n_common", "freq")


def with_product_counts(
    pairs: DataFrame, products: Lookup, *join_keys: str
) -> DataFrame:
    """Add ``<join_key>_freq``, the number of baskets containing the product, for each column in ``join_keys``."""
    for join_key in join_keys:
        counts = products.select(
            col("stock_code").alias(join_key),
            col("n_holding").alias(f"{join_key}_freq"),
        )
        pairs = join_lookup(pairs, counts, join_key)
    return pairs


def with_pair_metrics(pairs: DataFrame, products: Lookup, n_baskets: int) -> DataFrame:
    """Add association rule metrics to ``(antecedent, consequent, freq)`` rows with one product on each side."""
    pairs_with_counts = with_product_counts(pairs, products, "antecedent", "consequent")
    return pairs_with_counts.withColumn("n_baskets", lit(n_baskets)).withColumns(
        rule_metrics()
    )


def find_top_cooccurrences(counts: BasketCounts, count: int = 5) -> DataFrame:
    """Return the top ``count`` co-occurring products for each product, with no minimum support."""
    directed_pairs = symmetrize_pairs(counts.pairs(), "antecedent", "consequent")
    top_pairs = top_k(
        directed_pairs, ["antecedent"], [desc("freq"), "consequent"], count
    )
    return with_pair_metrics(
        top_pairs, Lookup.of(counts.products()), counts.baskets.count()
    ).select(
        col("antecedent").alias("stock_code"),
        "rank",
        col("consequent").alias("partner_code"),
        col("freq").alias("n_together"),
        "confidence",
        "lift",
    )


def find_bundles(
    counts: BasketCounts, min_together: int = 3, min_share_pct: int = 10
) -> DataFrame:
    """Group products into bundles using the connected components of the co-occurrence graph.

    An edge requires at least ``min_together`` shared baskets, which must also make up at least ``min_share_pct``
    percent of each product's baskets.
    """
    products = Lookup.of(counts.products())
    pairs = with_product_counts(
        counts.pairs().where(col("freq") >= min_together), products, "a", "b"
    )
    edges = pairs.where(
        100 * col("freq") >= min_share_pct * greatest("a_freq", "b_freq")
    )
    components = connected_components(edges).toDF("stock_code", "bundle_code")
    bundle_sizes = components.groupBy("bundle_code").agg(
        (F.count("*") + 1).alias("bundle_size")
    )
    return (
        products.frame.join(components, "stock_code", "left")
        .select(
            "stock_code", coalesce("bundle_code", "stock_code").alias("bundle_code")
        )
        .join(bundle_sizes, "bundle_code", "left")
        .select(
            "stock_code",
            "bundle_code",
            coalesce("bundle_size", lit(1)).alias("bundle_size"),
        )
    )


def compute_pagerank(counts: BasketCounts, iterations: int = 20) -> DataFrame:
    """Compute PageRank with co-occurrence counts as edge weights. Products with no edges are omitted."""
    ranks = page_rank(counts.pairs().withColumnRenamed("freq", "weight"), iterations)
    return ranks.toDF("stock_code", "n_partners", "score")
