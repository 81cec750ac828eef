"""Product embeddings by iterative random projection of the co-purchase graph (Chen et al., 2019).

Each embedding starts as a random unit vector derived from the stock code and seed, and is repeatedly averaged
with the normalized weighted sum of its neighbors. Edges are weighted by the squared Jaccard similarity of the
products' baskets, so a few strong neighbors outweigh a long tail of chance co-occurrences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from pairwell.operators.cooccurrence import symmetrize_pairs
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.together import BasketCounts, with_product_counts
from pairwell.workspace import materialize


def embed_products(
    counts: BasketCounts,
    dimensions: int = 32,
    min_baskets: int = 5,
    iterations: int = 2,
    seed: int = 42,
) -> DataFrame:
    """Return ``(stock_code, n_baskets, embedding)`` for products in at least ``min_baskets`` baskets.

    Embeddings are L2-normalized.
    """
    random_vector = transform(
        sequence(lit(1), lit(dimensions)),
        lambda dim: xxhash64(lit(seed), "stock_code", dim).cast("double"),
    )
    frequent_products = counts.products().where(col("n_holding") >= min_baskets)
    vectors = Lookup.of(
        _with_l2_normalized(frequent_products, "embedding", random_vector)
    )

    jaccard = col("freq") / (col("a_freq") + col("b_freq") - col("freq"))
    edges = with_product_counts(counts.pairs(), vectors, "a", "b").select(
        "a", "b", (jaccard * jaccard).alias("weight")
    )
    edges = symmetrize_pairs(materialize(edges), "stock_code", "pulled")

    weighted_sum = array(
        *(F.sum(col("weight") * col("embedding")[dim]) for dim in range(dimensions))
    )
    for _ in range(iterations):
        neighbor_sums = (
            join_lookup(edges, vectors, "stock_code")
            .groupBy("pulled")
            .agg(weighted_sum)
            .toDF("stock_code", "pull")
        )
        joined = vectors.frame.join(
            _with_l2_normalized(neighbor_sums, "pull", col("pull")),
            "stock_code",
            "left",
        )
        updated_vector = coalesce(
            zip_with("embedding", "pull", lambda x, y: x + y), "embedding"
        )
        vectors = Lookup.of(
            _with_l2_normalized(joined, "embedding", updated_vector).drop("pull")
        )
    return vectors.frame.withColumnRenamed("n_holding", "n_baskets")


def _with_l2_normalized(df: DataFrame, col_name: str, vector: Column) -> DataFrame:
    norm = sqrt(aggregate(col_name, lit(0.0), lambda acc, x: acc + x * x))
    with_norm = df.withColumn(col_name, vector).withColumn("length", norm)
    return with_norm.withColumn(
        col_name, transform(col_name, lambda x: x / col("length"))
    ).drop("length")
