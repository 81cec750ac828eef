"""Sequential rule mining: find the products that customers buy on a later visit after buying a given product."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    size,
)

from pairwell.operators.baskets import build_baskets
from pairwell.operators.itemsets import MIN_SUPPORT, min_count
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.operators.together import with_pair_metrics
from pairwell.tasks import assign_shard, compute_partition_count
from pairwell.workspace import materialize

PRODUCTS_PER_BLOCK = 128
PURCHASES_PER_TASK = 100_000


def mine_sequential_rules(
    lines: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the product pairs, including repeat purchases, bought in sequence by at least ``min_support`` of customers.

    A customer supports a rule if their first visit with the antecedent precedes their last with the consequent.
    Visits are therefore aggregated to one row per customer and product before the self-join. Infrequent products are
    pruned, and customers with many products are joined in blocks to limit skew.
    """
    visits = materialize(
        build_baskets(lines, ("invoice", "customer_id")).select(
            "customer_id", "items", "first_at"
        )
    )
    n_customers, n_purchases = visits.agg(
        count_distinct("customer_id"), F.sum(size("items"))
    ).first()
    min_customers = min_count(n_customers, min_support)
    purchase_spans = materialize(
        visits.withColumn("stock_code", explode("items"))
        .groupBy("customer_id", "stock_code")
        .agg(F.min("first_at").alias("earliest"), F.max("first_at").alias("latest"))
    )
    buyer_counts = purchase_spans.groupBy("stock_code").agg(
        count("*").alias("n_holding")
    )
    frequent_products = Lookup.of(buyer_counts.where(col("n_holding") >= min_customers))

    n_blocks = ceil(
        count("*").over(Window.partitionBy("customer_id")) / PRODUCTS_PER_BLOCK
    ).cast("int")
    frequent_spans = join_lookup(
        purchase_spans, frequent_products, "stock_code", "left_semi"
    ).withColumn("n_blocks", n_blocks)
    product_block = assign_shard("stock_code", col("n_blocks"))
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    antecedents = frequent_spans.select(
        "customer_id",
        product_block.alias("block"),
        col("stock_code").alias("antecedent"),
        "earliest",
    )
    consequents = frequent_spans.select(
        "customer_id", explode(all_blocks).alias("block"), "stock_code", "latest"
    )
    join_keys = ["customer_id", "block"]
    n_tasks = compute_partition_count(
        lines.sparkSession, n_purchases or 0, PURCHASES_PER_TASK
    )
    pairs = (
        antecedents.repartition(n_tasks, *join_keys)
        .join(
            disable_broadcast(consequents.repartition(n_tasks, *join_keys)), join_keys
        )
        .where(col("earliest") < col("latest"))
        .groupBy("antecedent", col("stock_code").alias("consequent"))
        .agg(count("*").alias("freq"))
    )
    return with_pair_metrics(
        pairs.where(col("freq") >= min_customers), frequent_products, n_customers
    ).select(
        col("antecedent").alias("stock_code"),
        col("consequent").alias("next_code"),
        col("freq").alias("n_customers"),
        "support",
        "confidence",
        "lift",
    )
