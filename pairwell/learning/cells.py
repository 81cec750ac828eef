"""Training data for the models: one interaction (a cell of the user-item matrix) per user and item."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, lead, row_number

from pairwell.operators.rating_audit import RATING_RANGE
from pairwell.tasks import repartition_by_key, compute_partition_count
from pairwell.workspace import materialize

MIN_INTERACTIONS_FOR_HOLDOUT = 5
CELLS_PER_TASK = 1_000_000


def build_rating_interactions(ratings: DataFrame) -> DataFrame:
    """Aggregate in-range ratings to ``(user_id, item_id, rating, at)``, using the mean rating and latest timestamp."""
    in_range = repartition_by_key(
        ratings.where(col("rating").between(*RATING_RANGE)), "user_id", ratings.count()
    )
    return in_range.groupBy("user_id", "item_id").agg(
        avg("rating").alias("rating"), F.max("rated_at").alias("at")
    )


def build_purchase_interactions(transactions: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, at)`` for each customer and product with a positive net quantity.

    Expects cleaned transactions. ``at`` is the earliest invoice date.
    """
    return (
        transactions.groupBy(
            col("customer_id").alias("user_id"), col("stock_code").alias("item_id")
        )
        .agg(F.min("invoice_date").alias("at"), F.sum("quantity").alias("quantity"))
        .where(col("quantity") > 0)
        .drop("quantity")
    )


def hold_out_latest(cells: DataFrame) -> DataFrame:
    """Flag each user's latest interaction as ``held_out`` if they have enough history, and materialize the result."""
    by_recency = Window.partitionBy("user_id").orderBy(desc_nulls_last("at"), "item_id")
    is_eligible = (
        lead("item_id", MIN_INTERACTIONS_FOR_HOLDOUT - 1).over(by_recency).isNotNull()
    )
    return materialize(
        cells.withColumn(
            "held_out", (row_number().over(by_recency) == 1) & is_eligible
        ).drop("at")
    )


@contextmanager
def held_by_user(cells: DataFrame) -> Iterator[DataFrame]:
    """Cache materialized interactions partitioned by user, so that training iterations shuffle only per-item sums.

    Lost partitions are recomputed from the materialized input.
    """
    n_partitions = compute_partition_count(
        cells.sparkSession, cells.count(), CELLS_PER_TASK
    )
    cached = (
        cells.repartition(n_partitions, "user_id")
        .sortWithinPartitions("user_id")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()
