"""Frequent itemset mining over a single population of baskets.

An itemset table has the columns ``items`` (sorted), ``freq`` (number of baskets containing all the items) and
``n_baskets`` (total number of baskets, including empty ones).
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from pairwell.functions.itemsets import n_items, count_rule_splits
from pairwell.operators.profiling import aggregate_rows
from pairwell.tasks import compute_partition_count
from pairwell.workspace import create_literal_table

# The minimum fraction of baskets that must contain an itemset for it to be frequent.
MIN_SUPPORT = 0.01

# Subsets are encoded as bitmasks in a long, which limits the size of itemsets whose subsets can be enumerated.
MASK_BITS = 62
ITEMSET_TOO_LARGE_MESSAGE = f"an itemset of over {MASK_BITS} items has too many subsets to list; raise the minimum support"
MASKS_PER_CHUNK = 4096
# An FP-tree cannot spill to disk, so the partition count scales with the number of baskets.
BASKETS_PER_TREE = 250_000

ITEMSET_SCHEMA = "items array<string>, freq bigint, n_baskets bigint"


def min_count(n_baskets: int, min_support: float) -> int:
    """Return the minimum frequency that meets ``min_support``, using exact arithmetic: 7 of 100 meets 0.07."""
    return math.ceil(_support_fraction(min_support) * n_baskets)


def min_basket_count(min_support: float) -> int:
    """Return the smallest number of baskets at which a single occurrence falls below ``min_support``."""
    return math.floor(1 / _support_fraction(min_support)) + 1


def is_frequent(min_support: float, freq_col: str = "freq") -> Column:
    """Return whether ``freq_col / n_baskets`` meets ``min_support``, using exact integer arithmetic."""
    support = _support_fraction(min_support)
    return col(freq_col).cast("decimal(19, 0)") * support.denominator >= (
        col("n_baskets").cast("decimal(19, 0)") * support.numerator
    )


def validate_itemset_size(items_col: str) -> Column:
    """Return the itemset column, raising an error on evaluation if it has more than ``MASK_BITS`` items."""
    return when(size(items_col) <= MASK_BITS, col(items_col)).otherwise(
        raise_error(ITEMSET_TOO_LARGE_MESSAGE)
    )


def explode_subset_masks(
    itemsets: DataFrame, items_col: str, proper: bool = False
) -> DataFrame:
    """Return one row per non-empty subset, encoded as a bit ``mask``. Large itemsets are split across tasks."""
    first_mask = col("first_mask")
    last_mask = count_rule_splits(validate_itemset_size(items_col)) + int(not proper)
    return (
        itemsets.where(size(items_col) > int(proper))
        .withColumn(
            "first_mask", explode(sequence(lit(1), last_mask, lit(MASKS_PER_CHUNK)))
        )
        .repartition(items_col, "first_mask")
        .withColumn(
            "mask",
            explode(
                sequence(first_mask, least(first_mask + MASKS_PER_CHUNK - 1, last_mask))
            ),
        )
        .drop("first_mask")
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine all frequent itemsets with parallel FP-growth. Materialize ``baskets`` first: it is read several times."""
    spark = baskets.sparkSession
    n_baskets = baskets.count()
    min_freq = min_count(n_baskets, min_support)
    if not n_baskets:
        return create_literal_table(spark, [], ITEMSET_SCHEMA)
    # FP-growth computes ceil(support * n_baskets) in floating point; subtracting 0.5 keeps the threshold exact.
    support = (min_freq - 0.5) / n_baskets
    n_partitions = compute_partition_count(spark, n_baskets, BASKETS_PER_TREE)
    return (
        FPGrowth(minSupport=support, numPartitions=n_partitions)
        .fit(baskets.select("items"))
        .freqItemsets.select(
            sort_array(validate_itemset_size("items")).alias("items"),
            "freq",
            lit(n_baskets).cast("long").alias("n_baskets"),
        )
    )


def frequent_items(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return the individual products that meet ``min_support``. Only these can appear in an association rule."""
    counts = (
        baskets.select(explode("items").alias("stock_code"))
        .groupBy("stock_code")
        .count()
    )
    return counts.where(col("count") >= min_count(baskets.count(), min_support)).drop(
        "count"
    )


def support_sweep(itemsets: DataFrame, support_permilles: Sequence[int]) -> DataFrame:
    """Compute summary metrics for each support threshold, from itemsets mined once at the lowest threshold."""

    def build_metrics(permille: int) -> dict[str, Column]:
        meets_support = is_frequent(permille / 1000)
        is_first_frequent_row = meets_support & (col("position") == 0)
        return {
            "support_permille": lit(permille),
            "n_itemsets": count_if(is_first_frequent_row),
            "max_size": zeroifnull(
                F.max(when(is_first_frequent_row, n_items("items")))
            ),
            "n_rules": zeroifnull(
                F.sum(when(is_first_frequent_row, count_rule_splits("items")))
            ),
            "n_products": count_distinct(
                when(meets_support & (n_items("items") > 1), col("code"))
            ),
        }

    exploded_items = itemsets.select("*", posexplode("items").alias("position", "code"))
    return aggregate_rows(
        exploded_items, [build_metrics(permille) for permille in support_permilles]
    )


def _support_fraction(min_support: float) -> Fraction:
    if not 0 < min_support <= 1:
        raise ValueError(
            f"min_support must be above 0 and at most 1, not {min_support}"
        )
    return Fraction(str(min_support))
