"""Recommend new products for a cart, ranked by the highest lift among the rules whose antecedent is in the cart.

The full rule set is never enumerated. Extending a rule's consequent until the rule covers its closed itemset preserves
its support and cannot lower its lift. So it is enough to split closed itemsets, and only at antecedents in a cart.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
)

from pairwell.functions.itemsets import select_by_mask
from pairwell.functions.scores import round_score
from pairwell.operators.itemsets import (
    MIN_SUPPORT,
    min_basket_count,
    explode_subset_masks,
)
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.ranking import top_k
from pairwell.operators.rules import RULE_SIDES, rule_metrics, with_side_counts
from pairwell.operators.segment_itemsets import mine_closed_itemsets, count_itemsets
from pairwell.workspace import materialize

OVERLAP_KEY = ["segment", "items", "held"]


def suggest_for_carts(
    baskets: DataFrame,
    cart_lines: DataFrame,
    fallback_country: str,
    k: int = 5,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Return each cart's top ``k`` products. A cart whose country has no rules uses those of ``fallback_country``.

    Only the ``baskets`` of the carts' countries and the fallback country are mined.
    """
    cart_countries = cart_lines.groupBy("cart_id").agg(
        F.min("country").alias("country")
    )
    required_countries = Lookup.of(
        cart_countries.select(
            explode(array("country", lit(fallback_country))).alias("country")
        ).distinct()
    )
    required_baskets = join_lookup(baskets, required_countries, "country", "left_semi")
    segmented = materialize(
        required_baskets.select(col("country").alias("segment"), "invoice", "items")
    )
    closed_itemsets = mine_closed_itemsets(
        segmented, min_support, min_basket_count(min_support)
    ).where(size("items") > 1)
    itemset_members = Lookup.of(
        closed_itemsets.select("segment", "items", explode("items").alias("stock_code"))
    )

    countries_with_rules = itemset_members.select(
        col("segment").alias("country"), "segment"
    ).distinct()
    carts = join_lookup(cart_countries, countries_with_rules, "country", "left").fillna(
        {"segment": fallback_country}
    )
    # Filter out stock codes that appear in no rule first, so a cart with many irrelevant codes adds no extra cost.
    matched_lines = join_lookup(
        cart_lines,
        itemset_members.select("stock_code").distinct(),
        "stock_code",
        "left_semi",
    )
    cart_items = (
        matched_lines.select("cart_id", "stock_code").distinct().join(carts, "cart_id")
    )
    overlaps = (
        join_lookup(cart_items, itemset_members, ["segment", "stock_code"])
        .groupBy("cart_id", "segment", "items")
        .agg(sort_array(collect_list("stock_code")).alias("held"))
        .where(size("held") < size("items"))
    )
    overlaps = materialize(overlaps)

    lifts = _max_lift_per_overlap(
        overlaps.select(OVERLAP_KEY)
        .distinct()
        .join(closed_itemsets, ["segment", "items"]),
        segmented,
    )
    candidates = (
        join_lookup(overlaps, Lookup.of(lifts), OVERLAP_KEY)
        .withColumn("recommended_code", explode(array_except("items", "held")))
        .groupBy("cart_id", col("segment").alias("rule_country"), "recommended_code")
        .agg(F.max("lift").alias("lift"))
    )
    recommendations = top_k(
        candidates, ["cart_id"], [round_score("lift").desc(), "recommended_code"], k
    )
    return recommendations.select(
        "cart_id", "rank", "rule_country", "recommended_code", "lift"
    )


def _max_lift_per_overlap(overlaps: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return the highest lift per closed itemset and overlap, over rules whose antecedent is a subset of ``held``."""
    antecedent = select_by_mask(col("mask"), "held")
    sides = {"antecedent": antecedent, "consequent": array_except("items", antecedent)}
    splits = materialize(explode_subset_masks(overlaps, "held").withColumns(sides))
    counts = materialize(
        count_itemsets(
            baskets,
            splits.select("segment", explode(array(*RULE_SIDES)).alias("items")),
        )
    )
    rules = with_side_counts(splits, counts, ["segment"])
    return rules.groupBy(OVERLAP_KEY).agg(F.max(rule_metrics()["lift"]).alias("lift"))
