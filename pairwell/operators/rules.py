"""Association rules: every split of a frequent itemset into an antecedent and a consequent.

``FPGrowthModel.associationRules`` only produces single-item consequents, so the rules are derived here.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, size, try_divide

from pairwell.functions.itemsets import itemset_text, select_by_mask
from pairwell.functions.scores import round_score
from pairwell.operators.itemsets import explode_subset_masks
from pairwell.operators.ranking import with_global_rank

RULE_SIDES = ("antecedent", "consequent")
METRICS = (
    "antecedent_support",
    "consequent_support",
    "support",
    "confidence",
    "lift",
    "leverage",
    "conviction",
)
RANKING_METRICS = ("lift", "confidence", "support")


def generate_association_rules(
    itemsets: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Generate all rules and their ``METRICS`` from a materialized itemset table with segment columns ``per``.

    Each metric uses a single division of integer counts, so equal ratios give identical floats. Conviction
    is null where it would be infinite.
    """
    sides = {
        "antecedent": select_by_mask(col("mask"), "items"),
        "consequent": select_by_mask(bitwise_not("mask"), "items"),
    }
    rules = with_side_counts(
        explode_subset_masks(itemsets, "items", proper=True).withColumns(sides),
        itemsets,
        per,
    )
    return rules.select(
        *per,
        *RULE_SIDES,
        "n_baskets",
        *(metric.alias(name) for name, metric in rule_metrics().items()),
    )


def with_side_counts(
    rules: DataFrame, itemsets: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``antecedent_freq`` and ``consequent_freq`` from a materialized itemset table."""
    for side in RULE_SIDES:
        side_counts = itemsets.select(
            *per, col("items").alias(side), col("freq").alias(f"{side}_freq")
        )
        rules = rules.join(side_counts, [*per, side])
    return rules


def min_rule_count(items_col: str) -> Column:
    """Count the rules generated by a frequent itemset and its subsets, as a double to avoid integer overflow."""
    return F.pow(3, size(items_col)) - F.pow(2, size(items_col) + 1) + 1


def rule_metrics() -> dict[str, Column]:
    """Build the ``METRICS`` expressions from ``freq``, ``antecedent_freq``, ``consequent_freq`` and ``n_baskets``."""
    n_xy, n_x, n_y, n = (
        col(name).cast("double")
        for name in ("freq", "antecedent_freq", "consequent_freq", "n_baskets")
    )
    return {
        "antecedent_support": n_x / n,
        "consequent_support": n_y / n,
        "support": n_xy / n,
        "confidence": n_xy / n_x,
        "lift": n_xy * n / (n_x * n_y),
        "leverage": (n_xy * n - n_x * n_y) / (n * n),
        "conviction": try_divide((n - n_y) * n_x, n * (n_x - n_xy)),
    }


def validate_metric(metric: str) -> None:
    """Raise ``ValueError`` unless ``metric`` is one of the ``METRICS``."""
    if metric not in METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose one of {', '.join(METRICS)}"
        )


def metric_score(metric: str) -> Column:
    """Return the rounded metric used to compare rules, treating null conviction as infinity."""
    validate_metric(metric)
    return coalesce(round_score(metric), lit(float("inf")))


def rule_sort_order(score: Column) -> list[Column]:
    """Return sort keys that totally order rules: score descending, then antecedent text, then consequent text."""
    return [score.desc(), *map(itemset_text, RULE_SIDES)]


def filter_rules(rules: DataFrame, metric: str, threshold: float) -> DataFrame:
    """Keep the rules whose ``metric`` is at least ``threshold``."""
    return rules.where(metric_score(metric) >= threshold)


def rank_rules(rules: DataFrame, metric: str) -> DataFrame:
    """Add a global ``rank`` ordered by ``metric`` descending."""
    return with_global_rank(rules, rule_sort_order(metric_score(metric)))


def format_rule_sides(rules: DataFrame) -> DataFrame:
    """Format the antecedent and consequent as comma-separated strings."""
    return rules.withColumns({side: itemset_text(side) for side in RULE_SIDES})
