"""Product suggestions from association rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)

from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.products import get_first_descriptions
from pairwell.operators.profiling import aggregate_rows
from pairwell.operators.ranking import top_k
from pairwell.operators.rules import (
    RANKING_METRICS,
    RULE_SIDES,
    rule_sort_order,
    metric_score,
)


def select_top_rules(rules: DataFrame, metrics: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rules per metric and antecedent product.

    Each rule suggests the smallest stock code in its consequent, so the same code may appear at several ranks.
    """
    scores = [
        struct(
            lit(name).alias("metric"),
            col(name).alias("metric_value"),
            metric_score(name).alias("score"),
        )
        for name in metrics
    ]
    matches = rules.select(*RULE_SIDES, inline(array(*scores))).withColumn(
        "stock_code", explode("antecedent")
    )
    return top_k(
        matches, ["metric", "stock_code"], rule_sort_order(col("score")), count
    ).select(
        "metric",
        "stock_code",
        "rank",
        array_min("consequent").alias("recommended_code"),
        *RULE_SIDES,
        "metric_value",
    )


def get_distinct_suggestions(rules: DataFrame, metric: str, count: int) -> DataFrame:
    """Like ``select_top_rules``, but deduplicate each product's suggestions, keeping the highest score per code."""
    candidates = (
        rules.withColumn("stock_code", explode("antecedent"))
        .groupBy("stock_code", array_min("consequent").alias("recommended_code"))
        .agg(F.max(metric_score(metric)).alias(metric), F.count("*").alias("n_rules"))
    )
    top_suggestions = top_k(
        candidates, ["stock_code"], [desc(metric), "recommended_code"], count
    )
    return top_suggestions.select(
        "stock_code", "rank", "recommended_code", metric, "n_rules"
    )


def get_named_suggestions(
    rules: DataFrame, lines: DataFrame, metric: str = "lift", count: int = 1
) -> DataFrame:
    """Return the suggestions for each antecedent product, with both products' descriptions from ``lines``.

    Includes a ``rank`` column when ``count`` is greater than 1.
    """
    codes = rules.select(explode("antecedent").alias("stock_code")).union(
        rules.select(explode("consequent"))
    )
    matched_lines = join_lookup(
        lines, Lookup.of(codes.distinct()), "stock_code", "left_semi"
    )
    descriptions = get_first_descriptions(matched_lines).select(
        "stock_code", "description"
    )
    return (
        select_top_rules(rules, [metric], count)
        .join(descriptions, "stock_code", "left")
        .join(
            descriptions.toDF("recommended_code", "recommended_description"),
            "recommended_code",
            "left",
        )
        .select(
            "stock_code",
            "description",
            *(["rank"] if count > 1 else []),
            "recommended_code",
            "recommended_description",
            col("metric_value").alias(metric),
        )
    )


def suggest_for_products(
    rules: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    metric: str = "lift",
    count: int = 1,
) -> DataFrame:
    """Filter ``get_named_suggestions`` to the stock codes in ``products``. Codes with no matching rule are omitted."""
    requested_codes = products.select("stock_code").distinct()
    return get_named_suggestions(rules, lines, metric, count).join(
        requested_codes, "stock_code", "left_semi"
    )


def compute_suggestion_hit_rates(
    rules: DataFrame, baskets: DataFrame, metrics: Sequence[str] = RANKING_METRICS
) -> DataFrame:
    """Compute the hit rate per metric: how often a product's top suggestion appears in the same basket."""
    pivoted = (
        select_top_rules(rules, metrics, 1)
        .groupBy("stock_code")
        .pivot("metric", list(metrics))
    )
    trials = baskets.select("items", explode("items").alias("stock_code"))
    predictions = join_lookup(
        trials, Lookup.of(pivoted.agg(F.min("recommended_code"))), "stock_code", "left"
    )

    def build_agg_exprs(metric: str) -> dict[str, Column]:
        n_served = F.count(metric)
        n_hits = count_if(array_contains("items", col(metric)))
        return {
            "metric": lit(metric),
            "n_trials": F.count("*"),
            "n_served": n_served,
            "n_hits": n_hits,
            "hit_rate": try_divide(n_hits, n_served),
        }

    return aggregate_rows(predictions, [build_agg_exprs(metric) for metric in metrics])
