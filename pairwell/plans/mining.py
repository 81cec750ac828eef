"""Jobs that mine frequent itemsets and association rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from pairwell.functions.itemsets import itemset_text, n_items
from pairwell.functions.times import timestamp_ntz_literal
from pairwell.operators import itemsets, segment_itemsets
from pairwell.operators.baskets import country_baskets
from pairwell.operators.drift import compare_rules
from pairwell.operators.follow_ups import mine_sequential_rules
from pairwell.operators.itemsets import MIN_SUPPORT, min_basket_count
from pairwell.operators.rules import (
    RULE_SIDES,
    generate_association_rules,
    min_rule_count,
    filter_rules,
    rank_rules,
    format_rule_sides,
)
from pairwell.plans.inputs import (
    DEFAULT_COUNTRY,
    SECOND_YEAR_START,
    read_all_baskets,
    read_clean_lines,
)
from pairwell.sources.sinks import replace_partition, write_partitioned, write_table
from pairwell.workspace import materialize, resolve_output_folder

MAX_RULES = 10**10


class TooManyRulesError(RuntimeError):
    """Raised when some countries exceed the rule limit, after the other countries' rules have been written."""


def mine_country_itemsets(
    cleaned_lines: DataFrame, country: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Mine and materialize the frequent itemsets for one country."""
    baskets = materialize(country_baskets(cleaned_lines, country).select("items"))
    return materialize(itemsets.frequent_itemsets(baskets, min_support))


def write_country_rules(
    cleaned_lines: DataFrame,
    output: str,
    country: str,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Write one country's ``baskets``, ``itemsets`` and ``rules``; return the rules."""
    baskets = write_table(
        country_baskets(cleaned_lines, country).select("invoice", "items"),
        output,
        "baskets",
    )
    freq_itemsets = write_table(
        itemsets.frequent_itemsets(baskets, min_support), output, "itemsets"
    )
    return write_table(generate_association_rules(freq_itemsets), output, "rules")


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Find all itemsets with support of at least ``min_support`` in one country's baskets."""
    freq_itemsets = mine_country_itemsets(
        read_clean_lines(spark, data_dir), country, min_support
    )
    return freq_itemsets.select(
        *_itemset_columns(), "freq", (col("freq") / col("n_baskets")).alias("support")
    )


def closed_itemsets(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Find the closed itemsets (no proper superset has equal support), a lossless summary of the frequent itemsets."""
    baskets = _segment_baskets(
        country_baskets(read_clean_lines(spark, data_dir), country), lit(country)
    )
    return segment_itemsets.mine_closed_itemsets(baskets, min_support).select(
        *_itemset_columns(), "freq", "is_maximal"
    )


def approx_frequent_itemsets(
    spark: SparkSession, data_dir: str, *, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find frequent itemsets over all countries. Counts are additive across tasks, so the estimates are exact."""
    all_baskets = read_all_baskets(spark, data_dir).withColumn(
        "invoice", struct("invoice", "country")
    )
    freq_itemsets = segment_itemsets.segment_itemsets(
        _segment_baskets(all_baskets, lit("all")), min_support
    )
    return freq_itemsets.select(
        *_itemset_columns(), (col("freq") / col("n_baskets")).alias("support_estimate")
    )


def support_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    permilles: tuple[int, ...] = (5, 10, 20, 50),
) -> DataFrame:
    """Count the itemsets, rules and products with suggestions at each minimum support threshold."""
    freq_itemsets = mine_country_itemsets(
        read_clean_lines(spark, data_dir), country, min(permilles) / 1000
    )
    return itemsets.support_sweep(freq_itemsets, permilles)


def mine_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine one country's association rules with all metrics. Writes ``baskets``, ``itemsets`` and ``rules``."""
    cleaned_lines = read_clean_lines(spark, data_dir)
    rules = write_country_rules(
        cleaned_lines, resolve_output_folder(spark, output_dir), country, min_support
    )
    return format_rule_sides(rules).drop("n_baskets")


def rank_confident_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    metric: str = "confidence",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep the rules whose ``metric`` is at least ``threshold`` and rank them by that metric."""
    rules = generate_association_rules(
        mine_country_itemsets(read_clean_lines(spark, data_dir), country)
    )
    ranked_rules = rank_rules(filter_rules(rules, metric, threshold), metric)
    return format_rule_sides(ranked_rules).select(
        "rank", *RULE_SIDES, "support", "confidence", "lift"
    )


def rules_by_country(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    only_country: str | None = None,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Mine rules for all countries with enough baskets in one run. Writes ``country_rules``, partitioned by country.

    With ``only_country``, only that country is mined and its partition overwritten. A large recurring order in a
    country with few baskets can generate too many rules to store. If a single itemset generates more than
    ``max_rules`` rules, the job writes the other countries and then raises ``TooManyRulesError`` naming the skipped
    country. Rerun that country separately with a higher ``min_support``.
    """
    output = resolve_output_folder(spark, output_dir)
    baskets = read_all_baskets(spark, data_dir)
    if only_country is not None:
        baskets = baskets.where(col("country") == only_country)
    baskets = _segment_baskets(baskets, col("country"))
    closed_sets = segment_itemsets.mine_closed_itemsets(
        baskets, min_support, min_basket_count(min_support)
    )
    oversized_segments = (
        closed_sets.where(min_rule_count("items") > max_rules)
        .select("segment")
        .distinct()
    )

    freq_itemsets = materialize(
        segment_itemsets.expand_closed_itemsets(
            closed_sets.join(oversized_segments, "segment", "left_anti")
        )
    )
    rules = generate_association_rules(
        freq_itemsets, per=["segment"]
    ).withColumnRenamed("segment", "country")
    skipped_countries = [
        row.segment for row in oversized_segments.orderBy("segment").take(100)
    ]
    if only_country is None:
        rules = write_partitioned(rules, output, "country_rules", by="country")
    elif not skipped_countries:
        rules = replace_partition(rules, output, "country_rules", only_country)
    if skipped_countries:
        raise TooManyRulesError(
            f"countries with over {max_rules} rules ({oversized_segments.count()}), not written: {skipped_countries}"
        )
    return format_rule_sides(rules).select(
        "country", *RULE_SIDES, "n_baskets", "support", "confidence", "lift"
    )


def rule_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    split_at: str = SECOND_YEAR_START,
) -> DataFrame:
    """Compare rules from baskets starting before vs. at or after ``split_at``, labeling each new, lost or kept."""
    period = when(
        col("first_at") < timestamp_ntz_literal(split_at), "before"
    ).otherwise("after")
    baskets = _segment_baskets(
        country_baskets(read_clean_lines(spark, data_dir), country), period
    )
    rules = generate_association_rules(
        materialize(segment_itemsets.segment_itemsets(baskets)), per=["segment"]
    )
    return format_rule_sides(compare_rules(rules))


def next_purchase_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Mine sequential rules linking a product to those bought on later invoices. Writes ``next_purchase_rules``."""
    lines = read_clean_lines(spark, data_dir).where(col("country") == country)
    return write_table(
        mine_sequential_rules(lines, min_support),
        resolve_output_folder(spark, output_dir),
        "next_purchase_rules",
    )


def _segment_baskets(baskets: DataFrame, segment: Column) -> DataFrame:
    return materialize(baskets.select(segment.alias("segment"), "invoice", "items"))


def _itemset_columns() -> list[Column]:
    return [itemset_text("items").alias("itemset"), n_items("items").alias("n_codes")]
