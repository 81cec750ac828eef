"""Jobs that recommend products using association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairwell.functions.times import timestamp_ntz_literal
from pairwell.operators.baskets import country_baskets
from pairwell.operators.carts import suggest_for_carts
from pairwell.operators.cleaning import (
    describe_capping,
    filter_valid_lines,
    drop_postage,
)
from pairwell.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from pairwell.operators.outliers import cap_outliers
from pairwell.operators.profiling import null_counts
from pairwell.operators.rules import (
    RANKING_METRICS,
    generate_association_rules,
    validate_metric,
    format_rule_sides,
)
from pairwell.operators.suggestions import (
    select_top_rules,
    get_distinct_suggestions,
    suggest_for_products,
    compute_suggestion_hit_rates,
)
from pairwell.plans.ingest import load_retail_workbooks
from pairwell.plans.inputs import (
    DEFAULT_COUNTRY,
    SECOND_YEAR_START,
    read_all_baskets,
    read_clean_lines,
    read_products,
)
from pairwell.plans.mining import mine_country_itemsets, write_country_rules
from pairwell.sources.sinks import write_table
from pairwell.sources.tables import read_table
from pairwell.sources.workbooks import DEFAULT_SHEET
from pairwell.workspace import materialize, resolve_output_folder


def basket_recommender_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    drop_folder: str | None = None,
    sheet: str = DEFAULT_SHEET,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
    metric: str = "lift",
    count: int = 1,
    products: tuple[str, ...] = (),
) -> DataFrame:
    """Run the end-to-end product recommendation pipeline on incoming workbooks and stored invoice lines.

    Writes ``workbook_lines``, ``skipped_workbooks``, ``null_counts``, ``numeric_summary``,
    ``clean_lines``, ``baskets``, ``itemsets``, ``rules`` and ``suggestions``. Each step overwrites its
    table and depends only on the inputs, so the job is idempotent and can be rerun after a failure.
    """
    validate_metric(metric)
    output = resolve_output_folder(spark, output_dir)
    existing = read_table(spark, data_dir, "retail_lines", sheet=sheet)
    target_products = read_products(spark, data_dir, products)
    incoming = load_retail_workbooks(
        spark, data_dir, output_dir=output, drop_folder=drop_folder, sheet=sheet
    )
    lines = existing.unionByName(incoming.select(existing.columns))

    write_table(null_counts(drop_postage(lines)), output, "null_counts")
    valid_lines = filter_valid_lines(lines)
    summary, outlier_bounds = describe_capping(valid_lines)
    write_table(summary, output, "numeric_summary")
    clean_lines = write_table(
        cap_outliers(valid_lines, outlier_bounds), output, "clean_lines"
    )

    rules = write_country_rules(clean_lines, output, country, min_support)
    return write_table(
        suggest_for_products(rules, clean_lines, target_products, metric, count),
        output,
        "suggestions",
    )


def recommend_for_products(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    metric: str = "lift",
    count: int = 1,
    products: tuple[str, ...] = (),
) -> DataFrame:
    """Recommend ``count`` products, with descriptions, for each of ``products`` (by default, every product in a cart).

    Writes ``suggestions``.
    """
    clean_lines = read_clean_lines(spark, data_dir)
    rules = materialize(
        generate_association_rules(mine_country_itemsets(clean_lines, country))
    )
    suggestions = suggest_for_products(
        rules, clean_lines, read_products(spark, data_dir, products), metric, count
    )
    return write_table(
        suggestions, resolve_output_folder(spark, output_dir), "suggestions"
    )


def product_recommendation_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    country: str = DEFAULT_COUNTRY,
    count: int = 5,
) -> DataFrame:
    """Precompute every product's top rules by lift, confidence and support. Writes ``product_recommendations``."""
    rules = generate_association_rules(
        mine_country_itemsets(read_clean_lines(spark, data_dir), country)
    )
    top_rules = format_rule_sides(select_top_rules(rules, RANKING_METRICS, count))
    return write_table(
        top_rules, resolve_output_folder(spark, output_dir), "product_recommendations"
    )


def distinct_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    metric: str = "lift",
    count: int = 5,
) -> DataFrame:
    """Return deduplicated recommendations for each product page, since top rules often recommend the same product."""
    rules = generate_association_rules(
        mine_country_itemsets(read_clean_lines(spark, data_dir), country)
    )
    return get_distinct_suggestions(rules, metric, count)


def recommend_for_carts(
    spark: SparkSession,
    data_dir: str,
    *,
    fallback_country: str = DEFAULT_COUNTRY,
    count: int = 5,
) -> DataFrame:
    """Recommend additional products based on each cart's contents, using the rules for the customer's country."""
    cart_lines = read_table(spark, data_dir, "cart_lines")
    return suggest_for_carts(
        read_all_baskets(spark, data_dir), cart_lines, fallback_country, count
    )


def rule_holdout_hit_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    country: str = DEFAULT_COUNTRY,
    split_at: str = SECOND_YEAR_START,
) -> DataFrame:
    """Mine rules from baskets started before ``split_at`` and compute each ranking metric's hit rate on later ones."""
    baskets = materialize(
        country_baskets(read_clean_lines(spark, data_dir), country).select(
            "items", "first_at"
        )
    )
    is_training = col("first_at") < timestamp_ntz_literal(split_at)
    rules = generate_association_rules(
        materialize(frequent_itemsets(baskets.where(is_training)))
    )
    return compute_suggestion_hit_rates(rules, baskets.where(~is_training))
