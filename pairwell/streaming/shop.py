"""Streaming jobs over invoice lines and cart events.

Each job streams a table in ``data_dir`` and returns its result once all available data is processed. Rerun it
with the same ``output_dir`` to process only the files that have arrived since the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairwell.functions.times import timestamp_ntz_literal
from pairwell.operators.baskets import BASKET_KEY, net_quantities
from pairwell.operators.cleaning import filter_valid_lines
from pairwell.operators.itemsets import MIN_SUPPORT
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.outliers import cap_outliers, is_outlier
from pairwell.operators.rules import METRICS, generate_association_rules
from pairwell.operators.suggestions import get_named_suggestions
from pairwell.plans.inputs import (
    DEFAULT_COUNTRY,
    SECOND_YEAR_START,
    read_clean_lines,
    read_valid_lines,
)
from pairwell.plans.mining import mine_country_itemsets
from pairwell.sources.store import Table, TableStore, open_store
from pairwell.sources.tables import stream_table
from pairwell.state.baskets import BASKETS, upsert_baskets
from pairwell.state.fences import fit_and_store_fences, load_fences
from pairwell.state.pair_rules import PAIR_RULES, update_pair_rules
from pairwell.streaming.sinks import FITTED_DIR, append_stream, maintain_tables
from pairwell.workspace import resolve_output_folder

RULES = Table(
    "rules",
    "antecedent array<string>, consequent array<string>, "
    + ", ".join(f"{name} double" for name in METRICS),
)
SUGGESTIONS = Table(
    "suggestions",
    "stock_code string, recommended_code string, recommended_description string, lift double",
)


def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    fit_before: str = SECOND_YEAR_START,
) -> DataFrame:
    """Append valid lines to ``clean_lines``, capping outliers at fences fitted once on lines before ``fit_before``."""
    output = resolve_output_folder(spark, output_dir)

    def fit(store: TableStore) -> None:
        fit_and_store_fences(
            store,
            read_valid_lines(spark, data_dir).where(
                col("invoice_date") < timestamp_ntz_literal(fit_before)
            ),
        )

    fences = load_fences(open_store(spark, f"{output}/{FITTED_DIR}", fit))
    valid_lines = filter_valid_lines(stream_table(spark, data_dir, "retail_lines"))
    clean_lines = cap_outliers(
        valid_lines.withColumn("was_capped", is_outlier(fences)), fences
    )
    append_stream(clean_lines, output, "clean_lines", interval).awaitTermination()
    return spark.read.schema(clean_lines.schema).parquet(f"{output}/clean_lines")


def stream_cart_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Enrich each add-to-cart event with a recommendation and append it to ``cart_answers``. Rules are mined once."""
    output = resolve_output_folder(spark, output_dir)

    def fit(store: TableStore) -> None:
        clean_lines = read_clean_lines(spark, data_dir)
        rules = store.replace(
            RULES,
            generate_association_rules(mine_country_itemsets(clean_lines, country)),
        )
        store.replace(SUGGESTIONS, get_named_suggestions(rules, clean_lines))

    fitted_store = open_store(spark, f"{output}/{FITTED_DIR}", fit)
    events = stream_table(spark, data_dir, "cart_lines")
    recommendations = join_lookup(
        events, Lookup.of(fitted_store.read(SUGGESTIONS)), "stock_code", "left"
    ).select(
        "cart_id",
        "stock_code",
        "added_at",
        "recommended_code",
        "recommended_description",
        "lift",
    )
    append_stream(recommendations, output, "cart_answers", interval).awaitTermination()
    return spark.read.schema(recommendations.schema).parquet(f"{output}/cart_answers")


def stream_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert one basket per country and invoice as new lines, corrections and late data arrive."""
    output = resolve_output_folder(spark, output_dir)
    quantities = _aggregate_running_quantities(
        stream_table(spark, data_dir, "retail_lines")
    )
    maintain_tables(quantities, output, upsert_baskets, interval).awaitTermination()
    return TableStore(spark, output).read(BASKETS).withColumnRenamed("items", "codes")


def stream_pair_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    interval: str | None = None,
    country: str = DEFAULT_COUNTRY,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Maintain one country's product-to-product rules. Each micro-batch recounts only the baskets it changes."""
    output = resolve_output_folder(spark, output_dir)
    lines = stream_table(spark, data_dir, "retail_lines").where(
        col("country") == country
    )
    process_batch = partial(update_pair_rules, min_support=min_support)
    maintain_tables(
        _aggregate_running_quantities(lines), output, process_batch, interval
    ).awaitTermination()
    return TableStore(spark, output).read(PAIR_RULES)


def _aggregate_running_quantities(lines: DataFrame) -> DataFrame:
    """Sum net quantities per basket and product. They are uncapped here, so use decimals to avoid overflow."""
    valid_lines = filter_valid_lines(lines).withColumn(
        "quantity", col("quantity").cast("decimal(19, 0)")
    )
    return net_quantities(valid_lines, BASKET_KEY)
