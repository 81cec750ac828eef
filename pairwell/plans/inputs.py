"""Shared helpers that read and preprocess the jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession

from pairwell.operators.baskets import BASKET_KEY, build_baskets
from pairwell.operators.cleaning import clean_lines, filter_valid_lines
from pairwell.operators.lookup import Lookup
from pairwell.operators.neighbors import get_target_ids
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.sources.tables import read_table
from pairwell.workspace import create_literal_table

# The shop's main market, and the first day of its second trading year.
DEFAULT_COUNTRY = "Germany"
SECOND_YEAR_START = "2010-12-01"


def read_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid invoice lines without capping outliers."""
    return filter_valid_lines(read_table(spark, data_dir, "retail_lines"))


def read_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid invoice lines and cap outliers."""
    return clean_lines(read_table(spark, data_dir, "retail_lines"))


def read_all_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one basket of stock codes per country and invoice, for all countries."""
    return build_baskets(read_clean_lines(spark, data_dir), BASKET_KEY)


def read_film_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``movies`` and ``ratings`` tables."""
    return read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "ratings")


def read_history(spark: SparkSession, data_dir: str, min_count: int) -> RatingHistory:
    """Read the film tables into a ``RatingHistory`` for the recommenders."""
    return RatingHistory(*read_film_tables(spark, data_dir), min_count)


def read_targets(
    spark: SparkSession, data_dir: str, targets: tuple[int, ...] = ()
) -> Lookup:
    """Return a lookup of the user IDs in ``targets``, defaulting to all users in ``target_users``."""
    if targets:
        return get_target_ids(
            create_literal_table(
                spark, [(target,) for target in targets], "user_id bigint"
            )
        )
    return get_target_ids(read_table(spark, data_dir, "target_users"))


def read_products(
    spark: SparkSession, data_dir: str, products: tuple[str, ...] = ()
) -> DataFrame:
    """Return the stock codes that need suggestions: ``products``, defaulting to all codes in ``cart_lines``."""
    if products:
        return create_literal_table(
            spark, [(code,) for code in products], "stock_code string"
        )
    return read_table(spark, data_dir, "cart_lines").select("stock_code")
