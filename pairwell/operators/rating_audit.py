"""Data quality checks for rating and catalogue issues that distort popularity and correlations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when, zeroifnull

from pairwell.functions.missing import nan_to_null
from pairwell.operators.profiling import aggregate_rows

RATING_RANGE = (0.5, 5.0)


def audit_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per check with its violation count.

    The ratings are scanned once and rolled up by distinct row, then user and film, then film, then title.
    """
    row_counts = ratings.groupBy(
        "user_id", "item_id", nan_to_null("rating").alias("rating"), "rated_at"
    ).count()
    pair_stats = row_counts.groupBy("user_id", "item_id").agg(
        F.sum("count").alias("rows"),
        _sum_if(isnull("rating"), "count").alias("missing_rating"),
        _sum_if(~col("rating").between(*RATING_RANGE), "count").alias("off_scale"),
        _sum_if(isnull("rated_at"), "count").alias("missing_time"),
        (F.sum("count") - count("*")).alias("repeated_row"),
        (F.sum("count") - 1).alias("repeated_pair"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in pair_stats.columns[2:]]
    film_stats = (
        pair_stats.groupBy("item_id")
        .agg(*sum_exprs)
        .join(movies.withColumn("listed", lit(1)), "item_id", "full")
    )
    title_stats = film_stats.groupBy("title").agg(
        *sum_exprs,
        _sum_if(isnull("listed"), "rows").alias("unknown_film"),
        _sum_if(isnull("rows"), "listed").alias("unrated_film"),
        _sum_if(isnull("title"), "listed").alias("missing_title"),
        when(count("title") > 1, count("title")).alias("shared_title"),
    )
    checks = title_stats.columns[1:]
    return aggregate_rows(
        title_stats,
        [{"check_name": lit(name), "n": zeroifnull(F.sum(name))} for name in checks],
    )


def _sum_if(condition: Column, col_name: str) -> Column:
    return F.sum(when(condition, col(col_name)))
