"""Compare results between basket segments, such as before and after a date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from pairwell.operators.rules import RULE_SIDES

PERIODS = ("before", "after")


def value_in_segment(column_name: str, segment: str) -> Column:
    """Return an aggregate expression for a group's value in ``segment``, which is null if it has no row there."""
    return F.max(when(col("segment") == segment, col(column_name)))


def change_status(frequent_before: Column, frequent_after: Column) -> Column:
    """Classify a pattern as ``kept``, ``new`` or ``lost`` based on the periods in which it is frequent."""
    return (
        when(frequent_before & frequent_after, "kept")
        .when(frequent_after, "new")
        .otherwise("lost")
    )


def compare_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule with its status, and its support and lift in the ``PERIODS`` where it is frequent."""
    status = change_status(
        *(value_in_segment("support", period).isNotNull() for period in PERIODS)
    )
    metrics = [
        value_in_segment(metric, period).alias(f"{metric}_{period}")
        for metric in ("support", "lift")
        for period in PERIODS
    ]
    return rules.groupBy(*RULE_SIDES).agg(status.alias("status"), *metrics)
