"""Reconcile product descriptions, which are entered manually on each invoice line and can be inconsistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from pairwell.workspace import materialize


def get_first_descriptions(lines: DataFrame) -> DataFrame:
    """Return each stock code's first description, untrimmed, ordering lines by date, invoice and description."""
    variants = lines.groupBy("stock_code", "description").agg(
        F.min(struct("invoice_date", "invoice")).alias("line")
    )
    earliest = F.min(struct("line", "description"))
    return variants.groupBy("stock_code").agg(
        earliest["description"].alias("description"),
        earliest["line"]["invoice_date"].alias("first_seen"),
        count("*").alias("n_descriptions"),
    )


def find_description_conflicts(lines: DataFrame) -> DataFrame:
    """Return the ``(stock_code, description)`` pairs that do not map one-to-one."""
    pairs = materialize(
        lines.groupBy("stock_code", "description").agg(
            count("*").alias("n_lines"),
            F.min("invoice_date").alias("first_seen"),
            F.max("invoice_date").alias("last_seen"),
        )
    )
    descriptions_per_code = pairs.groupBy("stock_code").agg(
        count("*").alias("names_for_code")
    )
    codes_per_description = pairs.groupBy("description").agg(
        count("*").alias("codes_for_name")
    )
    return (
        pairs.join(descriptions_per_code, "stock_code")
        .join(codes_per_description, "description")
        .where((col("names_for_code") > 1) | (col("codes_for_name") > 1))
        .select(
            "stock_code",
            "description",
            "names_for_code",
            "codes_for_name",
            "n_lines",
            "first_seen",
            "last_seen",
        )
    )
