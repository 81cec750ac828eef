"""Missing-value handling. NaN is treated as null, although Spark sorts it above every number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, isnan, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType


def is_present(df: DataFrame, col_name: str) -> Column:
    """Return whether the named column is neither null nor NaN."""
    column = col(col_name)
    if isinstance(df.schema[col_name].dataType, (DoubleType, FloatType)):
        return column.isNotNull() & ~isnan(column)
    return column.isNotNull()


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(column, lit(None).cast("double"))


def null_to_empty_array(column: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(column, array())
