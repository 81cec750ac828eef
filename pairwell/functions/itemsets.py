"""Column expressions for itemsets, represented as sorted arrays of distinct items."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_join, getbit, lit, size


def itemset_text(items: Column | str) -> Column:
    """Format the items as a comma-separated string, for reports and tie-breaking."""
    return array_join(items, ",")


def is_subset(items: Column | str, of: Column | str) -> Column:
    """Return whether every element of ``items`` is in ``of``."""
    return size(array_except(items, of)) == 0


def select_by_mask(mask: Column, items: Column | str) -> Column:
    """Select the items whose corresponding bit is set in ``mask``."""
    return F.filter(items, lambda _, index: getbit(mask, index) == 1)


def n_items(items: Column | str) -> Column:
    """Return the itemset size as a bigint, for consistency with other counts."""
    return size(items).cast("long")


def count_rule_splits(items: Column | str) -> Column:
    """Count the ways to split an itemset into a non-empty antecedent and consequent."""
    return F.pow(lit(2), size(items)).cast("long") - 2
