"""Outlier fences that are fitted once, so lines are capped consistently regardless of arrival time."""

from pyspark.sql import DataFrame

from pairwell.operators.cleaning import fit_line_fences
from pairwell.operators.outliers import FENCE_SCHEMA, Fence, Fences, build_fence_table
from pairwell.sources.store import Table, TableStore

FENCES = Table("fences", FENCE_SCHEMA)


def fit_and_store_fences(store: TableStore, valid_lines: DataFrame) -> None:
    """Fit outlier fences for quantity and price on ``valid_lines`` and store them."""
    store.replace(FENCES, build_fence_table(store.spark, fit_line_fences(valid_lines)))


def load_fences(store: TableStore) -> Fences:
    """Load the stored fences, keyed by column name."""
    return {
        column_name: Fence(*fence_values)
        for column_name, *fence_values in store.read(FENCES).collect()
    }
