"""Baskets persisted in a table store. Net quantities are stored too, since a later line can offset an earlier one."""

from pyspark.sql import DataFrame

from pairwell.operators.baskets import BASKET_KEY, collect_baskets
from pairwell.sources.store import Table, TableStore
from pairwell.workspace import create_literal_table

BASKET_STATS_SCHEMA = "n_lines bigint, first_at timestamp_ntz, last_at timestamp_ntz"
QUANTITIES = Table(
    "quantities",
    f"country string, invoice string, stock_code string, quantity decimal(38, 0), {BASKET_STATS_SCHEMA}",
    keys=(*BASKET_KEY, "stock_code"),
)
BASKETS = Table(
    "baskets",
    f"country string, invoice string, items array<string>, {BASKET_STATS_SCHEMA}",
    keys=BASKET_KEY,
)
BASKET_COUNT = Table("basket_count", "n_baskets bigint")


def upsert_baskets(store: TableStore, quantities: DataFrame) -> DataFrame:
    """Upsert ``net_quantities`` rows, then rebuild and return only the affected baskets."""
    upserted_quantities = store.add(QUANTITIES, quantities)
    affected_quantities = (
        upserted_quantities
        if store.is_new
        else store.read_matching(QUANTITIES, upserted_quantities, BASKET_KEY)
    )
    return store.add(BASKETS, collect_baskets(affected_quantities, BASKET_KEY))


def increment_basket_count(store: TableStore, n_new: int) -> int:
    """Increment the stored basket count by ``n_new`` and return the total."""
    count_row = store.read(BASKET_COUNT).first()
    n_baskets = (count_row.n_baskets if count_row else 0) + n_new
    store.replace(
        BASKET_COUNT,
        create_literal_table(store.spark, [(n_baskets,)], BASKET_COUNT.schema),
    )
    return n_baskets
