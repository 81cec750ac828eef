"""Stored product-to-product association rules and the running counts they are derived from."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pairwell.operators.cooccurrence import symmetrize_pairs
from pairwell.operators.itemsets import min_count
from pairwell.operators.lookup import Lookup
from pairwell.operators.rules import RULE_SIDES
from pairwell.operators.together import BasketCounts, with_pair_metrics
from pairwell.sources.store import Table, TableStore
from pairwell.state.baskets import BASKETS, increment_basket_count, upsert_baskets
from pairwell.workspace import materialize

PRODUCT_COUNTS = Table(
    "product_counts", "stock_code string, n_holding bigint", keys=("stock_code",)
)
PAIR_COUNTS = Table("pair_counts", "a string, b string, freq bigint", keys=("a", "b"))
PAIR_RULES = Table(
    "pair_rules",
    "antecedent string, consequent string, n_together bigint, support double, confidence double, lift double",
)


def update_pair_rules(
    store: TableStore, quantities: DataFrame, min_support: float
) -> None:
    """Update the rules from changed ``net_quantities``: retract their baskets' old counts and add the new ones."""
    quantities = materialize(quantities)
    removed = BasketCounts.of(store.read_matching(BASKETS, quantities))
    added = BasketCounts.of(upsert_baskets(store, quantities))
    n_baskets = increment_basket_count(
        store, added.baskets.count() - removed.baskets.count()
    )
    _upsert_counts(store, PRODUCT_COUNTS, added.products(), removed.products())
    changed = _upsert_counts(store, PAIR_COUNTS, added.pairs(), removed.pairs())

    # The basket count never decreases, so a frequent pair either was already frequent or changed in this batch.
    previous_frequent = (
        store.read(PAIR_RULES)
        .select(*RULE_SIDES, "n_together")
        .toDF(*changed.columns)
        .where("a < b")
    )
    candidates = previous_frequent.join(
        changed, list(PAIR_COUNTS.keys), "left_anti"
    ).union(changed)
    frequent = candidates.where(col("freq") >= min_count(n_baskets, min_support))
    rules = with_pair_metrics(
        symmetrize_pairs(frequent, *RULE_SIDES),
        Lookup.of(store.read(PRODUCT_COUNTS)),
        n_baskets,
    )
    store.replace(PAIR_RULES, rules.withColumnRenamed("freq", "n_together"))


def _upsert_counts(
    store: TableStore, table: Table, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Apply the net deltas to the stored counts and return the upserted rows."""
    *keys, count = added.columns

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum(count).alias(count))

    deltas = materialize(
        sum_by_key(added.union(removed.withColumn(count, -col(count)))).where(
            col(count) != 0
        )
    )
    return store.add(
        table, sum_by_key(store.read_matching(table, deltas).unionByName(deltas))
    )
