"""Incrementally maintain one country's baskets and frequent itemsets, and record the latest merge's changes.

The store holds counts for every product, and for every frequent itemset extended by one product that sorts after
its items. An itemset can only become frequent through these candidates (Thomas et al., 1997). A merge therefore
updates their counts from the changed baskets, and scans the other baskets only to extend newly frequent itemsets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    explode,
    lit,
    size,
)

from pairwell.operators.baskets import BASKET_KEY, merge_quantities, net_quantities
from pairwell.operators.drift import change_status
from pairwell.operators.itemsets import (
    ITEMSET_SCHEMA,
    MIN_SUPPORT,
    frequent_itemsets,
    min_count,
)
from pairwell.operators.lookup import Lookup
from pairwell.operators.outliers import cap_outliers
from pairwell.operators.segment_itemsets import join_containing_baskets
from pairwell.sources.store import Table, TableStore
from pairwell.state.baskets import (
    BASKETS,
    QUANTITIES,
    increment_basket_count,
    upsert_baskets,
)
from pairwell.state.fences import fit_and_store_fences, load_fences
from pairwell.workspace import materialize

ITEMSETS = Table("itemsets", ITEMSET_SCHEMA)
EXTENSIONS = Table("itemset_extensions", "items array<string>, freq bigint")
ITEMSET_CHANGES = Table(
    "itemset_changes",
    "items array<string>, freq_before bigint, freq_after bigint, status string",
)


def initialize_itemsets(
    store: TableStore, valid_lines: DataFrame, country: str
) -> None:
    """Store outlier fences fitted on all ``valid_lines``, and the baskets and itemsets for ``country``."""
    fit_and_store_fences(store, valid_lines)
    baskets = upsert_baskets(
        store, _compute_capped_quantities(store, valid_lines, country)
    )
    increment_basket_count(store, baskets.count())
    itemsets = store.replace(ITEMSETS, frequent_itemsets(baskets))
    weighted_baskets = _with_count_weights(baskets, 0, 1)
    counts = _sum_frequencies(
        _explode_single_itemsets(weighted_baskets).union(
            _generate_extensions(weighted_baskets, itemsets)
        )
    )
    store.replace(EXTENSIONS, counts.withColumnRenamed("freq_after", "freq"))
    no_change_columns = {
        "freq_before": col("freq"),
        "freq_after": col("freq"),
        "status": lit("kept"),
    }
    store.replace(ITEMSET_CHANGES, itemsets.withColumns(no_change_columns))


def merge_lines(store: TableStore, valid_lines: DataFrame, country: str) -> None:
    """Merge ``valid_lines`` into the stored baskets and incrementally update the itemsets."""
    incoming_quantities = materialize(
        _compute_capped_quantities(store, valid_lines, country)
    )
    previous_baskets = store.read(BASKETS)
    replaced_baskets = materialize(store.read_matching(BASKETS, incoming_quantities))
    existing_quantities = store.read_matching(QUANTITIES, incoming_quantities)
    upserted_baskets = upsert_baskets(
        store,
        merge_quantities(
            existing_quantities.unionByName(incoming_quantities), BASKET_KEY
        ),
    )
    n_new = upserted_baskets.count() - replaced_baskets.count()
    n_baskets = increment_basket_count(store, n_new)
    was_frequent = _meets_min_support("freq_before", n_baskets - n_new)
    is_frequent = _meets_min_support("freq_after", n_baskets)

    basket_deltas = _with_count_weights(upserted_baskets, 0, 1).union(
        _with_count_weights(replaced_baskets, 0, -1)
    )
    previous_itemsets = store.read(ITEMSETS).select("items")
    stored_counts = store.read(EXTENSIONS).select("items", "freq", "freq")
    counts = candidate_counts = materialize(
        _sum_frequencies(
            _explode_single_itemsets(basket_deltas)
            .union(_generate_extensions(basket_deltas, previous_itemsets))
            .union(stored_counts)
        )
    )
    while not (
        newly_frequent := candidate_counts.where(is_frequent & ~was_frequent)
    ).isEmpty():
        candidate_counts = materialize(
            _sum_frequencies(
                _generate_extensions(
                    _with_count_weights(previous_baskets, 1, 1).union(basket_deltas),
                    newly_frequent,
                )
            )
        )
        counts = counts.union(candidate_counts)

    itemset_changes = counts.where(was_frequent | is_frequent).withColumn(
        "status", change_status(was_frequent, is_frequent)
    )
    current_itemsets = store.replace(ITEMSET_CHANGES, itemset_changes).where(
        is_frequent
    )
    store.replace(
        ITEMSETS,
        current_itemsets.withColumns(
            {"freq": col("freq_after"), "n_baskets": lit(n_baskets)}
        ),
    )
    infrequent_prefixes = (
        store.read(ITEMSET_CHANGES)
        .where(~is_frequent)
        .select(col("items").alias("stem"))
    )
    counts_with_prefix = counts.where("freq_after > 0").withColumn(
        "stem", F.slice("items", 1, size("items") - 1)
    )
    store.replace(
        EXTENSIONS,
        counts_with_prefix.join(
            infrequent_prefixes, "stem", "left_anti"
        ).withColumnRenamed("freq_after", "freq"),
    )


def _compute_capped_quantities(
    store: TableStore, valid_lines: DataFrame, country: str
) -> DataFrame:
    return net_quantities(
        cap_outliers(valid_lines.where(col("country") == country), load_fences(store)),
        BASKET_KEY,
    )


def _meets_min_support(freq_column: str, n_baskets: int) -> Column:
    return col(freq_column) >= max(min_count(n_baskets, MIN_SUPPORT), 1)


def _with_count_weights(
    baskets: DataFrame, weight_before: int, weight_after: int
) -> DataFrame:
    """Attach each basket's contribution to the itemset counts before and after the merge."""
    return baskets.select("items", lit(weight_before), lit(weight_after)).toDF(
        "basket", "freq_before", "freq_after"
    )


def _explode_single_itemsets(baskets: DataFrame) -> DataFrame:
    basket_items = baskets.withColumn("item", explode("basket"))
    return basket_items.select(
        array("item").alias("items"), "freq_before", "freq_after"
    )


def _generate_extensions(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    matching_baskets = join_containing_baskets(
        baskets, Lookup.of(itemsets.select("items", array_max("items").alias("item")))
    )
    extension_items = matching_baskets.withColumn("other", explode("basket")).where(
        col("other") > col("item")
    )
    return extension_items.select(
        array_append("items", col("other")).alias("items"), "freq_before", "freq_after"
    )


def _sum_frequencies(counts: DataFrame) -> DataFrame:
    return counts.groupBy("items").agg(
        *(F.sum(name).alias(name) for name in ("freq_before", "freq_after"))
    )
