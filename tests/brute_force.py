"""Brute-force reference implementations in plain Python."""

import statistics
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations


def count_itemsets(baskets: Iterable[Iterable[str]]) -> Counter:
    """Count the baskets that contain each itemset, keyed by sorted tuple."""
    contents = [sorted(set(basket)) for basket in baskets]
    return Counter(
        subset
        for items in contents
        for n in range(len(items))
        for subset in combinations(items, n + 1)
    )


def find_frequent_itemsets(
    baskets: list, min_support: float
) -> dict[tuple[str, ...], int]:
    """Return the counts from ``count_itemsets`` that meet ``min_support``."""
    min_count = Fraction(str(min_support)) * len(baskets)
    return {
        items: count
        for items, count in count_itemsets(baskets).items()
        if count >= min_count
    }


def build_mean_matrix(entries: Iterable[tuple]) -> dict:
    """Build ``{row: {column: mean}}`` from ``(row, column, value, ...)`` entries, skipping null and NaN."""
    values = defaultdict(lambda: defaultdict(list))
    for row, column, value, *_ in entries:
        if value is not None and value == value:
            values[row][column].append(value)
    return {
        row: {column: statistics.fmean(cell) for column, cell in cells.items()}
        for row, cells in values.items()
    }


def correlation(x: dict, y: dict) -> float | None:
    """Return the Pearson correlation over the common keys, or None if either vector is constant on them."""
    common_keys = sorted(x.keys() & y.keys())
    vectors = [x[key] for key in common_keys], [y[key] for key in common_keys]
    return (
        statistics.correlation(*vectors)
        if all(len(set(vector)) > 1 for vector in vectors)
        else None
    )


def find_exact_neighbors(matrix: dict, target: int) -> dict[int, tuple[int, float]]:
    """Map each neighbor of the ``target`` user to the number of co-rated titles and the correlation."""
    target_row, neighbors = matrix[target], {}
    for user, user_row in matrix.items():
        n_common = len(target_row.keys() & user_row.keys())
        corr = (
            correlation(target_row, user_row)
            if user != target and n_common >= len(target_row) * 6 // 10
            else None
        )
        if corr is not None and round(corr, 6) >= 0.65:
            neighbors[user] = n_common, corr
    return neighbors
