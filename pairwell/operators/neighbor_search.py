"""Find a limited number of verified neighbours for every user without an all-pairs comparison.

The first pass compares every user with one panel of likely neighbours. Users with too few neighbours are then compared
with the raters of their rarest titles, with four times as many raters in each pass. Every neighbour must have rated at
least one of those titles (prefix filtering). A user's most popular title is never among them, so it generates no
candidate pairs.

The search stops only once the required recall is verified, either by counting the neighbour slots that could still be
filled or by running an exhaustive search for a sample of the users with too few neighbours.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pairwell.functions.missing import null_to_empty_array
from pairwell.functions.scores import moment_sums, pearson
from pairwell.operators.lookup import Lookup, join_lookup, disable_broadcast
from pairwell.operators.neighbors import DEFAULT_THRESHOLDS, NeighborThresholds
from pairwell.operators.panel import (
    NEIGHBOR_DTYPE,
    PanelSize,
    select_panel,
    search_panel,
)
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import RatingHistory
from pairwell.workspace import materialize

DEFAULT_PANEL_SIZE = PanelSize()
FIRST_RATERS = 32
# The probability that an audit accepts a search whose recall is too low.
AUDIT_FAILURE_PROBABILITY = 1e-4
PAIR_KEY = ["target_id", "user_id"]


def find_neighbors(
    history: RatingHistory,
    thresholds: NeighborThresholds = DEFAULT_THRESHOLDS,
    count: int = 10,
    min_recall: float = 0.9,
    panel_size: PanelSize = DEFAULT_PANEL_SIZE,
) -> DataFrame:
    """Return one materialized row per user in the rating matrix: ``target_id`` and up to ``count`` ``neighbors``.

    A neighbour is ``(user_id, n_common, correlation)`` as in ``find_similar_users``. Recall is the number of neighbours
    found divided by the number an exhaustive search would return. With a ``min_recall`` of 1, every user gets ``count``
    neighbours or all that exist. ``panel_size`` affects only performance and which of a user's neighbours are found.
    """
    if not 0 < min_recall <= 1:
        raise ValueError(f"min_recall must be above 0 and at most 1, not {min_recall}")
    # A user whose ratings have zero variance has no neighbours, so needs no further search.
    results = search_panel(
        history, select_panel(history, panel_size), thresholds, count
    ).withColumnRenamed("varies", "is_open")
    n_neighbors = size("neighbors")
    index = None
    n_searched = 0
    is_incomplete = col("is_open") & (n_neighbors < count)
    while True:
        results = materialize(results)
        slot_totals = (
            zeroifnull(F.sum(slots))
            for slots in (n_neighbors, when(is_incomplete, count - n_neighbors))
        )
        n_found, n_unfilled, n_incomplete = results.agg(
            *slot_totals, count_if(is_incomplete)
        ).first()
        max_missed = n_found / min_recall - n_found
        if n_unfilled <= max_missed:
            return results.drop("is_open")
        index = index or RareTitleIndex.of(history, thresholds)
        incomplete = results.where(is_incomplete)
        if _passes_recall_audit(
            index, incomplete, n_incomplete, count, max_missed / n_incomplete
        ):
            return results.drop("is_open")
        n_raters = max(4 * n_searched, FIRST_RATERS)
        new_neighbors = index.further_neighbors(incomplete, count, n_searched, n_raters)
        results = (
            results.join(new_neighbors, "target_id", "left")
            .join(index.depths(), "target_id", "left")
            .select(
                "target_id",
                (col("is_open") & (zeroifnull("depth") > n_raters)).alias("is_open"),
                F.slice(
                    concat("neighbors", null_to_empty_array("more")), 1, count
                ).alias("neighbors"),
            )
        )
        n_searched = n_raters


@dataclass(frozen=True)
class RareTitleIndex:
    """The materialized rating matrix, with ``n_watched`` per user, ``n_raters`` per title and an ``is_rarest`` flag.

    Anyone who shares t of a user's w titles must have rated one of the w - t + 1 rarest (Bayardo et al., 2007).
    """

    cells: DataFrame
    rule: NeighborThresholds

    @classmethod
    def of(
        cls, history: RatingHistory, thresholds: NeighborThresholds
    ) -> "RareTitleIndex":
        """Build the index. A correlation requires at least two shared titles, regardless of ``thresholds``."""
        matrix = materialize(history.by_title())
        rater_counts = Lookup.of(
            matrix.groupBy("title_id").agg(F.count("*").alias("n_raters"))
        )
        user_window = Window.partitionBy("user_id")
        n_watched = col("n_watched")
        rarity_rank = row_number().over(user_window.orderBy("n_raters", "title_id"))
        is_rarest = (
            rarity_rank
            <= n_watched - greatest(thresholds.needed_overlap(n_watched), lit(2)) + 1
        )
        with_counts = join_lookup(matrix, rater_counts, "title_id").withColumn(
            "n_watched", F.count("*").over(user_window)
        )
        return cls(
            materialize(with_counts.withColumn("is_rarest", is_rarest)), thresholds
        )

    def depths(self) -> DataFrame:
        """Return ``(target_id, depth)``: the number of raters per title to search to cover all of a user's candidates."""
        rarest_by_target = self.cells.where("is_rarest").groupBy(
            col("user_id").alias("target_id")
        )
        return rarest_by_target.agg(F.max("n_raters").alias("depth"))

    def candidates(self, targets: DataFrame, start: float, end: float) -> DataFrame:
        """Pair ``targets`` with the raters of their rarest titles whose hash-based position is in ``[start, end)``."""
        target_titles = self.cells.where("is_rarest").select(
            col("user_id").alias("target_id"), "title_id", "n_watched"
        )
        target_titles = Lookup.of(target_titles.join(targets, "target_id", "left_semi"))
        position = pmod(xxhash64("user_id"), lit(1 << 52)) / (1 << 52) * col("n_raters")
        raters = self.cells.where((position >= start) & (position < end))
        raters = raters.select(
            "title_id", "user_id", col("n_watched").alias("n_theirs")
        )
        # Use the smaller side as the lookup: the targets in an audit, or the raters in a pass over many targets.
        facts, lookup = (
            (raters, target_titles)
            if target_titles.fits_broadcast()
            else (target_titles.frame, Lookup.of(raters))
        )
        pairs = join_lookup(facts, lookup, "title_id")
        has_enough_titles = col("n_theirs") >= self.rule.needed_overlap(
            col("n_watched")
        )
        return (
            pairs.where(has_enough_titles & (col("user_id") != col("target_id")))
            .select(*PAIR_KEY, "n_watched")
            .distinct()
        )

    def further_neighbors(
        self, results: DataFrame, count: int, start: float, end: float
    ) -> DataFrame:
        """Return ``(target_id, more)``: up to ``count`` ``candidates`` that are neighbours and not yet in ``results``."""
        known_pairs = results.select(
            "target_id", explode("neighbors.user_id").alias("user_id")
        )
        ratings = self.cells.select("user_id", "title_id", "rating")
        verified_pairs = (
            self.candidates(results, start, end)
            .join(known_pairs, PAIR_KEY, "left_anti")
            .join(
                disable_broadcast(
                    ratings.toDF("target_id", "title_id", "target_rating")
                ),
                "target_id",
            )
            .join(disable_broadcast(ratings), ["user_id", "title_id"])
            .groupBy(*PAIR_KEY, "n_watched")
            .agg(*moment_sums(col("target_rating"), col("rating")))
            .withColumn("correlation", pearson())
            .where(self.rule.accepts())
        )
        top_neighbors = top_k(
            verified_pairs, ["target_id"], [desc("correlation"), "user_id"], count
        )
        return top_neighbors.groupBy("target_id").agg(
            sort_array(collect_list(struct(*NEIGHBOR_DTYPE.names))).alias("more")
        )


def _passes_recall_audit(
    index: RareTitleIndex,
    incomplete: DataFrame,
    n_incomplete: int,
    count: int,
    tolerance: float,
) -> bool:
    """Return whether ``incomplete`` users miss at most ``tolerance`` neighbours on average, by Hoeffding's bound.

    The sample is sized for an error margin of half the tolerance. If it would include all of these users, return
    False, because continuing the search is cheaper.
    """
    margin = tolerance / 2
    sample_size = (
        math.ceil(-math.log(AUDIT_FAILURE_PROBABILITY) * (count / margin) ** 2 / 2)
        if margin
        else n_incomplete
    )
    if sample_size >= n_incomplete:
        return False
    sample = materialize(
        incomplete.orderBy(xxhash64(lit(n_incomplete), "target_id")).limit(sample_size)
    )
    audited = sample.join(
        index.further_neighbors(sample, count, 0, math.inf), "target_id", "left"
    )
    n_missed = least(size(null_to_empty_array("more")), count - size("neighbors"))
    return audited.agg(avg(n_missed)).first()[0] + margin <= tolerance
