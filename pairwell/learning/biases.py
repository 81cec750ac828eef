"""Baseline rating predictor: global mean plus user bias plus film bias (Koren, 2008)."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from pairwell.learning.cells import held_by_user
from pairwell.operators.lookup import Lookup, iterate_lookup, join_lookup
from pairwell.workspace import materialize


@dataclass(frozen=True)
class Biases:
    """Fitted global mean and bias terms.

    ``users`` holds ``(user_id, user_cells, user_bias)`` and ``films`` holds ``(item_id, film_cells, film_bias)``.
    """

    global_mean: float
    users: DataFrame
    films: Lookup

    def baselines(self) -> DataFrame:
        """Return one row per user and per film with its baseline rating (global mean plus bias)."""
        users = self.users.select(lit("user"), "*").toDF(
            "kind", "entity_id", "n_cells", "bias"
        )
        entities = users.union(self.films.frame.select(lit("film"), "*"))
        baseline_cols = {
            "global_mean": lit(self.global_mean),
            "baseline": self.global_mean + col("bias"),
        }
        return entities.withColumns(baseline_cols).drop("bias")


def fit_biases(
    ratings: DataFrame,
    iterations: int = 10,
    user_damping: float = 10,
    film_damping: float = 10,
) -> Biases:
    """Alternately fit film and user biases on materialized ratings. Damping shrinks low-support biases toward zero."""
    with held_by_user(ratings.select("user_id", "item_id", "rating")) as cached:
        global_mean = cached.agg(zeroifnull(avg("rating"))).first()[0]

        def compute_biases(
            df: DataFrame, key: str, prefix: str, other_bias: Column, damping: float
        ) -> DataFrame:
            bias = F.sum(col("rating") - global_mean - other_bias) / (
                count("*") + damping
            )
            return df.groupBy(key).agg(
                count("*").alias(f"{prefix}_cells"), bias.alias(f"{prefix}_bias")
            )

        def fit_user_biases(film_biases: Lookup) -> DataFrame:
            joined = join_lookup(cached, film_biases, "item_id")
            return compute_biases(
                joined, "user_id", "user", col("film_bias"), user_damping
            )

        def update_film_biases(film_biases: Lookup) -> DataFrame:
            joined = cached.join(
                fit_user_biases(film_biases).hint("shuffle_hash"), "user_id"
            )
            return compute_biases(
                joined, "item_id", "film", col("user_bias"), film_damping
            )

        initial_biases = Lookup.of(
            compute_biases(cached, "item_id", "film", lit(0.0), film_damping)
        )
        film_biases = iterate_lookup(initial_biases, update_film_biases, iterations - 1)
        return Biases(
            global_mean, materialize(fit_user_biases(film_biases)), film_biases
        )
