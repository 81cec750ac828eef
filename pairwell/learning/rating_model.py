"""Rating prediction from user and film biases, plus latent factors fitted to the residuals with ALS."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from pairwell.learning.biases import fit_biases
from pairwell.learning.factors import fit_factors, init_user_factors
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.ranking import with_global_rank
from pairwell.operators.rating_audit import RATING_RANGE
from pairwell.tasks import assign_shard, repartition_by_key, compute_partition_count
from pairwell.workspace import create_literal_table, materialize

RATINGS_PER_BLOCK = 2_000_000
RATINGS_PER_REPLICA = 250_000
USER_DAMPING = 3


@dataclass(frozen=True)
class RatingModel:
    """Matrix factorization model with a global mean, plus a bias and factors per user and per film replica (``copy``).

    A film with very many ratings is split into several replicas, each trained on its own shard of users.
    """

    global_mean: float
    users: DataFrame
    films: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``(user_id, item_id)`` rows. Terms for unknown users or films default to zero."""
        films = Lookup.of(self.films)
        joined = _join_films(pairs, films).join(self.users, "user_id", "left")
        products = zip_with(
            "user_factors", "film_factors", lambda x, y: x.cast("double") * y
        )
        dot_product = aggregate(products, lit(0.0), lambda acc, x: acc + x)
        estimate = (
            self.global_mean
            + zeroifnull("user_bias")
            + zeroifnull("film_bias")
            + zeroifnull(dot_product)
        )
        min_rating, max_rating = map(lit, RATING_RANGE)
        return joined.select(
            *pairs.columns,
            least(greatest(estimate, min_rating), max_rating).alias("predicted"),
        )

    def save(self, path: str) -> None:
        """Write the model as three Parquet tables in a new directory."""
        mean = create_literal_table(
            self.users.sparkSession, [(self.global_mean,)], "global_mean double"
        )
        for name, table in {
            "mean": mean,
            "users": self.users,
            "films": self.films,
        }.items():
            table.write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RatingModel":
        """Read a saved model."""
        mean, users, films = (
            spark.read.parquet(f"{path}/{name}") for name in ("mean", "users", "films")
        )
        return cls(mean.first().global_mean, users, films)


def fit_rating_model(
    ratings: DataFrame,
    rank: int = 8,
    iterations: int = 5,
    regularization: float = 0.1,
    seed: int = 42,
    cells_per_copy: int = RATINGS_PER_REPLICA,
) -> RatingModel:
    """Fit on materialized ``(user_id, item_id, rating)`` rows. ALS supports up to 2^31 users, with any id values."""
    biases = fit_biases(ratings, iterations=1, user_damping=USER_DAMPING)
    replicas = biases.films.frame.withColumn(
        "n_copies", ceil(col("film_cells") / cells_per_copy)
    )
    replicas = replicas.withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )
    films = Lookup.of(
        with_global_rank(replicas, ["item_id", "copy"], "item").withColumn(
            "item", col("item") - 1
        )
    )

    initial_factors = create_literal_table(
        ratings.sparkSession, [], "user_id bigint, start array<float>"
    )
    if n_ratings := ratings.count():
        initial_factors = init_user_factors(
            biases.users,
            compute_partition_count(ratings.sparkSession, n_ratings, RATINGS_PER_BLOCK),
            rank,
            seed,
        )
    user_ratings, users, initial_factors = (
        repartition_by_key(df, "user_id", n_ratings)
        for df in (ratings, biases.users, initial_factors)
    )
    residual = col("rating") - biases.global_mean - col("user_bias") - col("film_bias")
    item_residual = struct(
        col("item").cast("int").alias("items"),
        residual.cast("float").alias("residuals"),
    )
    joined = _join_films(user_ratings.join(users, "user_id"), films).where(
        isnotnull("item")
    )
    grouped = joined.groupBy(users.columns).agg(
        sort_array(collect_list(item_residual)).alias("cells")
    )
    profiles = materialize(
        grouped.select(*users.columns, "cells.items", "cells.residuals").join(
            initial_factors, "user_id"
        )
    )
    users, film_factors = fit_factors(
        profiles, films.frame.count(), rank, iterations, regularization
    )
    return RatingModel(
        biases.global_mean, users, films.frame.join(film_factors, "item").drop("item")
    )


def prediction_errors(
    predictions: DataFrame, training: DataFrame, global_mean: float
) -> DataFrame:
    """Compute RMSE against ``actual`` for ``predicted`` and for a baseline of each film's mean training rating."""
    film_means = Lookup.of(
        training.groupBy("item_id").agg(avg("rating").alias("film_mean"))
    )
    estimates = {
        "model_rmse": col("predicted"),
        "baseline_rmse": coalesce("film_mean", lit(global_mean)),
    }
    return join_lookup(predictions, film_means, "item_id", "left").agg(
        count("*").alias("n_held_out"),
        *(
            sqrt(avg((estimate - col("actual")) ** 2)).alias(name)
            for name, estimate in estimates.items()
        ),
    )


def _join_films(pairs: DataFrame, films: Lookup) -> DataFrame:
    """Left-join each user-item pair to the film replica for the user's shard."""
    counts = films.where(col("copy") == 0).select("item_id", "n_copies")
    sharded = join_lookup(pairs, counts, "item_id", "left").withColumn(
        "copy", assign_shard("user_id", col("n_copies"))
    )
    return join_lookup(sharded.drop("n_copies"), films, ["item_id", "copy"], "left")
