"""Content-based recommendations: unseen films whose genres are most similar to those of the films a user likes.

Nearly every film shares a genre with nearly every user, so a join would be close to a cross join. Instead, each task
cogroups one user shard with one catalogue block. Films with the same genres have the same score, so the task scores
each distinct genre set once with a matrix product, then selects films from the top-scoring sets in popularity order.
Only each user's top-k films are emitted.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    split,
    when,
    zeroifnull,
)

from pairwell.functions.scores import ROUND_HALF_UP_FACTOR, SCORE_DECIMALS
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.operators.popularity import count_by_film
from pairwell.operators.ranking import top_k
from pairwell.operators.rating_matrix import mean_rating, rating_totals
from pairwell.operators.user_based import DEFAULT_TOP_K
from pairwell.tasks import (
    group_by_task,
    assign_shard,
    repartition_by_key,
    compute_partition_count,
)

# The minimum mean rating for a film to count as liked, and the catalogue's placeholder for a missing genre.
MIN_LIKED_RATING = 3.5
NO_GENRE = "(none)"

FILMS_PER_BLOCK = 50_000
RATINGS_PER_TASK = 2_000_000
SCORES_AT_ONCE = 500_000
RECOMMENDATIONS_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "item_id": pa.int64(),
        "n_rows": pa.int64(),
        "score": pa.float64(),
    }
)


def genre_lists(
    movies: DataFrame, ratings: DataFrame, count: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)``, ranked by cosine similarity of film genres to the user's liked genres.

    Ties are broken by highest rating count, then by smallest id.
    """
    genres = sort_array(array_except(split("genres", r"\|"), lit(["", NO_GENRE])))
    film_genres = movies.select("item_id", genres.alias("genres")).where(
        size("genres") > 0
    )
    films = Lookup.of(
        film_genres.join(
            count_by_film(ratings).select("item_id", "n_rows"), "item_id", "left"
        ).fillna(0)
    )
    # Encode the liked genres as a delimited string, which is much smaller than an array.
    genre_strings = films.select("item_id", array_join("genres", "|").alias("genres"))
    liked_genres = array_join(
        collect_list(when(mean_rating() >= MIN_LIKED_RATING, col("genres"))), "|"
    )
    rated_films = join_lookup(
        rating_totals(repartition_by_key(ratings, "user_id", ratings.count())),
        genre_strings,
        "item_id",
    )
    users = rated_films.groupBy("user_id").agg(
        liked_genres.alias("liked"), collect_list("item_id").alias("seen")
    )

    n_films, n_ratings = films.frame.agg(
        F.count("*"), zeroifnull(F.sum("n_rows"))
    ).first()
    n_blocks = max(math.ceil(n_films / FILMS_PER_BLOCK), 1)
    n_shards = compute_partition_count(movies.sparkSession, n_ratings, RATINGS_PER_TASK)
    shard = assign_shard("user_id", n_shards)
    block = assign_shard("item_id", n_blocks)
    last_task = n_shards * n_blocks - 1
    task_users = users.withColumn(
        "task", explode(sequence(shard * n_blocks, (shard + 1) * n_blocks - 1))
    )
    task_films = films.frame.withColumn(
        "task", explode(sequence(block, lit(last_task), lit(n_blocks)))
    )

    def recommend_films(user_shard: pa.Table, film_block: pa.Table) -> pa.Table:
        return _top_unseen_films(
            user_shard,
            film_block.sort_by([("n_rows", "descending"), ("item_id", "ascending")]),
            count,
        )

    cogrouped = group_by_task(
        task_users.where(col("liked") != ""), last_task + 1
    ).cogroup(group_by_task(task_films, last_task + 1))
    candidates = cogrouped.applyInArrow(
        recommend_films, "user_id bigint, item_id bigint, n_rows bigint, score double"
    )
    recommendations = top_k(
        candidates, ["user_id"], [desc("score"), desc("n_rows"), "item_id"], count
    )
    return recommendations.select("user_id", "rank", "item_id", "score")


def _top_unseen_films(users: pa.Table, films: pa.Table, count: int) -> pa.Table:
    """Return each user's top unseen films. ``films`` must be sorted by popularity, as the row index breaks ties."""
    if not (len(users) and len(films)):
        return RECOMMENDATIONS_SCHEMA.empty_table()
    users = users.drop_columns("liked").append_column(
        "liked", pc.split_pattern(users["liked"], "|")
    )
    distinct_genres = [
        pc.list_flatten(column).unique() for column in (users["liked"], films["genres"])
    ]
    vocabulary = pa.concat_arrays(distinct_genres).unique()
    genre_set_ids = (
        pc.binary_join(films["genres"], "|")
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
    )
    sort_order = np.argsort(genre_set_ids, kind="stable")
    first_indices = np.unique(genre_set_ids, return_index=True)[1]
    next_indices = np.full(len(films), -1)
    next_indices[sort_order[:-1]] = np.where(
        np.diff(genre_set_ids[sort_order]) == 0, sort_order[1:], -1
    )
    genre_vectors = _unit_vectors(
        films["genres"].take(first_indices).combine_chunks(), vocabulary
    )

    results = []
    for batch in users.to_batches(max(SCORES_AT_ONCE // len(first_indices), 1)):
        scores = np.rint(
            _unit_vectors(batch["liked"], vocabulary)
            @ genre_vectors.T
            * ROUND_HALF_UP_FACTOR
            * 10**SCORE_DECIMALS
        )
        seen_mask = np.zeros((len(batch), len(films) + 1), bool)
        seen_indices = pc.index_in(batch["seen"].flatten(), films["item_id"]).fill_null(
            len(films)
        )
        seen_mask[pc.list_parent_indices(batch["seen"]), seen_indices] = True
        user_idx, film_idx = _select_top_films(
            scores, first_indices, next_indices, seen_mask, count
        )
        top_scores = scores[user_idx, genre_set_ids[film_idx]] / 10**SCORE_DECIMALS
        columns = [
            batch["user_id"].take(user_idx),
            films["item_id"].take(film_idx),
            films["n_rows"].take(film_idx),
            top_scores,
        ]
        results.append(pa.table(columns, RECOMMENDATIONS_SCHEMA.names))
    return pa.concat_tables(results)


def _unit_vectors(genres: pa.ListArray, vocabulary: pa.Array) -> np.ndarray:
    counts = np.zeros((len(genres), len(vocabulary)))
    np.add.at(
        counts,
        (pc.list_parent_indices(genres), pc.index_in(genres.flatten(), vocabulary)),
        1,
    )
    return counts / np.linalg.norm(counts, axis=1, keepdims=True)


def _select_top_films(
    scores: np.ndarray,
    first_indices: np.ndarray,
    next_indices: np.ndarray,
    seen_mask: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return the user and film row indices of the top recommendations.

    Each priority packs a genre set's integer score and the index of its next film into one value.
    """
    n_films = len(next_indices)
    priorities = scores.astype(np.int64) * n_films - first_indices
    users = np.arange(len(scores))
    n_selected = np.zeros(len(scores), int)
    selected = []
    while len(users):
        genre_set_ids = priorities[users].argmax(axis=1)
        has_more = priorities[users, genre_set_ids] > 0
        users = users[has_more]
        genre_set_ids = genre_set_ids[has_more]
        films = -priorities[users, genre_set_ids] % n_films
        priorities[users, genre_set_ids] = (
            priorities[users, genre_set_ids] + films - next_indices[films]
        ) * (next_indices[films] >= 0)
        is_unseen = ~seen_mask[users, films]
        selected.append(np.stack([users, films])[:, is_unseen])
        n_selected[users] += is_unseen
        users = users[n_selected[users] < count]
    return np.hstack(selected)
