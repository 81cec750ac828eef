"""DuckDB SQL equivalents of the item-based collaborative filtering jobs."""

from pairwell.plans.neighbors_sql import CORRELATION_EXPR
from pairwell.plans.ratings_sql import MATRIX_CTES, WITH_MATRICES, WITH_STORED_RATINGS

ITEM_BASED_CTES = f"""
seeds AS (
    SELECT user_id, first(item_id ORDER BY rated_at DESC NULLS LAST, item_id) AS seed_item_id,
           max(rated_at) AS seed_rated_at, count(*) AS n_top_ratings
    FROM rated WHERE rating = 5 GROUP BY user_id
),
film_pairs AS (
    SELECT x.item_id AS seed_item_id, y.item_id, count(*) AS n_common, round({CORRELATION_EXPR}, 6) AS correlation
    FROM by_film x JOIN by_film y USING (user_id) WHERE x.item_id <> y.item_id GROUP BY ALL
),
similar_films AS (
    SELECT *, row_number() OVER (PARTITION BY seed_item_id ORDER BY correlation DESC, item_id) AS rank
    FROM film_pairs JOIN movies USING (item_id) WHERE correlation IS NOT NULL
),
item_based AS (
    SELECT user_id, rank, seed_item_id, item_id, title, correlation
    FROM seeds JOIN similar_films USING (seed_item_id) WHERE rank <= 5
)"""

WITH_ITEM_BASED = f"{WITH_MATRICES}, {ITEM_BASED_CTES}"

LATEST_TOP_RATED = f"""{WITH_ITEM_BASED}
SELECT user_id, seed_item_id AS item_id, seed_rated_at AS rated_at, n_top_ratings FROM seeds
"""

ITEM_CORRELATIONS = f"""{WITH_ITEM_BASED}
SELECT seed_item_id AS item_a, item_id AS item_b, n_common, correlation FROM film_pairs WHERE seed_item_id < item_id
"""

SEED_FILM_CORRELATIONS = f"""{WITH_ITEM_BASED}
SELECT seed_item_id, item_id, title, n_common, correlation
FROM similar_films WHERE seed_item_id IN (SELECT seed_item_id FROM seeds JOIN targets ON user_id = target_id)
"""

ITEM_SIMILARITY_TABLE = f"""{WITH_ITEM_BASED}
SELECT seed_item_id AS item_id, rank, item_id AS similar_item_id, title AS similar_title, n_common, correlation
FROM similar_films WHERE rank <= 5
"""

RECOMMEND_ITEM_BASED = f"""{WITH_ITEM_BASED}
SELECT target_id, item_based.* EXCLUDE (user_id) FROM item_based JOIN targets ON user_id = target_id
"""

RECOMMEND_ITEM_BASED_ALL_USERS = f"{WITH_ITEM_BASED} FROM item_based"

RECOMMENDATION_EXPOSURE = f"""{WITH_ITEM_BASED},
listed AS (
    SELECT *, EXISTS (FROM rated r WHERE r.user_id = l.user_id AND r.item_id = l.item_id) AS seen FROM item_based l
)
SELECT item_id, movies.title, count(rank) AS n_recommended, count(*) FILTER (rank = 1) AS n_first,
       count(*) FILTER (seen) AS n_already_seen, count(rank) / nullif(sum(count(rank)) OVER (), 0) AS exposure_share
FROM movies LEFT JOIN listed USING (item_id) GROUP BY item_id, movies.title
"""

ITEM_BASED_HOLDOUT_HIT_RATE = f"""{WITH_STORED_RATINGS},
hidden AS (
    SELECT user_id, first(item_id ORDER BY rated_at DESC NULLS LAST, item_id) AS hidden_id
    FROM stored WHERE rating = 5 GROUP BY user_id HAVING count(DISTINCT item_id) > 1
),
rated AS (FROM stored ANTI JOIN hidden ON stored.user_id = hidden.user_id AND item_id = hidden_id),
{MATRIX_CTES}, {ITEM_BASED_CTES},
listed AS (FROM hidden JOIN item_based USING (user_id))
SELECT *, n_hits / nullif(n_served, 0) AS hit_rate FROM (
    SELECT k::INTEGER AS k, (SELECT count(*) FROM hidden) AS n_users,
           (SELECT count(DISTINCT user_id) FROM listed) AS n_served,
           (SELECT count(*) FROM listed WHERE item_id = hidden_id AND rank <= k) AS n_hits
    FROM range(1, 6) cutoffs(k)
)
"""
