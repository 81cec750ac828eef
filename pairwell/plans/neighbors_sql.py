"""DuckDB SQL equivalents of the user-based collaborative filtering jobs."""

from pairwell.plans.ratings_sql import MATRIX_CTES, WITH_MATRICES, WITH_STORED_RATINGS

# Pearson correlation of the joined ratings ``x`` and ``y``; null if either side is constant. The scale factor
# stops floating-point error in ``corr`` from making an exact rounding midpoint, such as 9/128, round down.
CORRELATION_EXPR = """if(
    min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating), corr(x.rating, y.rating) * (1 + 1e-13), NULL
)"""

USER_BASED_CTES = f"""
watched AS (
    SELECT target_id, title, rating, count(*) OVER (PARTITION BY target_id) AS n_watched
    FROM by_title JOIN targets ON user_id = target_id
),
compared AS (
    SELECT target_id, user_id, n_watched, count(*) AS n_common, {CORRELATION_EXPR} AS correlation
    FROM watched x JOIN by_title y USING (title) WHERE user_id <> target_id GROUP BY ALL
),
candidates AS (FROM compared WHERE n_common >= n_watched * 60 // 100),
neighbors AS (FROM candidates WHERE round(correlation, 6) >= 0.65),
scores AS (
    SELECT target_id, item_id, round(avg(correlation * rating), 6) AS score, count(*) AS n_ratings
    FROM neighbors JOIN rated USING (user_id) WHERE rating IS NOT NULL GROUP BY ALL
),
user_based AS (
    SELECT target_id, row_number() OVER (PARTITION BY target_id ORDER BY score DESC, item_id) AS rank,
           item_id, title, score, n_ratings
    FROM scores JOIN movies USING (item_id) WHERE score >= 3.5
)"""

WITH_USER_BASED = f"{WITH_MATRICES}, {USER_BASED_CTES}"

TARGET_PROFILES = f"{WITH_USER_BASED} FROM watched"

OVERLAP_CANDIDATES = (
    f"{WITH_USER_BASED} SELECT target_id, user_id, n_watched, n_common FROM candidates"
)

SIMILAR_USERS = f"""{WITH_USER_BASED}
SELECT target_id, user_id, n_common, round(correlation, 6) AS correlation FROM neighbors
"""

CANDIDATE_PAIR_CORRELATIONS = f"""{WITH_USER_BASED},
busiest AS (SELECT target_id FROM watched ORDER BY n_watched DESC, target_id LIMIT 1),
members AS (
    SELECT target_id, user_id FROM candidates JOIN busiest USING (target_id)
    UNION ALL SELECT target_id, target_id FROM busiest
),
cells AS (SELECT by_title.* FROM members JOIN by_title USING (user_id) JOIN watched USING (target_id, title)),
shared AS (
    SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n_common, round({CORRELATION_EXPR}, 6) AS correlation
    FROM cells x JOIN cells y USING (title) WHERE x.user_id < y.user_id GROUP BY ALL
),
pairs AS (
    SELECT target_id, a.user_id AS user_a, b.user_id AS user_b
    FROM members a JOIN members b USING (target_id) WHERE a.user_id < b.user_id
)
SELECT target_id, user_a, user_b, coalesce(n_common, 0) AS n_common, correlation,
       row_number() OVER (ORDER BY correlation NULLS LAST, user_a, user_b) AS rank
FROM pairs LEFT JOIN shared USING (user_a, user_b)
"""

NEIGHBOR_THRESHOLD_SWEEP = f"""{WITH_USER_BASED},
grid AS (SELECT overlap_pct, unnest([50, 65, 80]) AS correlation_pct FROM (VALUES (40), (60), (80)) t(overlap_pct))
SELECT overlap_pct, correlation_pct, count(user_id) AS n_pairs, count(DISTINCT target_id) AS n_targets,
       count(DISTINCT user_id) AS n_users
FROM grid LEFT JOIN (FROM compared WHERE correlation IS NOT NULL)
     ON n_common >= n_watched * overlap_pct // 100 AND round(correlation, 6) >= correlation_pct / 100
GROUP BY ALL
"""

NEIGHBOR_ITEM_SCORES = f"""{WITH_USER_BASED}
SELECT *, EXISTS (FROM rated WHERE user_id = target_id AND rated.item_id = scores.item_id) AS seen
FROM scores WHERE score >= 3.5
"""

RECOMMEND_USER_BASED = f"{WITH_USER_BASED} FROM user_based WHERE rank <= 5"

EXPLAIN_USER_BASED = f"""{WITH_USER_BASED},
backing AS (
    SELECT target_id, item_id, title, score, user_id, correlation, avg(rating) AS stars,
           round(avg(correlation * rating), 6) AS weighted_rating
    FROM user_based JOIN neighbors USING (target_id) JOIN rated USING (user_id, item_id)
    WHERE rank <= 5 AND rating IS NOT NULL GROUP BY ALL
)
SELECT target_id, item_id, title, score,
       row_number() OVER (PARTITION BY target_id, item_id ORDER BY weighted_rating DESC, user_id) AS rank,
       user_id AS neighbor_id, round(correlation, 6) AS correlation, stars AS rating, weighted_rating
FROM backing QUALIFY rank <= 3
"""

USER_BASED_HOLDOUT_SCORES = f"""{WITH_STORED_RATINGS},
hidden AS (
    SELECT user_id, item_id, avg(rating) AS actual
    FROM stored JOIN targets ON user_id = target_id WHERE rating IS NOT NULL GROUP BY user_id, item_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY max(rated_at) DESC NULLS LAST, item_id)
            <= count(*) OVER (PARTITION BY user_id) // 5
),
rated AS (FROM stored ANTI JOIN hidden USING (user_id, item_id)), {MATRIX_CTES}, {USER_BASED_CTES}
SELECT user_id AS target_id, hidden.item_id, actual, score, coalesce(n_ratings, 0) AS n_ratings
FROM hidden LEFT JOIN scores ON user_id = target_id AND hidden.item_id = scores.item_id
"""
