"""DuckDB reference queries for the hybrid recommendation jobs."""

from pairwell.plans.neighbors_sql import WITH_USER_BASED
from pairwell.plans.similarity_sql import ITEM_BASED_CTES

WITH_RECOMMENDERS = f"{WITH_USER_BASED}, {ITEM_BASED_CTES}"

RECOMMEND_HYBRID = f"""{WITH_RECOMMENDERS}
SELECT target_id, 'user_based' AS source, rank, item_id, title, score FROM user_based WHERE rank <= 5
UNION ALL
SELECT target_id, 'item_based', rank, item_id, title, correlation FROM item_based JOIN targets ON user_id = target_id
"""

EXPORT_RECOMMENDATIONS = (
    f"SELECT unnest(['parquet', 'csv']) AS file_format, * FROM ({RECOMMEND_HYBRID})"
)

RECOMMEND_HYBRID_UNSEEN = f"""{WITH_RECOMMENDERS},
seen AS (SELECT user_id AS target_id, item_id FROM rated),
first_half AS (
    SELECT target_id, 'user_based' AS source, item_id, title, score,
           row_number() OVER (PARTITION BY target_id ORDER BY rank) AS place
    FROM user_based ANTI JOIN seen USING (target_id, item_id) QUALIFY place <= 5
),
offers AS (FROM targets JOIN seeds ON user_id = target_id JOIN similar_films USING (seed_item_id)),
second_half AS (
    SELECT target_id, 'item_based', item_id, title, correlation,
           row_number() OVER (PARTITION BY target_id ORDER BY rank) AS place
    FROM offers ANTI JOIN (FROM seen UNION ALL SELECT target_id, item_id FROM first_half) USING (target_id, item_id)
    QUALIFY place <= 5
)
SELECT target_id, source, place AS rank, item_id, title, score FROM (FROM first_half UNION ALL FROM second_half)
"""

TARGET_COVERAGE = f"""{WITH_RECOMMENDERS}
SELECT target_id,
       (SELECT count(*) FROM watched WHERE target_id = t.target_id) AS n_watched,
       (SELECT count(*) FROM candidates WHERE target_id = t.target_id) AS n_candidates,
       (SELECT count(*) FROM neighbors WHERE target_id = t.target_id) AS n_neighbors,
       (SELECT count(*) FROM user_based WHERE target_id = t.target_id AND rank <= 5) AS n_user_based,
       seed_item_id, EXISTS (FROM by_film WHERE item_id = seed_item_id) AS seed_in_matrix,
       (SELECT count(*) FROM item_based WHERE user_id = t.target_id) AS n_item_based
FROM targets t LEFT JOIN seeds ON user_id = target_id
"""
