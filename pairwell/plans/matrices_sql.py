"""DuckDB reference query for the dense rating matrix."""

from pairwell.plans.ratings_sql import MATRIX_CTES
from pairwell.plans.refresh_sql import UPSERT_CATALOG, WITH_INGESTED_RATINGS

RATING_MATRIX_JOB = f"""{WITH_INGESTED_RATINGS},
catalogue AS ({UPSERT_CATALOG}), {MATRIX_CTES.replace("FROM movies", "FROM catalogue")},
profiles AS (
    SELECT user_id, list(item_id ORDER BY item_id) AS item_ids, list(rating ORDER BY item_id) AS stars,
           (SELECT list(DISTINCT item_id ORDER BY item_id) FROM by_film) AS films
    FROM by_film GROUP BY user_id
)
SELECT user_id, [stars[list_position(item_ids, film)] FOR film IN films] AS cells, item_ids FROM profiles
"""
