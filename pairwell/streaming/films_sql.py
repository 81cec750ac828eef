"""DuckDB reference queries for the results of the rating streams after all rows are processed."""

from pairwell.plans.ingest_sql import LOAD_RATING_FILES
from pairwell.plans.ratings_sql import WITH_MATRICES
from pairwell.plans.similarity_sql import WITH_ITEM_BASED

STREAM_RATING_FILES = rf"""
WITH files AS (
    SELECT file_name, len([line FOR line IN string_split_regex(csv_text, '\r?\n')[2:] IF line <> '']) AS n_lines
    FROM rating_files
)
SELECT file_name, count(user_id) AS n_accepted, n_lines - n_accepted AS n_rejected,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM files LEFT JOIN ({LOAD_RATING_FILES}) USING (file_name) GROUP BY file_name, n_lines
"""

STREAM_RATING_MATRIX = f"""{WITH_MATRICES}
SELECT user_id, title, avg(rating) AS rating, count(*) AS n_ratings
FROM common WHERE title IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
"""

STREAM_SEED_RECOMMENDATIONS = f"""{WITH_ITEM_BASED}
SELECT user_id, seed_item_id, seed_rated_at,
       coalesce(list(item_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS recommended_ids
FROM seeds LEFT JOIN item_based USING (user_id, seed_item_id) GROUP BY ALL
"""

STREAM_TRENDING_TITLES = f"""{WITH_MATRICES},
weeks AS (
    SELECT date_trunc('week', rated_at)::DATE AS week_start, title, count(*) AS n_rows, avg(rating) AS mean_rating
    FROM matched WHERE title IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY n_rows DESC, title) AS rank,
       title, n_rows, mean_rating
FROM weeks QUALIFY rank <= 5
"""
