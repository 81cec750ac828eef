"""DuckDB SQL equivalents of the incremental jobs, implemented as full recomputations."""

from pairwell.plans.ingest_sql import LOAD_MOVIE_FILES, LOAD_RATING_FILES
from pairwell.plans.ratings_sql import MATRIX_CTES, WITH_STORED_RATINGS
from pairwell.plans.similarity_sql import ITEM_BASED_CTES, ITEM_SIMILARITY_TABLE

WITH_INGESTED_RATINGS = f"""{WITH_STORED_RATINGS},
rated AS (FROM stored UNION ALL SELECT * EXCLUDE (file_name) FROM ({LOAD_RATING_FILES}))"""

UPSERT_CATALOG = f"""
WITH winners AS (
    SELECT item_id, title, genres FROM ({LOAD_MOVIE_FILES}) JOIN movie_files USING (file_name)
    QUALIFY row_number() OVER (
        PARTITION BY item_id ORDER BY received_at DESC, file_name DESC, title DESC NULLS LAST, genres DESC NULLS LAST
    ) = 1
)
SELECT w.*, CASE WHEN m.item_id IS NULL THEN 'inserted'
                 WHEN w.title IS DISTINCT FROM m.title OR w.genres IS DISTINCT FROM m.genres THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM winners w LEFT JOIN movies m USING (item_id)
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN winners USING (item_id)
"""

LATEST_RATING_FILTER = """rating IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

UPSERT_LATEST_RATINGS = f"""{WITH_INGESTED_RATINGS}
SELECT n.*, CASE WHEN o.rating IS NULL THEN 'inserted'
                 WHEN n.rating <> o.rating OR n.rated_at IS DISTINCT FROM o.rated_at THEN 'updated'
                 ELSE 'unchanged' END AS change_kind
FROM (FROM rated WHERE {LATEST_RATING_FILTER}) n LEFT JOIN (FROM stored WHERE {LATEST_RATING_FILTER}) o USING (user_id, item_id)
"""

REFRESH_ITEM_SIMILARITIES = f"""{WITH_INGESTED_RATINGS}, {MATRIX_CTES}, {ITEM_BASED_CTES}
SELECT seed_item_id AS item_id, n.rank, n.item_id AS similar_item_id, n.n_common, n.correlation, o.rank AS previous_rank
FROM similar_films n
LEFT JOIN ({ITEM_SIMILARITY_TABLE}) o ON o.item_id = seed_item_id AND o.similar_item_id = n.item_id
WHERE n.rank <= 5
"""
