"""DuckDB SQL equivalents of the popularity and rating matrix jobs."""

WITH_STORED_RATINGS = """
WITH stored AS (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM ratings),
targets AS (SELECT DISTINCT user_id AS target_id FROM target_users WHERE user_id IS NOT NULL)"""

# Requires a preceding ``rated`` CTE containing the input ratings.
MATRIX_CTES = """
matched AS (FROM movies LEFT JOIN rated USING (item_id)),
titles AS (SELECT title, count(*) AS n_rows FROM matched WHERE title IS NOT NULL GROUP BY title),
common AS (FROM matched ANTI JOIN (FROM titles WHERE n_rows <= 1000) USING (title)),
by_title AS MATERIALIZED (
    SELECT user_id, title, avg(rating) AS rating FROM common WHERE title IS NOT NULL AND rating IS NOT NULL GROUP BY ALL
),
by_film AS MATERIALIZED (
    SELECT user_id, item_id, avg(rating) AS rating FROM common WHERE rating IS NOT NULL GROUP BY ALL
)"""

WITH_MATRICES = f"{WITH_STORED_RATINGS}, rated AS (FROM stored), {MATRIX_CTES}"

PREPARE_RATINGS = f"{WITH_MATRICES} FROM by_title"

RATING_MATRIX_BY_ID = f"{WITH_MATRICES} FROM by_film"

COMMON_TITLE_RATINGS = f"{WITH_MATRICES} FROM common"

TITLE_POPULARITY = f"""{WITH_MATRICES}
SELECT title, count(DISTINCT item_id) AS n_films, count(*) AS n_rows, n_rows <= 1000 AS is_rare
FROM matched WHERE title IS NOT NULL GROUP BY title
"""

RATED_TITLE_COUNTS = f"""{WITH_MATRICES}
SELECT title, count(item_id) AS n_item_id, count(genres) AS n_genres, count(user_id) AS n_user_id,
       count(rating) AS n_rating, count(rated_at) AS n_rated_at, n_rating > 1000 AS is_popular
FROM matched WHERE title IS NOT NULL GROUP BY title
"""

POPULARITY_FILTER_DIFF = f"""{WITH_MATRICES},
popular AS (FROM matched WHERE title IS NOT NULL QUALIFY count(rating) OVER (PARTITION BY title) > 1000)
SELECT * FROM (FROM common UNION ALL FROM popular) GROUP BY ALL HAVING count(*) = 1
"""

POPULARITY_THRESHOLD_SWEEP = f"""{WITH_MATRICES},
cells AS (SELECT DISTINCT user_id, title, n_rows FROM matched JOIN titles USING (title) WHERE rating IS NOT NULL)
SELECT min_count::BIGINT AS min_count, count(DISTINCT title) AS n_titles, count(DISTINCT user_id) AS n_users,
       count(title) AS n_cells, n_cells / nullif(n_titles * n_users, 0) AS density
FROM (VALUES (100), (1000), (10000)) thresholds(min_count) LEFT JOIN cells ON n_rows > min_count
GROUP BY thresholds.min_count
"""

RATINGS_QUALITY_AUDIT = f"""{WITH_STORED_RATINGS}
SELECT 'rows' AS check_name, count(*) AS n FROM stored
UNION ALL SELECT 'missing_rating', count(*) FROM stored WHERE rating IS NULL
UNION ALL SELECT 'off_scale', count(*) FROM stored WHERE rating < 0.5 OR rating > 5
UNION ALL SELECT 'missing_time', count(*) FROM stored WHERE rated_at IS NULL
UNION ALL SELECT 'unknown_film', count(*) FROM stored ANTI JOIN movies USING (item_id)
UNION ALL SELECT 'repeated_row', count(*) - count(DISTINCT (user_id, item_id, rating, rated_at)) FROM stored
UNION ALL SELECT 'repeated_pair', count(*) - count(DISTINCT (user_id, item_id)) FROM stored
UNION ALL SELECT 'unrated_film', count(*) FROM movies ANTI JOIN stored USING (item_id)
UNION ALL SELECT 'missing_title', count(*) FROM movies WHERE title IS NULL
UNION ALL SELECT 'shared_title', count(*)
          FROM movies a SEMI JOIN movies b ON a.title = b.title AND a.item_id <> b.item_id
"""

WATCHED_TITLES_CTE = "watched_titles AS (SELECT DISTINCT title FROM by_title JOIN targets ON user_id = target_id)"

RATING_MATRIX_WIDE = f"""{WITH_MATRICES}, {WATCHED_TITLES_CTE},
profiles AS (
    SELECT user_id, list(title ORDER BY title) AS own, list(rating ORDER BY title) AS stars,
           (SELECT coalesce(list(title ORDER BY title), []) FROM watched_titles) AS wanted
    FROM by_title GROUP BY user_id
)
SELECT user_id, [stars[list_position(own, title)] FOR title IN wanted] AS cells,
       len(list_intersect(own, wanted)) AS n_rated
FROM profiles
"""

UNPIVOT_RATING_MATRIX = f"""{WITH_MATRICES}, {WATCHED_TITLES_CTE}
SELECT title, user_id, rating FROM by_title JOIN watched_titles USING (title)
"""
