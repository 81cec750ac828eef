"""DuckDB reference queries that parse incoming CSV files and return the valid records."""

LOAD_RATING_FILES = r"""
WITH delivered_lines AS (
    SELECT file_name, unnest(string_split_regex(csv_text, '\r?\n')[2:]) AS line FROM rating_files
),
fields AS (
    SELECT file_name, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line, ',')] AS f
    FROM delivered_lines
),
typed AS (
    SELECT file_name, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS DOUBLE) AS rating,
           CASE WHEN regexp_full_match(f[4], '\d{1,10}') THEN make_timestamp(f[4]::BIGINT * 1000000)
                WHEN strftime(TRY_CAST(f[4] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = f[4] THEN f[4]::TIMESTAMP
           END AS rated_at, f[4] = '' AS has_no_time
    FROM fields
    WHERE len(f) = 4 AND regexp_full_match(f[1], '\d+') AND regexp_full_match(f[2], '\d+')
      AND regexp_full_match(f[3], '|-?(\d+\.?\d*|\.\d+)')
)
SELECT * EXCLUDE (has_no_time) FROM typed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (has_no_time OR rated_at IS NOT NULL)
"""

LOAD_MOVIE_FILES = r"""
WITH delivered_records AS (
    SELECT file_name, unnest(regexp_extract_all(csv_text, '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1)[2:]) AS record
    FROM movie_files
),
fields AS (
    SELECT file_name, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
                       FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS f
    FROM delivered_records
)
SELECT file_name, TRY_CAST(f[1] AS BIGINT) AS item_id, f[2] AS title, f[3] AS genres
FROM fields WHERE len(f) = 3 AND regexp_full_match(f[1], '\d+') AND item_id IS NOT NULL
"""
