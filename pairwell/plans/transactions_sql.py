"""DuckDB SQL equivalents of the cleaning and profiling jobs."""

LINE_COLUMNS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country"

WITH_VALID_LINES = """
WITH RECURSIVE lines AS (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM retail_lines),
kept AS (
    SELECT * FROM lines
    WHERE COLUMNS(*) IS NOT NULL AND stock_code <> 'POST' AND NOT contains(invoice, 'C') AND price > 0
)"""

CAPPING_CTES = """
percentiles AS (
    SELECT column_name, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.99) AS p99
    FROM (SELECT 'quantity' AS column_name, quantity::DOUBLE AS value FROM fitted
          UNION ALL SELECT 'price', price FROM fitted)
    GROUP BY ALL
),
fences AS (
    SELECT column_name, p01, p99,
           if(column_name = 'quantity', trunc(round(low, 9)), low) AS low_fence,
           if(column_name = 'quantity', trunc(round(high, 9)), high) AS high_fence
    FROM (SELECT *, p01 - 1.5 * (p99 - p01) AS low, p99 + 1.5 * (p99 - p01) AS high FROM percentiles)
),
clean AS (
    SELECT kept.* REPLACE (least(greatest(quantity, q.low_fence::BIGINT), q.high_fence::BIGINT) AS quantity,
                           least(greatest(price, p.low_fence), p.high_fence) AS price),
           coalesce(kept.quantity NOT BETWEEN q.low_fence AND q.high_fence
                    OR kept.price NOT BETWEEN p.low_fence AND p.high_fence, false) AS was_capped
    FROM kept
    LEFT JOIN fences q ON q.column_name = 'quantity'
    LEFT JOIN fences p ON p.column_name = 'price'
)"""

WITH_CLEAN = f"{WITH_VALID_LINES}, fitted AS (FROM kept), {CAPPING_CTES}"

CLEAN_TRANSACTIONS = f"{WITH_CLEAN} SELECT {LINE_COLUMNS} FROM clean"

RETAIL_NULL_COUNTS = f"""{WITH_VALID_LINES},
missing AS (
    SELECT count(*) AS n_rows, count(*) - count(COLUMNS(*)) FROM lines WHERE stock_code IS DISTINCT FROM 'POST'
)
SELECT column_name, n_missing, n_rows FROM missing UNPIVOT (n_missing FOR column_name IN ({LINE_COLUMNS}))
"""

CLEANING_FUNNEL = f"""{WITH_VALID_LINES},
after_postage AS (FROM lines WHERE stock_code IS DISTINCT FROM 'POST'),
after_incomplete AS (FROM after_postage WHERE COLUMNS(*) IS NOT NULL),
after_cancelled AS (FROM after_incomplete WHERE NOT contains(invoice, 'C')),
steps(step_no, reason, rows_in, rows_out) AS (VALUES
    (1, 'postage', (SELECT count(*) FROM lines), (SELECT count(*) FROM after_postage)),
    (2, 'incomplete', (SELECT count(*) FROM after_postage), (SELECT count(*) FROM after_incomplete)),
    (3, 'cancelled', (SELECT count(*) FROM after_incomplete), (SELECT count(*) FROM after_cancelled)),
    (4, 'unpriced', (SELECT count(*) FROM after_cancelled), (SELECT count(*) FROM kept))
)
SELECT step_no, reason, rows_in, rows_in - rows_out AS rows_dropped, rows_out FROM steps
"""

DESCRIBE_NUMERIC = f"""{WITH_CLEAN},
staged AS (
    SELECT 'before' AS stage, quantity::DOUBLE AS quantity, price, customer_id::DOUBLE AS customer_id FROM kept
    UNION ALL SELECT 'after', quantity, price, customer_id FROM clean
),
figures AS (FROM staged UNPIVOT (x FOR column_name IN (quantity, price, customer_id))),
wanted AS (
    SELECT stage, unnest(['quantity', 'price', 'customer_id']) AS column_name
    FROM (VALUES ('before'), ('after')) stages(stage)
)
SELECT stage, column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max_value
FROM wanted LEFT JOIN figures USING (stage, column_name)
GROUP BY ALL
"""

OUTLIER_FENCES = f"""{WITH_CLEAN}
SELECT fences.*, count(*) FILTER (x < low_fence) AS n_below, count(*) FILTER (x > high_fence) AS n_above
FROM fences
JOIN (SELECT unnest(['quantity', 'price']) AS column_name, unnest([quantity, price]) AS x FROM kept) USING (column_name)
GROUP BY ALL
"""

CAP_CONTINUOUS_OUTLIERS = """
WITH percentiles AS (
    SELECT quantile_cont(l_extendedprice, 0.01) AS p01, quantile_cont(l_extendedprice, 0.99) AS p99
    FROM lineitem WHERE isfinite(l_extendedprice)
),
fenced AS (
    SELECT *, (SELECT p01 - 1.5 * (p99 - p01) FROM percentiles) AS low_fence,
              (SELECT p99 + 1.5 * (p99 - p01) FROM percentiles) AS high_fence
    FROM lineitem
)
SELECT l_orderkey, l_linenumber,
       CASE WHEN NOT isnan(l_extendedprice) AND low_fence IS NOT NULL
            THEN least(greatest(l_extendedprice, low_fence), high_fence) END AS capped_price,
       low_fence, high_fence
FROM fenced
"""

NAMES_CTE = """
names AS (
    SELECT stock_code, first(description ORDER BY invoice_date, invoice, description) AS description,
           min(invoice_date) AS first_seen, count(DISTINCT description) AS n_descriptions
    FROM kept GROUP BY stock_code
)"""

PRODUCT_NAMES = f"{WITH_VALID_LINES}, {NAMES_CTE} FROM names"

DESCRIPTION_CONFLICTS = f"""{WITH_VALID_LINES}
SELECT stock_code, description,
       count(*) OVER (PARTITION BY stock_code) AS names_for_code,
       count(*) OVER (PARTITION BY description) AS codes_for_name,
       count(*) AS n_lines, min(invoice_date) AS first_seen, max(invoice_date) AS last_seen
FROM kept GROUP BY stock_code, description
QUALIFY names_for_code > 1 OR codes_for_name > 1
"""
