"""DuckDB reference queries for the itemset and association rule mining jobs."""

from pairwell.plans.baskets_sql import WITH_BASKETS

# Mine ``mined(segment, permille, invoice, codes)`` by recursively extending each basket's itemsets by one code.
ITEMSET_CTES = """
sized AS (SELECT *, count(*) OVER (PARTITION BY segment) AS n_baskets FROM mined),
occurrences AS (
    SELECT segment, permille, n_baskets, codes, []::VARCHAR[] AS items FROM sized
    UNION ALL
    SELECT segment, permille, n_baskets, codes, list_append(items, code)
    FROM (SELECT *, unnest(codes) AS code FROM occurrences)
    WHERE len(items) = 0 OR code > items[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY segment, items, code) >= permille * n_baskets
),
itemsets AS MATERIALIZED (
    SELECT segment, n_baskets, items, array_to_string(items, ',') AS itemset, len(items) AS n_codes,
           count(*) AS freq, count(*) / n_baskets AS support
    FROM occurrences WHERE len(items) > 0 GROUP BY segment, n_baskets, items
)"""

RULE_CTES = f"""{ITEMSET_CTES},
splits AS (
    SELECT *, [items[i] FOR i IN range(1, n_codes + 1) IF (mask >> (i - 1)) & 1 = 1] AS left_items,
              [items[i] FOR i IN range(1, n_codes + 1) IF (mask >> (i - 1)) & 1 = 0] AS right_items
    FROM (SELECT *, unnest(range(1, (1::BIGINT << n_codes) - 1)) AS mask FROM itemsets)
),
rules AS MATERIALIZED (
    SELECT s.segment, s.n_baskets, left_items, right_items, x.itemset AS antecedent, y.itemset AS consequent,
           x.support AS antecedent_support, y.support AS consequent_support, s.support,
           s.freq / x.freq AS confidence, confidence / y.support AS lift,
           s.support - x.support * y.support AS leverage, (1 - y.support) / nullif(1 - confidence, 0) AS conviction
    FROM splits s
    JOIN itemsets x ON x.segment = s.segment AND x.items = left_items
    JOIN itemsets y ON y.segment = s.segment AND y.items = right_items
)"""

WITH_GERMAN_BASKETS = (
    f"{WITH_BASKETS}, german AS (FROM baskets WHERE country = 'Germany')"
)

WITH_RULES = f"{WITH_GERMAN_BASKETS}, mined AS (SELECT country AS segment, 10 AS permille, codes FROM german), {RULE_CTES}"

WITH_COUNTRY_RULES = f"""{WITH_BASKETS},
mined AS (
    SELECT country AS segment, 10 AS permille, codes FROM baskets QUALIFY count(*) OVER (PARTITION BY country) > 100
), {RULE_CTES}"""

WITH_PERIOD_RULES = f"""{WITH_GERMAN_BASKETS},
mined AS (
    SELECT if(first_at < TIMESTAMP '2010-12-01', 'before', 'after') AS segment, 10 AS permille, codes FROM german
), {RULE_CTES}"""

FREQUENT_ITEMSETS = f"{WITH_RULES} SELECT itemset, n_codes, freq, support FROM itemsets"

CLOSED_ITEMSETS = f"""{WITH_RULES}
SELECT s.itemset, s.n_codes, s.freq, count(larger.freq) = 0 AS is_maximal
FROM itemsets s LEFT JOIN itemsets larger ON larger.n_codes > s.n_codes AND list_has_all(larger.items, s.items)
GROUP BY s.itemset, s.n_codes, s.freq HAVING count(*) FILTER (larger.freq = s.freq) = 0
"""

SUPPORT_THRESHOLD_SWEEP = f"""{WITH_GERMAN_BASKETS},
mined AS (SELECT unnest([5, 10, 20, 50]) AS segment, unnest([5, 10, 20, 50]) AS permille, codes FROM german),
{ITEMSET_CTES}
SELECT segment AS support_permille, count(items) AS n_itemsets, coalesce(max(n_codes), 0) AS max_size,
       coalesce(sum(2 ** n_codes - 2), 0)::BIGINT AS n_rules,
       coalesce(list_unique(flatten(list(items) FILTER (n_codes > 1))), 0)::BIGINT AS n_products
FROM (VALUES (5), (10), (20), (50)) thresholds(segment) LEFT JOIN itemsets USING (segment)
GROUP BY segment
"""

MINE_RULES = f"{WITH_RULES} SELECT * EXCLUDE (segment, n_baskets, left_items, right_items) FROM rules"

RANK_CONFIDENT_RULES = f"""{WITH_RULES}
SELECT row_number() OVER (ORDER BY round(confidence, 6) DESC, antecedent, consequent) AS rank,
       antecedent, consequent, support, confidence, lift
FROM rules WHERE round(confidence, 6) >= 0.5
"""

RULES_BY_COUNTRY = f"""{WITH_COUNTRY_RULES}
SELECT segment AS country, antecedent, consequent, n_baskets, support, confidence, lift FROM rules
"""

RULE_DRIFT = f"""{WITH_PERIOD_RULES}
SELECT antecedent, consequent,
       CASE WHEN b.lift IS NULL THEN 'new' WHEN a.lift IS NULL THEN 'lost' ELSE 'kept' END AS status,
       b.support AS support_before, a.support AS support_after, b.lift AS lift_before, a.lift AS lift_after
FROM (FROM rules WHERE segment = 'before') b
FULL JOIN (FROM rules WHERE segment = 'after') a USING (antecedent, consequent)
"""

NEXT_PURCHASE_RULES = f"""{WITH_BASKETS},
visits AS (
    SELECT customer_id, stock_code, sum(quantity) AS quantity,
           min(min(invoice_date)) OVER (PARTITION BY customer_id, invoice) AS visited_at
    FROM clean WHERE country = 'Germany' GROUP BY customer_id, invoice, stock_code
),
purchases AS (SELECT DISTINCT customer_id, stock_code, visited_at FROM visits WHERE quantity > 0),
firsts AS (SELECT customer_id, stock_code, min(visited_at) AS visited_at FROM purchases GROUP BY ALL),
buyers AS (SELECT stock_code, count(*) AS n FROM firsts GROUP BY ALL),
follows AS (
    SELECT a.stock_code, b.stock_code AS next_code, count(DISTINCT customer_id) AS n_customers,
           (SELECT count(DISTINCT customer_id) FROM visits) AS total
    FROM firsts a JOIN purchases b USING (customer_id) WHERE a.visited_at < b.visited_at GROUP BY 1, 2
)
SELECT follows.stock_code, next_code, n_customers, n_customers / total AS support, n_customers / a.n AS confidence,
       confidence / (b.n / total) AS lift
FROM follows JOIN buyers a USING (stock_code) JOIN buyers b ON b.stock_code = next_code
WHERE 100 * n_customers >= total
"""
