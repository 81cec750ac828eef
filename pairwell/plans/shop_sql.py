"""DuckDB SQL equivalents of the association rule recommendation jobs."""

from pairwell.plans.mining_sql import WITH_COUNTRY_RULES, WITH_PERIOD_RULES, WITH_RULES
from pairwell.plans.transactions_sql import NAMES_CTE

MATCHES_CTE = """
matches AS (
    SELECT *, right_items[1] AS recommended_code,
           row_number() OVER (PARTITION BY segment, metric, stock_code
                              ORDER BY round(metric_value, 6) DESC, antecedent, consequent) AS rank
    FROM (SELECT *, unnest(left_items) AS stock_code FROM rules)
    UNPIVOT (metric_value FOR metric IN (lift, confidence, support))
)"""

WITH_SUGGESTIONS = f"""{WITH_RULES}, {MATCHES_CTE}, {NAMES_CTE},
suggestions AS (
    SELECT m.stock_code, own.description, recommended_code, other.description AS recommended_description,
           metric_value AS lift
    FROM matches m JOIN names own USING (stock_code) JOIN names other ON other.stock_code = recommended_code
    WHERE metric = 'lift' AND rank = 1
)"""

RECOMMEND_FOR_PRODUCTS = (
    f"{WITH_SUGGESTIONS} FROM suggestions SEMI JOIN cart_lines USING (stock_code)"
)

PRODUCT_RECOMMENDATION_TABLE = f"""{WITH_RULES}, {MATCHES_CTE}
SELECT metric, stock_code, rank, recommended_code, antecedent, consequent, metric_value FROM matches WHERE rank <= 5
"""

DISTINCT_PRODUCT_SUGGESTIONS = f"""{WITH_RULES}, {MATCHES_CTE},
offers AS (
    SELECT stock_code, recommended_code, round(max(metric_value), 6) AS lift, count(*) AS n_rules
    FROM matches WHERE metric = 'lift' GROUP BY ALL
)
SELECT stock_code, row_number() OVER (PARTITION BY stock_code ORDER BY lift DESC, recommended_code) AS rank,
       recommended_code, lift, n_rules
FROM offers QUALIFY rank <= 5
"""

RECOMMEND_FOR_CARTS = f"""{WITH_COUNTRY_RULES},
carts AS (
    SELECT cart_id, list_distinct(list(stock_code)) AS codes,
           if(min(country) IN (SELECT segment FROM rules), min(country), 'Germany') AS rule_country
    FROM cart_lines GROUP BY cart_id
),
offers AS (
    SELECT cart_id, rule_country, codes, lift, unnest(right_items) AS recommended_code
    FROM carts JOIN rules ON segment = rule_country AND list_has_all(codes, left_items)
),
candidates AS (
    SELECT cart_id, rule_country, recommended_code, max(lift) AS lift
    FROM offers WHERE NOT list_contains(codes, recommended_code) GROUP BY ALL
)
SELECT cart_id, row_number() OVER (PARTITION BY cart_id ORDER BY round(lift, 6) DESC, recommended_code) AS rank,
       rule_country, recommended_code, lift
FROM candidates QUALIFY rank <= 5
"""

RULE_HOLDOUT_HIT_RATE = f"""{WITH_PERIOD_RULES}, {MATCHES_CTE},
trials AS (SELECT codes, unnest(codes) AS stock_code FROM mined WHERE segment = 'after'),
served AS (
    SELECT metric, list_contains(codes, recommended_code) AS hit
    FROM trials JOIN matches USING (stock_code) WHERE segment = 'before' AND rank = 1
)
SELECT metric, (SELECT count(*) FROM trials) AS n_trials, count(hit) AS n_served, count(*) FILTER (hit) AS n_hits,
       n_hits / nullif(n_served, 0) AS hit_rate
FROM (VALUES ('lift'), ('confidence'), ('support')) metrics(metric) LEFT JOIN served USING (metric)
GROUP BY metric
"""
