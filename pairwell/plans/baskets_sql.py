"""DuckDB reference queries for the basket and co-occurrence jobs."""

from pairwell.plans.transactions_sql import WITH_CLEAN

BASKET_CTES = """
net AS (
    SELECT country, invoice, stock_code, sum(quantity) AS quantity, count(*) AS n_lines,
           min(invoice_date) AS first_at, max(invoice_date) AS last_at
    FROM clean GROUP BY ALL
),
bought AS (SELECT country, invoice, stock_code FROM net WHERE quantity > 0),
baskets AS (
    SELECT country, invoice, coalesce(list(stock_code ORDER BY stock_code) FILTER (quantity > 0), []) AS codes,
           sum(n_lines)::BIGINT AS n_lines, min(first_at) AS first_at, max(last_at) AS last_at
    FROM net GROUP BY ALL
)"""

PAIR_CTES = """
products AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY ALL),
pairs AS (
    SELECT a.stock_code, b.stock_code AS partner_code, count(*) AS n_together
    FROM bought a JOIN bought b USING (country, invoice) WHERE a.stock_code <> b.stock_code GROUP BY ALL
),
pair_rules AS (
    SELECT pairs.*, a.n AS n_own, b.n AS n_partner, n_together / (SELECT count(*) FROM baskets) AS support,
           n_together / a.n AS confidence, n_together / a.n / (b.n / (SELECT count(*) FROM baskets)) AS lift
    FROM pairs JOIN products a USING (stock_code) JOIN products b ON b.stock_code = partner_code
)"""

WITH_BASKETS = f"{WITH_CLEAN}, {BASKET_CTES}"

BASKET_QUANTITIES = f"""{WITH_BASKETS}
SELECT country, invoice, stock_code, quantity::BIGINT AS quantity, n_lines, quantity > 0 AS in_basket FROM net
"""

BASKETS_BY_CODE = f"{WITH_BASKETS} SELECT country, invoice, codes, len(codes) AS n_codes, n_lines FROM baskets"

BASKETS_BY_DESCRIPTION = f"""{WITH_CLEAN}
SELECT invoice, coalesce(list(description ORDER BY description) FILTER (quantity > 0), []) AS descriptions,
       count(*) FILTER (quantity > 0) AS n_descriptions
FROM (SELECT invoice, description, sum(quantity) AS quantity FROM clean GROUP BY ALL)
GROUP BY invoice
"""

BASKET_MATRIX_WIDE = f"""{WITH_BASKETS},
german AS (FROM baskets WHERE country = 'Germany'),
frequent AS (
    SELECT stock_code FROM bought WHERE country = 'Germany'
    GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM german)
)
SELECT invoice, [list_contains(codes, code)::INTEGER FOR code IN wanted] AS flags,
       len(list_intersect(codes, wanted)) AS n_present
FROM (SELECT *, (SELECT coalesce(list(stock_code ORDER BY stock_code), []) FROM frequent) AS wanted FROM german)
"""

BOUGHT_TOGETHER = f"""{WITH_BASKETS}, {PAIR_CTES}
SELECT stock_code, row_number() OVER (PARTITION BY stock_code ORDER BY n_together DESC, partner_code) AS rank,
       partner_code, n_together, confidence, lift
FROM pair_rules QUALIFY rank <= 5
"""

PRODUCT_BUNDLES = f"""{WITH_BASKETS}, {PAIR_CTES},
links AS MATERIALIZED (FROM pair_rules WHERE n_together >= 3 AND 10 * n_together >= greatest(n_own, n_partner)),
reach(stock_code, other) AS (
    SELECT stock_code, stock_code FROM products
    UNION
    SELECT reach.stock_code, partner_code FROM reach JOIN links ON links.stock_code = other
)
SELECT *, count(*) OVER (PARTITION BY bundle_code) AS bundle_size
FROM (SELECT stock_code, min(other) AS bundle_code FROM reach GROUP BY ALL)
"""

ANCHOR_PRODUCTS = f"""{WITH_BASKETS}, {PAIR_CTES},
edges AS MATERIALIZED (SELECT *, n_together / sum(n_together) OVER (PARTITION BY stock_code) AS share FROM pairs),
nodes AS (SELECT stock_code, count(*) AS n_partners, count(*) OVER () AS n FROM pairs GROUP BY stock_code),
scores(iteration, stock_code, n, score) AS (
    SELECT 0, stock_code, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, partner_code, n, 0.15 / n + 0.85 * sum(share * score)
    FROM scores JOIN edges USING (stock_code) WHERE iteration < 20 GROUP BY iteration, partner_code, n
)
SELECT stock_code, n_partners, score FROM scores JOIN nodes USING (stock_code) WHERE iteration = 20
"""
