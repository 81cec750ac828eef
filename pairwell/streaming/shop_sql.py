"""DuckDB reference queries for the results of the shop streams after all rows are processed."""

from pairwell.plans.baskets_sql import BASKET_CTES, PAIR_CTES
from pairwell.plans.shop_sql import WITH_SUGGESTIONS
from pairwell.plans.transactions_sql import CAPPING_CTES, WITH_VALID_LINES

STREAM_CLEAN_LINES = f"""{WITH_VALID_LINES},
fitted AS (FROM kept WHERE invoice_date < TIMESTAMP '2010-12-01'), {CAPPING_CTES}
FROM clean
"""

STREAM_CART_RECOMMENDATIONS = f"""{WITH_SUGGESTIONS}
SELECT cart_id, stock_code, added_at, recommended_code, recommended_description, lift
FROM cart_lines LEFT JOIN suggestions USING (stock_code)
"""

STREAM_BASKETS = f"{WITH_VALID_LINES}, clean AS (FROM kept), {BASKET_CTES} FROM baskets"

STREAM_PAIR_RULES = f"""{WITH_VALID_LINES}, clean AS (FROM kept WHERE country = 'Germany'), {BASKET_CTES}, {PAIR_CTES}
SELECT stock_code AS antecedent, partner_code AS consequent, n_together, support, confidence, lift
FROM pair_rules WHERE 100 * n_together >= (SELECT count(*) FROM baskets)
"""
