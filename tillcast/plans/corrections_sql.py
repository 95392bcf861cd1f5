"""DuckDB reference queries for the jobs that apply late-arriving reports and price revisions."""

from tillcast.plans.shared_sql import (
    UNPIVOTED_UNITS,
    ITEM_KEYS,
    LEAF_KEYS,
    PRICES,
    REVENUE,
    REVISED_PRICES,
    DEDUPLICATED_REPORTS,
)

_CORRECTED_CELLS_CTE = f"""{UNPIVOTED_UNITS}, {DEDUPLICATED_REPORTS},
corrected AS (
    SELECT {ITEM_KEYS}, d, qty_sold FROM cells ANTI JOIN winning_reports USING ({ITEM_KEYS}, d)
    UNION ALL SELECT {ITEM_KEYS}, d, qty_sold FROM winning_reports)"""


def _monthly_facts_sql(prices: str) -> str:
    return f"""
SELECT {ITEM_KEYS}, month, coalesce(sum(qty_sold), 0)::BIGINT AS qty_sold, {REVENUE} AS sales_amount
FROM corrected LEFT JOIN days USING (d) LEFT JOIN {prices} USING (store_id, item_id, wm_yr_wk)
GROUP BY {ITEM_KEYS}, month"""


CORRECTED_MONTHLY_FACTS = f"WITH {_CORRECTED_CELLS_CTE} {_monthly_facts_sql('prices')}"

REPRICED_MONTHLY_FACTS = f"WITH {_CORRECTED_CELLS_CTE}, {REVISED_PRICES} {_monthly_facts_sql('revised_prices')}"

EFFECTIVE_PRICES = f"WITH {PRICES}, {REVISED_PRICES} FROM revised_prices"

RESTATED_REVENUE = f"""
WITH {UNPIVOTED_UNITS}, {REVISED_PRICES},
earlier AS (SELECT {LEAF_KEYS}, month, {REVENUE} AS old_amount FROM priced GROUP BY ALL),
later AS (
    SELECT {LEAF_KEYS}, month, {REVENUE} AS new_amount
    FROM cells JOIN days USING (d) LEFT JOIN revised_prices USING (store_id, item_id, wm_yr_wk) GROUP BY ALL)
SELECT *, (new_amount - old_amount)::DECIMAL(18, 2) AS difference
FROM earlier JOIN later USING ({LEAF_KEYS}, month) WHERE new_amount <> old_amount"""
