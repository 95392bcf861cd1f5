"""DuckDB reference query for the item anomaly detection job."""

from tillcast.plans.items_sql import ITEM_UNITS_CTE
from tillcast.plans.shared_sql import ITEM_KEYS, round_half_even

ITEM_ANOMALIES = f"""
WITH {ITEM_UNITS_CTE},
compared AS (
    SELECT *, median(qty_sold::DOUBLE) OVER (PARTITION BY {ITEM_KEYS}, month(month)) AS expected,
           qty_sold - expected AS remainder
    FROM units),
fenced AS (
    SELECT *, count(*) OVER whole AS n,
           quantile_cont(remainder, 0.25) OVER whole AS q1, quantile_cont(remainder, 0.75) OVER whole AS q3
    FROM compared WINDOW whole AS (PARTITION BY {ITEM_KEYS})),
outside AS (
    SELECT *, sign(remainder - (q1 + q3) / 2)::INT AS direction
    FROM fenced WHERE n > 24 AND remainder NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    QUALIFY row_number() OVER (PARTITION BY {ITEM_KEYS} ORDER BY abs(remainder - (q1 + q3) / 2) DESC, month) <= n // 5)
SELECT {ITEM_KEYS}, month, qty_sold, expected, direction,
       {round_half_even("expected + (q1 + q3) / 2 + direction * 0.75 * 2 * (q3 - q1)")} AS cleaned
FROM outside"""
