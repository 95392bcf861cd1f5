"""DuckDB reference queries for the streaming jobs' final tables, computed in batch over the full feeds."""

from tillcast.plans.filed_sql import FORECAST_KEYS
from tillcast.plans.prepare_sql import FILLED_RATES
from tillcast.plans.shared_sql import (
    DAYS,
    ITEM_KEYS,
    LEAF_KEYS,
    PRICES,
    REVENUE,
    REVISED_PRICES,
    DEDUPLICATED_REPORTS,
    bounds,
    build_naive_forecast_query,
)

LATEST_UNITS = f"WITH {DAYS}, {DEDUPLICATED_REPORTS} SELECT {ITEM_KEYS}, d, date, qty_sold, report_id FROM winning_reports"

MONTHLY_TOTALS = f"""
WITH {DAYS}, {PRICES}, {DEDUPLICATED_REPORTS}
SELECT {LEAF_KEYS}, month, count(*) AS n_reports, sum(qty_sold)::BIGINT AS qty_sold, {REVENUE} AS sales_amount
FROM winning_reports LEFT JOIN prices USING (store_id, item_id, wm_yr_wk) GROUP BY {LEAF_KEYS}, month"""

REPORT_INTAKE = f"""
WITH {DAYS},
reports AS (
    SELECT report_id, store_id, received_at::DATE AS received_on, qty_sold IS NOT NULL AND date IS NOT NULL AS is_valid,
           received_at::DATE - date AS delay, count(*) AS copies
    FROM unit_reports LEFT JOIN days USING (d) GROUP BY ALL)
SELECT store_id, received_on, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_redelivered,
       count(*) FILTER (NOT is_valid) AS n_invalid, count(*) FILTER (is_valid AND delay > 7) AS n_late,
       count(*) FILTER (is_valid AND delay <= 7) AS n_timely
FROM reports GROUP BY ALL"""

WEEKLY_REVENUE = f"""
WITH {DAYS}, {PRICES}, {DEDUPLICATED_REPORTS}, {REVISED_PRICES}
SELECT {LEAF_KEYS}, wm_yr_wk, sum(qty_sold)::BIGINT AS qty_sold,
       coalesce(sum(qty_sold) FILTER (sell_price IS NULL), 0)::BIGINT AS unpriced_units, {REVENUE} AS sales_amount
FROM winning_reports LEFT JOIN revised_prices USING (store_id, item_id, wm_yr_wk) GROUP BY {LEAF_KEYS}, wm_yr_wk"""

INTERVAL_BREACHES = f"""
SELECT {FORECAST_KEYS}, if(measure = 'daily_sales', daily_sales, daily_qty) AS actual,
       {bounds()["conf_int_90_lower"]} AS lower_bound, {bounds()["conf_int_90_upper"]} AS upper_bound,
       if(actual < lower_bound, -1, 1) AS direction
FROM filed_forecasts JOIN dept_rates USING ({LEAF_KEYS}, month) WHERE actual NOT BETWEEN lower_bound AND upper_bound"""

NEXT_MONTH_FORECASTS = f"""
WITH filled AS (FROM ({FILLED_RATES}) UNPIVOT (y FOR measure IN (daily_sales, daily_qty)))
SELECT {LEAF_KEYS}, measure, month, n_months, mean, variance
FROM ({build_naive_forecast_query(1, "filled", f"{LEAF_KEYS}, measure", "1")})
JOIN (SELECT {LEAF_KEYS}, measure, count(*)::INT AS n_months FROM filled GROUP BY ALL) USING ({LEAF_KEYS}, measure)"""
