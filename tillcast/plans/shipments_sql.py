"""DuckDB reference queries for the order-line jobs."""

from tillcast.plans.items_sql import median_forecasts_cte, reconciled_medians_sql
from tillcast.plans.prepare_sql import DAILY_RATE_COLUMNS
from tillcast.plans.shared_sql import (
    NODE_KEYS,
    calendar_ctes,
    build_naive_forecast_query,
    series_ctes,
)


def _decimal_sum(column: str) -> str:
    return f"coalesce(sum(if(isfinite({column}), {column}, NULL)::VARCHAR::DECIMAL(18, 2)), 0)::DECIMAL(18, 2)"


_PANEL = f"""
totals AS (
    SELECT r_name AS state_id, n_name AS store_id, p_type AS cat_id, p_type || if(p_size <= 25, '_1', '_2') AS dept_id,
           date_trunc('month', l_shipdate)::DATE AS month,
           {_decimal_sum("l_quantity")} AS qty_sold, {_decimal_sum("l_extendedprice")} AS sales_amount
    FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE l_shipdate IS NOT NULL AND p_type IS NOT NULL AND p_size IS NOT NULL GROUP BY ALL),
{calendar_ctes("(SELECT unnest([month, (month + INTERVAL 6 MONTH)::DATE]) AS month FROM totals)")},
panel AS (SELECT *, {DAILY_RATE_COLUMNS} FROM totals JOIN working_days USING (month))"""

SHIPMENT_RATES = f"WITH {_PANEL} FROM panel"

SHIPMENT_FORECASTS = f"""
WITH {_PANEL}, {series_ctes("panel")}
SELECT {NODE_KEYS}, month, mean, variance, (mean * days)::BIGINT AS amount
FROM ({build_naive_forecast_query(12, steps="6")}) JOIN working_days USING (month)"""

_PART_MONTHS = f"""
part_months AS (
    SELECT n_name AS state_id, l_suppkey::VARCHAR AS store_id, p_type AS cat_id,
           p_type || if(p_size <= 25, '_1', '_2') AS dept_id, l_partkey::VARCHAR AS item_id,
           date_trunc('month', l_shipdate)::DATE AS month, {_decimal_sum("l_quantity")} AS qty_sold
    FROM lineitem JOIN part ON l_partkey = p_partkey JOIN supplier ON l_suppkey = s_suppkey
    JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
    WHERE l_shipdate IS NOT NULL AND p_type IS NOT NULL AND p_size IS NOT NULL AND n_name IS NOT NULL GROUP BY ALL)"""

PART_MEDIANS = (
    f"WITH {_PART_MONTHS}, {median_forecasts_cte('part_months')} FROM medians"
)

# The dense projection is only feasible for a small number of parts and suppliers.
RECONCILED_PART_MEDIANS = (
    f"WITH RECURSIVE {_PART_MONTHS}, {reconciled_medians_sql('part_months')}"
)

_CUSTOMER_MONTHS = f"""
customer_months AS (
    SELECT n_name AS state_id, c_custkey::VARCHAR AS store_id, p_type AS cat_id,
           p_type || if(p_size <= 25, '_1', '_2') AS dept_id, p_brand AS item_id,
           date_trunc('month', l_shipdate)::DATE AS month, {_decimal_sum("l_quantity")} AS qty_sold
    FROM lineitem JOIN part ON l_partkey = p_partkey JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
    WHERE l_shipdate IS NOT NULL AND p_type || p_size || p_brand || n_name IS NOT NULL GROUP BY ALL)"""

CUSTOMER_MEDIANS = (
    f"WITH {_CUSTOMER_MONTHS}, {median_forecasts_cte('customer_months')} FROM medians"
)

RECONCILED_CUSTOMER_MEDIANS = (
    f"WITH RECURSIVE {_CUSTOMER_MONTHS}, {reconciled_medians_sql('customer_months')}"
)
