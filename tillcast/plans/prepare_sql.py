"""DuckDB reference queries for the panel and calendar jobs."""

from tillcast.plans.shared_sql import (
    ITEM_KEYS,
    LEAF_KEYS,
    calendar_ctes,
    generate_months,
    round_half_even,
)

NULL_PROPAGATING_TOTALS = """
    if(bool_or(qty_sold IS NULL), NULL, sum(qty_sold))::BIGINT AS qty_sold,
    if(bool_or(sales_amount IS NULL), NULL, sum(sales_amount))::DECIMAL(18, 2) AS sales_amount"""

DAILY_RATE_COLUMNS = f"{round_half_even('sales_amount / days')} AS daily_sales, {round_half_even('qty_sold / days')} AS daily_qty"

WORKING_DAYS = f"WITH {calendar_ctes('item_months')} FROM working_days"

DATE_SPINE = f"WITH {calendar_ctes('item_months')} FROM spine"

STORE_WORKING_DAYS = f"""
WITH {calendar_ctes("item_months")},
closed AS (
    SELECT store_id, month, count(DISTINCT date) AS lost
    FROM store_closures JOIN spine ON date = closed_on WHERE is_working_day GROUP BY ALL),
store_months AS (
    SELECT store_id, unnest((SELECT list(month) FROM working_days)) AS month
    FROM (SELECT DISTINCT store_id FROM item_months))
SELECT store_id, month, coalesce(lost, 0) AS closed_days, days - closed_days AS days
FROM store_months JOIN working_days USING (month) LEFT JOIN closed USING (store_id, month)"""

DEPARTMENT_TOTALS = f"""
SELECT {LEAF_KEYS}, month, last_day(month) AS month_end, {NULL_PROPAGATING_TOTALS} FROM item_months GROUP BY {LEAF_KEYS}, month"""

WORKING_DAY_RATES = f"""
WITH {calendar_ctes("item_months")}
SELECT *, {DAILY_RATE_COLUMNS}
FROM (SELECT {LEAF_KEYS}, month, {NULL_PROPAGATING_TOTALS} FROM item_months GROUP BY {LEAF_KEYS}, month) JOIN working_days USING (month)"""

ITEM_INDEX_DEFECTS = f"""
SELECT {ITEM_KEYS}, min(month) AS first_month, max(month) AS last_month, count(*) AS n_rows,
       count(*) - count(month) AS null_months, count(month) - count(DISTINCT month) AS repeated_rows,
       coalesce(datediff('month', min(month), max(month)) + 1 - count(DISTINCT month), 0) AS missing_months,
       count(*) = count(DISTINCT month) AS is_valid
FROM item_months GROUP BY {ITEM_KEYS}"""

FILLED_RATES = f"""
SELECT {LEAF_KEYS}, month, qty_sold, sales_amount, coalesce(daily_sales, 0) AS daily_sales,
       coalesce(daily_qty, 0) AS daily_qty, dept_rates.month IS NULL AS is_filled
FROM (SELECT {LEAF_KEYS}, {generate_months("min(month)", "max(month)")} AS month FROM dept_rates GROUP BY {LEAF_KEYS})
LEFT JOIN dept_rates USING ({LEAF_KEYS}, month)"""

DENSE_ITEM_PANEL = f"""
WITH totals AS (SELECT {ITEM_KEYS}, month, {NULL_PROPAGATING_TOTALS} FROM item_months WHERE month IS NOT NULL GROUP BY {ITEM_KEYS}, month),
span AS (SELECT {generate_months("min(month)", "max(month)")} AS month FROM totals)
SELECT {ITEM_KEYS}, month, if(totals.month IS NULL, 0, qty_sold) AS qty_sold,
       if(totals.month IS NULL, 0, sales_amount) AS sales_amount, totals.month IS NULL AS is_filled
FROM (SELECT *, unnest((SELECT list(month) FROM span)) AS month FROM (SELECT DISTINCT {ITEM_KEYS} FROM totals))
LEFT JOIN totals USING ({ITEM_KEYS}, month)"""
