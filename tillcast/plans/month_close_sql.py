"""DuckDB reference queries for the month close: year-to-date actuals and baseline forecasts to year end."""

from tillcast.plans.corrections_sql import REPRICED_MONTHLY_FACTS
from tillcast.plans.forecast_sql import baseline_report_sql
from tillcast.plans.prepare_sql import DAILY_RATE_COLUMNS, NULL_PROPAGATING_TOTALS
from tillcast.plans.shared_sql import (
    UNPIVOTED_UNITS,
    LEAF_KEYS,
    DEDUPLICATED_REPORTS,
    add_months,
    calendar_ctes,
    generate_months,
)

_ACTUALS_CTE = f"""{UNPIVOTED_UNITS}, {DEDUPLICATED_REPORTS},
closing AS (
    SELECT {add_months("date_trunc('month', max(date) + 1)", "-1")} AS close
    FROM days WHERE d IN (SELECT d FROM cells UNION SELECT d FROM winning_reports)),
totals AS (
    SELECT {LEAF_KEYS}, month, {NULL_PROPAGATING_TOTALS}
    FROM ({REPRICED_MONTHLY_FACTS}) WHERE month <= (FROM closing) GROUP BY {LEAF_KEYS}, month),
year_months AS (
    SELECT {generate_months("make_date(year(close), 1, 1)", "make_date(year(close), 12, 1)")} AS month FROM closing),
actuals AS (
    SELECT {LEAF_KEYS}, measure, month,
           CASE WHEN month <= (FROM closing) THEN coalesce(if(measure = 'qty_sold', qty_sold, sales_amount), 0)
           END::DECIMAL(18, 2) AS actual
    FROM (SELECT *, unnest(['sales_amount', 'qty_sold']) AS measure
          FROM (SELECT *, unnest((SELECT list(month) FROM year_months)) AS month
                FROM (SELECT DISTINCT {LEAF_KEYS} FROM totals)))
    LEFT JOIN totals USING ({LEAF_KEYS}, month))"""

ACTUALS_AT_CLOSE = f"WITH {_ACTUALS_CTE} FROM actuals"

BASELINE_YEAR_AT_CLOSE = f"""
WITH {_ACTUALS_CTE}, {calendar_ctes("totals")},
panel AS (SELECT {LEAF_KEYS}, month, {DAILY_RATE_COLUMNS} FROM totals JOIN working_days USING (month)),
report AS (WITH {baseline_report_sql("panel", cutoff=add_months("(FROM closing)", "-6"))})
SELECT actuals.*, if(measure = 'qty_sold', qty_amount, sales_amount) AS forecast,
       if(measure = 'qty_sold', qty_conf_int_90_lower, sales_conf_int_90_lower) AS lower_90,
       if(measure = 'qty_sold', qty_conf_int_90_upper, sales_conf_int_90_upper) AS upper_90
FROM actuals
LEFT JOIN (SELECT *, key_date AS month FROM report WHERE key_date > (FROM closing)) USING ({LEAF_KEYS}, month)"""
