"""DuckDB reference query for the monthly forecast archive."""

from tillcast.plans.shared_sql import LEAF_KEYS, add_months, series_ctes

FORECAST_ARCHIVE = f"""
WITH {series_ctes("dept_rates")},
closes AS (
    SELECT month AS origin, {LEAF_KEYS}, measure, y::DOUBLE AS mean,
           avg(change ** 2) OVER (PARTITION BY {LEAF_KEYS}, measure ORDER BY month) AS resid_var
    FROM (SELECT *, y - lag(y) OVER (PARTITION BY {LEAF_KEYS}, measure ORDER BY month) AS change FROM leaf_series)),
archive AS (
    SELECT origin, {LEAF_KEYS}, measure, {add_months("origin", "h")} AS month, mean, h * resid_var AS variance
    FROM (SELECT *, unnest(generate_series(1, 12 - month(origin))) AS h
          FROM closes JOIN (SELECT {LEAF_KEYS}, min(month) AS opened FROM dept_rates GROUP BY ALL) USING ({LEAF_KEYS})
          WHERE origin >= opened AND year(origin) = (SELECT year(max(month)) FROM span)))
SELECT *, mean - lag(mean) OVER (PARTITION BY {LEAF_KEYS}, measure, month ORDER BY origin) AS mean_change FROM archive"""
