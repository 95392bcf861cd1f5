"""DuckDB reference queries for the closed-form models and diagnostics."""

from tillcast.plans.shared_sql import (
    MAPE_EXPR,
    NODE_KEYS,
    add_months,
    build_naive_forecast_query,
    series_ctes,
)

_SERIES_CTE = series_ctes("dept_rates")
_SERIES_WINDOW = f"(PARTITION BY {NODE_KEYS} ORDER BY month)"

NAIVE_FORECASTS = f"WITH {_SERIES_CTE} {build_naive_forecast_query(1)}"

SEASONAL_NAIVE_FORECASTS = f"WITH {_SERIES_CTE} {build_naive_forecast_query(12)}"

SEASONAL_SMOOTHING = f"""
WITH RECURSIVE {_SERIES_CTE},
packed AS (SELECT {NODE_KEYS}, max(month) AS origin, list(y::DOUBLE ORDER BY month) AS ys FROM series GROUP BY ALL),
states AS (
    SELECT {NODE_KEYS}, origin, ys, 12 AS t, list_avg(ys[:12]) AS l, 0::DOUBLE AS b,
           [y - list_avg(ys[:12]) FOR y IN ys[:12]] AS s
    FROM packed
    UNION ALL
    SELECT {NODE_KEYS}, origin, ys, t + 1, l + 0.9 * b + 0.3 * e, 0.9 * b + 0.05 * e, list_append(s[2:], s[1] + 0.1 * e)
    FROM (SELECT *, ys[t + 1] - l - 0.9 * b - s[1] AS e FROM states WHERE t < len(ys)))
SELECT {NODE_KEYS}, {add_months("origin", "h")} AS month, h::INT AS h,
       if(len(ys) >= 12, l + s[h] + b * list_sum([0.9 ** k FOR k IN generate_series(1, h)]), NULL) AS mean
FROM (SELECT *, unnest(generate_series(1, 12 - month(origin))) AS h FROM states WHERE t >= len(ys))"""

DIFFERENCING_ORDERS = f"""
WITH {_SERIES_CTE},
samples AS (
    FROM (SELECT {NODE_KEYS}, month, y AS plain, y - lag(y) OVER {_SERIES_WINDOW} AS differenced FROM series)
    UNPIVOT (x FOR kind IN (plain, differenced))),
deviations AS (
    SELECT {NODE_KEYS}, kind, len(xs) AS n, [x - list_avg(xs) FOR x IN xs] AS e, floor(4 * (n / 100) ** 0.25)::INT AS lags
    FROM (SELECT {NODE_KEYS}, kind, list(x ORDER BY month) AS xs FROM samples
          GROUP BY ALL HAVING count(*) >= 3 AND min(x) < max(x))),
tests AS (
    SELECT {NODE_KEYS}, kind, list_sum([list_sum(e[:t]) ** 2 FOR t IN generate_series(1, n)]) / n / (
        list_dot_product(e, e) + 2 * list_sum(
            [(1 - j / (lags + 1)) * list_dot_product(e[j + 1:], e[:n - j]) FOR j IN generate_series(1, lags)])) AS kpss
    FROM deviations)
SELECT {NODE_KEYS}, max(kpss) FILTER (kind = 'plain') AS kpss_level, max(kpss) FILTER (kind = 'differenced') AS kpss_diff,
       if(kpss_level > 0.463, if(kpss_diff > 0.463, 2, 1), 0) AS n_diffs
FROM (SELECT DISTINCT {NODE_KEYS} FROM series) LEFT JOIN tests USING ({NODE_KEYS}) GROUP BY {NODE_KEYS}"""

SEASONAL_AUTOREGRESSION = f"""
WITH {_SERIES_CTE},
changes AS (SELECT *, (y - lag(y, 12) OVER {_SERIES_WINDOW})::DOUBLE AS z FROM series),
lines AS (
    SELECT {NODE_KEYS}, max(month) AS origin, list(y ORDER BY month) AS ys, arg_max(z, month) AS last_z,
           if(min(previous) = max(previous), 0, regr_slope(z, previous)) AS phi,
           regr_avgy(z, previous) - phi * regr_avgx(z, previous) AS intercept
    FROM (SELECT *, lag(z) OVER {_SERIES_WINDOW} AS previous FROM changes) GROUP BY {NODE_KEYS})
SELECT {NODE_KEYS}, {add_months("origin", "h")} AS month, intercept, phi,
       ys[h - 13] + phi ** h * last_z + intercept * list_sum([phi ** k FOR k IN range(h)]) AS mean
FROM (SELECT *, unnest(generate_series(1, 12 - month(origin))) AS h FROM lines)"""

ROLLING_BACKTEST = f"""
WITH {_SERIES_CTE},
targets AS (
    SELECT {NODE_KEYS}, h, {add_months("origin", "h")} AS month, at_origin
    FROM (SELECT {NODE_KEYS}, month AS origin, y AS at_origin, unnest([1, 2, 3, 4, 5, 6]) AS h
          FROM series WHERE month >= (SELECT min(month) + INTERVAL 11 MONTH FROM span))),
errors AS (
    SELECT {NODE_KEYS}, h, y AS actual, unnest(['Naive_base', 'Seasonal_naive_base']) AS model,
           unnest([y - at_origin, y - year_before]) AS error
    FROM targets JOIN (SELECT *, lag(y, 12) OVER {_SERIES_WINDOW} AS year_before FROM series) USING ({NODE_KEYS}, month))
SELECT {NODE_KEYS}, model, h, count(*) AS n_points, avg(error) AS bias, sqrt(avg(error ** 2)) AS rmse, {MAPE_EXPR} AS mape
FROM errors GROUP BY ALL"""
