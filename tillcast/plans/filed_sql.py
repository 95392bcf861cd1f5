"""DuckDB reference queries for the jobs that process submitted forecasts (``filed_forecasts``)."""

from tillcast.plans.projection_sql import projection_cte, weighted_forecasts_sql
from tillcast.plans.shared_sql import (
    LEAF_KEYS,
    MAPE_EXPR,
    Z_SCORES,
    amount_columns_sql,
    bounds,
    calendar_ctes,
    round_half_even,
    label_aggregated_keys,
    series_ctes,
    build_forecast_comparison_query,
)

FORECAST_KEYS = f"market_id, origin, measure, model, {LEAF_KEYS}, month"
_SELECTION_KEYS = f"market_id, {LEAF_KEYS}, measure"
_NODE_COVERS_LEAF = " AND ".join(
    f"node.{key} IN (leaf.{key}, '<aggregated>')" for key in LEAF_KEYS.split(", ")
)
_GROUP_JOIN_CONDITION = " AND ".join(
    f"node.{key} = leaf.{key}"
    for key in ("market_id", "origin", "measure", "model", "month")
)

_LEAVES_CTE = (
    f"leaves AS (FROM filed_forecasts WHERE '<aggregated>' NOT IN ({LEAF_KEYS}))"
)

_LEAF_SUMS_CTE = f"""{_LEAVES_CTE},
sums AS (
    SELECT node.*, count(leaf.month) AS n_leaves,
           if(count(leaf.mean) = count(leaf.month), coalesce(sum(leaf.mean), 0), NULL) AS leaf_mean,
           if(count(leaf.variance) = count(leaf.month), coalesce(sum(leaf.variance), 0), NULL) AS leaf_variance
    FROM filed_forecasts AS node LEFT JOIN leaves AS leaf ON {_GROUP_JOIN_CONDITION} AND {_NODE_COVERS_LEAF} GROUP BY ALL)"""

_ERRORS_CTE = f"""{_LEAVES_CTE}, {series_ctes("dept_rates")},
filed_nodes AS (SELECT DISTINCT market_id, {LEAF_KEYS}, measure FROM filed_forecasts),
covered AS (
    SELECT node.*, leaf.month, sum(y) AS total
    FROM filed_nodes AS node
    JOIN (FROM (SELECT DISTINCT market_id, {LEAF_KEYS} FROM leaves) JOIN leaf_series USING ({LEAF_KEYS})) AS leaf
      ON node.market_id = leaf.market_id AND node.measure = leaf.measure AND {_NODE_COVERS_LEAF}
    GROUP BY ALL),
actuals AS (
    SELECT {_SELECTION_KEYS}, month, coalesce(total, 0)::BIGINT AS actual
    FROM (SELECT *, unnest((SELECT list(month) FROM span)) AS month FROM filed_nodes)
    LEFT JOIN covered USING ({_SELECTION_KEYS}, month)),
errors AS (
    SELECT *, actual - mean AS error, '<aggregated>' NOT IN ({LEAF_KEYS}) AS is_leaf
    FROM filed_forecasts LEFT JOIN actuals USING ({_SELECTION_KEYS}, month))"""

_SCORES_CTE = f"""{_ERRORS_CTE},
scales AS (
    SELECT {_SELECTION_KEYS}, origin, avg(swing) FILTER (month <= origin) AS scale
    FROM (SELECT *, abs(actual - lag(actual, 12) OVER (PARTITION BY {_SELECTION_KEYS} ORDER BY month)) AS swing FROM actuals)
    JOIN (SELECT DISTINCT market_id, origin FROM filed_forecasts) USING (market_id) GROUP BY ALL),
scores AS (
    SELECT market_id, origin, measure, model, {LEAF_KEYS}, count(error) AS n_points, sqrt(avg(error ** 2)) AS rmse,
           avg(abs(error)) / nullif(max(scale), 0) AS mase, {MAPE_EXPR} AS mape, is_leaf, count(actual) > 0 AS has_actuals
    FROM errors LEFT JOIN scales USING ({_SELECTION_KEYS}, origin) GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY {_SELECTION_KEYS} ORDER BY round(mape, 9) NULLS LAST) = 1 AS is_lowest,
           rank() OVER (PARTITION BY {_SELECTION_KEYS} ORDER BY round(mape, 9) NULLS LAST, model) = 1 AS is_winner
    FROM scores WHERE is_leaf AND origin = DATE '2015-11-01')"""

_WINNING_FORECASTS_CTE = f"""{_SCORES_CTE},
winning AS (
    SELECT {FORECAST_KEYS}, mean, variance
    FROM (FROM filed_forecasts QUALIFY origin = max(origin) OVER (PARTITION BY market_id))
    SEMI JOIN (FROM ranked WHERE is_winner) USING ({_SELECTION_KEYS}, model))"""

COHERENCE_GAPS = f"""
WITH {_LEAF_SUMS_CTE}
SELECT {FORECAST_KEYS}, mean, n_leaves, round(leaf_mean, 6) AS leaf_sum, round(mean - leaf_mean, 6) AS gap
FROM sums WHERE '<aggregated>' IN ({LEAF_KEYS})"""

BOTTOM_UP = f"WITH {_LEAF_SUMS_CTE} SELECT {FORECAST_KEYS}, leaf_mean AS mean, leaf_variance AS variance FROM sums"

FORECAST_ERRORS = f"""
WITH {_ERRORS_CTE} SELECT {FORECAST_KEYS}, datediff('month', origin, month)::INT AS h, mean, actual, error FROM errors"""

ACCURACY = f"WITH {_SCORES_CTE} SELECT * EXCLUDE (is_leaf, has_actuals) FROM scores WHERE has_actuals"

LOWEST_MAPE = f"""
WITH {_SCORES_CTE}
SELECT {_SELECTION_KEYS}, model, mape, count(*) OVER (PARTITION BY {_SELECTION_KEYS}) AS n_tied FROM ranked WHERE is_lowest"""

BEST_MODELS = f"WITH {_SCORES_CTE} SELECT {_SELECTION_KEYS}, model, mape FROM ranked WHERE is_winner"

LEADERBOARD = f"""
WITH {_SCORES_CTE}
SELECT measure, model, count(*) AS n_series, count(*) FILTER (n_points = 0) AS n_failed,
       count(*) FILTER (is_winner) AS wins, median(mape) FILTER (isfinite(mape)) AS median_mape,
       median(mase) AS median_mase
FROM ranked WHERE has_actuals GROUP BY ALL"""

INTERVAL_COVERAGE = f"""
WITH {_ERRORS_CTE},
margins AS (
    SELECT *, unnest({list(Z_SCORES)}) AS confidence,
           unnest('{list(Z_SCORES.values())}'::DOUBLE[]) * sqrt(variance) AS margin
    FROM errors WHERE is_leaf AND error IS NOT NULL AND variance IS NOT NULL)
SELECT measure, model, confidence, count(*) FILTER (actual < mean - margin) AS n_below,
       count(*) FILTER (actual BETWEEN mean - margin AND mean + margin) AS n_inside,
       count(*) FILTER (actual > mean + margin) AS n_above, n_inside / count(*) AS coverage
FROM margins GROUP BY measure, model, confidence"""

WINNING_FORECASTS = f"WITH {_WINNING_FORECASTS_CTE} FROM winning"

PREDICTION_INTERVALS = f"""
SELECT {FORECAST_KEYS}, mean, {", ".join(f"{bound} AS {name}" for name, bound in bounds().items())} FROM filed_forecasts"""

MONTHLY_AMOUNTS = f"""
WITH {_LEAVES_CTE}, {calendar_ctes("leaves")} SELECT {FORECAST_KEYS}, days, {amount_columns_sql()} FROM leaves JOIN working_days USING (month)"""

FULL_YEAR_OUTLOOK = f"""
WITH {_WINNING_FORECASTS_CTE}, {calendar_ctes("winning")},
rest AS (
    SELECT {_SELECTION_KEYS}, origin, coalesce(sum({round_half_even("mean * days")}), 0) AS ahead, bool_or(mean IS NULL) AS has_gap
    FROM winning JOIN working_days USING (month) WHERE month > origin AND year(month) = year(origin) GROUP BY ALL),
so_far AS (
    SELECT {_SELECTION_KEYS}, sum(if(measure = 'daily_sales', sales_amount, qty_sold)) AS known
    FROM rest JOIN dept_rates USING ({LEAF_KEYS}) WHERE year(month) = year(origin) AND month <= origin GROUP BY ALL),
rolled AS (
    SELECT market_id, grouping(cat_id, dept_id, state_id, store_id)::INT AS level, {LEAF_KEYS}, measure,
           coalesce(sum(known), 0)::BIGINT AS actual_to_date, sum(ahead)::BIGINT AS forecast_rest,
           actual_to_date + forecast_rest AS full_year, count(*) AS n_leaves, count(*) FILTER (has_gap) AS n_incomplete
    FROM rest LEFT JOIN so_far USING ({_SELECTION_KEYS})
    GROUP BY market_id, measure, ROLLUP (cat_id, dept_id), ROLLUP (state_id, store_id))
SELECT * REPLACE ({label_aggregated_keys(LEAF_KEYS)}) FROM rolled"""

FILED_REPORT = f"""
WITH {_WINNING_FORECASTS_CTE}, {calendar_ctes("winning")}
{build_forecast_comparison_query("winning", "market_id, store_id, state_id, dept_id, cat_id")}"""


def _least_squares_sql(method: str) -> str:
    return f"""
WITH RECURSIVE {projection_cte(weighted_forecasts_sql("filed_forecasts", method), "market_id, origin, measure, model, month", LEAF_KEYS)}
SELECT {FORECAST_KEYS}, new_mean AS mean, new_variance AS variance FROM projected"""


OLS_RECONCILIATION = _least_squares_sql("mint_ols")

WLS_RECONCILIATION = _least_squares_sql("mint")
