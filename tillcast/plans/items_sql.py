"""DuckDB reference queries for the item-level forecasts that require no model search."""

from tillcast.plans.projection_sql import (
    WEIGHT_EXPRS,
    projection_cte,
    weighted_forecasts_sql,
)
from tillcast.plans.shared_sql import (
    ITEM_KEYS,
    LEAF_KEYS,
    Z_SCORES,
    add_months,
    build_best_baseline_cte,
    calendar_ctes,
    generate_months,
    label_aggregated_keys,
)

ITEM_NODE_KEYS = f"{LEAF_KEYS}, item_id"

ITEM_UNITS_CTE = f"""
units AS (
    SELECT {ITEM_KEYS}, month, sum(qty_sold)::BIGINT AS qty_sold
    FROM item_months WHERE month IS NOT NULL AND qty_sold IS NOT NULL GROUP BY {ITEM_KEYS}, month)"""

ITEM_FORECASTS = f"""
WITH {ITEM_UNITS_CTE}, {calendar_ctes("units")},
span AS (SELECT {generate_months("min(month)", "max(month)")} AS month FROM units),
rates AS (
    SELECT {ITEM_KEYS}, month, coalesce(qty_sold, 0) / days AS y
    FROM (SELECT *, unnest((SELECT list(month) FROM span)) AS month FROM (SELECT DISTINCT {ITEM_KEYS} FROM units))
    LEFT JOIN units USING ({ITEM_KEYS}, month) JOIN working_days USING (month)),
{build_best_baseline_cte("rates", ITEM_KEYS, 6)}
SELECT {ITEM_KEYS}, month, model, mean * days AS qty_forecast FROM chosen JOIN working_days USING (month)"""


def median_forecasts_cte(facts_table: str, months_ahead: str = "1") -> str:
    """Build the ``medians`` CTE: each node's trailing 12-month median forecast, ``months_ahead`` of the latest month."""
    return f"""
node_totals AS (
    SELECT {label_aggregated_keys(ITEM_NODE_KEYS)}, month AS past, total
    FROM (SELECT {ITEM_NODE_KEYS}, month, sum(qty_sold)::DOUBLE AS total FROM {facts_table} WHERE month IS NOT NULL
          GROUP BY month, ROLLUP (cat_id, dept_id, item_id), ROLLUP (state_id, store_id))),
targets AS (
    SELECT *, {add_months("(SELECT max(past) FROM node_totals)", months_ahead)} AS month
    FROM (SELECT DISTINCT {ITEM_NODE_KEYS} FROM node_totals)),
medians AS (
    SELECT {ITEM_NODE_KEYS}, month, totals[13] AS actual, list_median(totals[:12]) AS mean,
           list_var_pop(totals[:12]) + (list_avg(totals[:12]) - mean) ** 2 AS variance, variance AS resid_var
    FROM (SELECT {ITEM_NODE_KEYS}, month, list(coalesce(total, 0) ORDER BY past) AS totals
          FROM (SELECT *, {generate_months(add_months("month", "-12"), "month")} AS past FROM targets)
          LEFT JOIN node_totals USING ({ITEM_NODE_KEYS}, past) GROUP BY ALL))"""


def reconciled_medians_sql(facts_table: str, wanted: str = "is_leaf") -> str:
    """Return the CTEs and final SELECT that reconcile median forecasts by OLS and WLS, for use in WITH RECURSIVE.

    ``wanted`` is a SQL predicate that filters the output nodes.
    """
    margin = f"'{Z_SCORES[90]}'::DOUBLE * sqrt(new_variance)"
    return f"""{median_forecasts_cte(facts_table)}, {projection_cte(weighted_forecasts_sql("medians", *WEIGHT_EXPRS), "method", ITEM_NODE_KEYS)}
SELECT {ITEM_KEYS}, month, method, mean AS base_mean, variance AS base_variance, new_mean AS mean, new_variance AS variance,
       greatest(new_mean - {margin}, 0) AS lower_90, greatest(new_mean + {margin}, 0) AS upper_90
FROM projected WHERE {wanted}"""


COHERENT_MEDIANS = f"""
WITH RECURSIVE {median_forecasts_cte("item_months")}, {projection_cte(weighted_forecasts_sql("medians", "mint_ols"), "method", ITEM_NODE_KEYS)}
SELECT {ITEM_NODE_KEYS}, mean AS base_mean, new_mean AS mean FROM projected"""

RECONCILED_ITEM_MEDIANS = f"WITH RECURSIVE {reconciled_medians_sql('item_months')}"

RECONCILED_NODE_MEDIANS = (
    f"WITH RECURSIVE {reconciled_medians_sql('item_months', wanted='true')}"
)

ITEM_BACKTEST_BY_LEVEL = f"""
WITH RECURSIVE {median_forecasts_cte("item_months", "unnest(generate_series(-5, 0))")},
{projection_cte(weighted_forecasts_sql("medians", *WEIGHT_EXPRS), "method, month", ITEM_NODE_KEYS)},
forecasts AS (
    SELECT {ITEM_NODE_KEYS}, method, actual, new_mean AS mean, new_variance AS variance FROM projected
    UNION ALL SELECT {ITEM_NODE_KEYS}, 'base', actual, mean, variance FROM medians
    UNION ALL
    SELECT {label_aggregated_keys(ITEM_NODE_KEYS)}, 'bu', actual, mean, variance
    FROM (SELECT {ITEM_NODE_KEYS}, sum(actual) AS actual, sum(mean) AS mean, sum(variance) AS variance
          FROM (FROM medians WHERE '<aggregated>' NOT IN ({ITEM_NODE_KEYS}))
          GROUP BY month, ROLLUP (cat_id, dept_id, item_id), ROLLUP (state_id, store_id)))
SELECT method,
       ['all', 'cat', 'dept', 'item'][coalesce(list_position([cat_id, dept_id, item_id], '<aggregated>'), 4)]
           AS product_level,
       ['all', 'state', 'store'][coalesce(list_position([state_id, store_id], '<aggregated>'), 3)] AS geo_level,
       count(*) AS n_points, sqrt(avg((mean - actual) ** 2)) AS rmse, avg(mean - actual) AS bias,
       avg((abs(mean - actual) <= margin)::INT) AS coverage_90, avg(2 * margin) AS width_90
FROM (SELECT *, '{Z_SCORES[90]}'::DOUBLE * sqrt(variance) AS margin FROM forecasts)
GROUP BY ALL"""
