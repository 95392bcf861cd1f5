"""Fixed-form models. They need no model selection, so they suit item-level data and frequent refreshes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns
from tillcast.functions.arrays import (
    EMPTY_ARRAY,
    array_mean,
    mean_centre,
    differences,
    dot,
    drop_first,
    drop_last,
    is_constant,
    let,
)
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.models import ets
from tillcast.models.families import STEPS_TO_YEAR_END
from tillcast.operators.batches import series_udf
from tillcast.operators.panel import MonthSpan
from tillcast.operators.series import get_series_keys, to_series

ALPHA_GRID = np.arange(1, 100) / 100


def fit_simple_smoothing(
    facts: DataFrame, keys: Sequence[str], measure: str, span: MonthSpan
) -> DataFrame:
    """Fit simple exponential smoothing per series, choosing the alpha that minimises the one-step-ahead SSE.

    The forecast is the final level. Each series runs from its own first month through the end of the span, with
    missing months filled with 0.
    """
    leading_null_count = (
        "int(array_position(transform(values, value -> value IS NULL), false) - 1)"
    )
    series = with_sql_columns(
        to_series(
            facts, keys, [measure], span, aggregate="sum({})".format, absent="NULL"
        ),
        values=f"transform({drop_first('values', leading_null_count)}, value -> coalesce(value, 0D))",
    )
    fit_udf = series_udf(
        _grid_search_alpha, "n_months int, alpha double, sse double, forecast double"
    )
    return series.withColumn("fit", fit_udf("values")).select(*keys, "fit.*")


def _grid_search_alpha(observed: np.ndarray) -> dict[str, np.ndarray]:
    n_series, n_months = observed.shape
    level = np.repeat(observed[:, :1], len(ALPHA_GRID), axis=1)
    sse = np.zeros_like(level)
    for actual in observed.T[1:]:
        error = actual[:, None] - level
        sse += error * error
        level += ALPHA_GRID * error
    row_indices = np.arange(n_series)
    best_indices = sse.argmin(axis=1)
    return {
        "n_months": np.full(n_series, n_months),
        "alpha": ALPHA_GRID[best_indices],
        "sse": sse[row_indices, best_indices],
        "forecast": level[row_indices, best_indices],
    }


def fit_seasonal_smoothing(
    series: DataFrame,
    alpha: float = 0.3,
    beta: float = 0.05,
    gamma: float = 0.1,
    phi: float = 0.9,
) -> DataFrame:
    """Run damped additive Holt-Winters smoothing with fixed parameters, initialised from each series' first year.

    Returns a model table that forecasts means but not variances. The model is null for less than a year of data.
    """
    initial_state = let(
        "struct(level AS level, 0D AS slope, transform(year, value -> value - level) AS season)",
        year=f"slice(values, 1, {MONTHS_PER_YEAR})",
        level=array_mean("year"),
    )
    next_state = let(
        f"""struct(state.level + slope + {alpha}D * error AS level,
                   slope + {beta}D * error AS slope,
                   {drop_first("state.season", 1)} || array(state.season[0] + {gamma}D * error) AS season)""",
        slope=f"{phi}D * state.slope",
        error="actual - state.level - slope - state.season[0]",
    )
    final_state = f"""CAST(struct({alpha}, {beta}, {gamma}, {phi}, NULL, false, false, state.level, state.slope, state.season)
                     AS {ets.STATE_TYPE})"""
    remaining_values = drop_first("values", MONTHS_PER_YEAR)
    model_expr = f"aggregate({remaining_values}, {initial_state}, (state, actual) -> {next_state}, state -> {final_state})"
    return series.selectExpr(
        *get_series_keys(series),
        "last_month AS origin",
        f"IF(size(values) >= {MONTHS_PER_YEAR}, {model_expr}, NULL) AS ets",
    )


def forecast_seasonal_autoregression(
    series: DataFrame, steps: int | str = STEPS_TO_YEAR_END
) -> DataFrame:
    """Fit an AR(1) model to the year-on-year differences of each series and forecast recursively.

    Returns one row per series and ``month``, with the fitted ``intercept`` and ``phi`` and the forecast ``mean``.
    """
    differenced = with_sql_columns(
        series, origin="last_month", changes=differences("values", MONTHS_PER_YEAR)
    )
    coefficients = let(
        f"struct({array_mean('following')} - slope * {array_mean('previous')} AS intercept, slope AS phi)",
        previous=drop_last("changes", 1),
        following=drop_first("changes", 1),
        spread=mean_centre("previous"),
        slope=f"""IF({is_constant("previous")}, 0D,
                     try_divide({dot("spread", mean_centre("following"))}, {dot("spread", "spread")}))""",
    )
    fitted = with_sql_columns(differenced, line=coefficients, steps=str(steps)).filter(
        "steps > 0"
    )

    def lag_expr(months: int) -> str:
        return f"coalesce(try_element_at(path, -{months}), get(values, size(values) + size(path) - {months}))"

    next_difference = (
        f"line.intercept + line.phi * ({lag_expr(1)} - {lag_expr(MONTHS_PER_YEAR + 1)})"
    )
    next_value = f"{lag_expr(MONTHS_PER_YEAR)} + ({next_difference})"
    forecast_path = f"aggregate(sequence(1, steps), {EMPTY_ARRAY}, (path, step) -> path || array({next_value}))"
    return fitted.selectExpr(
        "*", f"posexplode({forecast_path}) AS (place, mean)"
    ).selectExpr(
        *get_series_keys(series),
        "add_months(origin, place + 1) AS month",
        "line.*",
        "mean",
    )
