"""Forecast errors and accuracy metrics (Hyndman and Koehler, 2006)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, aggregate_by
from tillcast.functions.arrays import differences, cumulative_sum
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.operators.intervals import CONFIDENCE_LEVELS, bounds
from tillcast.operators.panel import MonthSpan
from tillcast.operators.series import get_series_keys

# SQL aggregates over ``error``, ``actual`` and ``scale``. When the actual is zero, a nonzero error makes the MAPE
# infinite and a zero error is excluded from it.
METRICS = {
    "n_points": "count(error)",
    "bias": "avg(error)",
    "rmse": "sqrt(avg(error * error))",
    "mase": "try_divide(avg(abs(error)), max(scale))",
    "mape": "100 * avg(CASE WHEN actual != 0 THEN abs(error / actual) WHEN error != 0 THEN double('Infinity') END)",
    "nonzero_mape": "100 * avg(abs(try_divide(error, actual)))",
}
SCORES = ("rmse", "mase", "mape")


def with_errors(
    forecasts: DataFrame,
    history: DataFrame,
    span: MonthSpan,
    origin: str,
    tolerance: float = 0,
) -> DataFrame:
    """Add ``actual``, ``error`` and ``scale`` to each forecast, using a ``history`` series table that covers ``span``.

    The actual is null outside the span, and 0 for series missing from the history. Errors smaller in magnitude than
    ``tolerance`` are set to 0. The scale is the series' mean absolute year-on-year change up to the month given by
    the SQL expression ``origin``.
    """
    keys = get_series_keys(history)
    abs_diff_cumsum = cumulative_sum(
        f"transform({differences('values', MONTHS_PER_YEAR)}, change -> abs(change))"
    )
    # Force a sort-merge join: Spark's size estimates ignore array lengths, so it could wrongly broadcast the history.
    joined = forecasts.join(
        history.selectExpr(*keys, "values", f"{abs_diff_cumsum} AS swings").hint(
            "merge"
        ),
        keys,
        "left",
    )
    aligned = with_sql_columns(
        joined,
        actual=f"IF({span.holds('month')}, coalesce(get(values, {span.position('month')}), 0D), NULL)",
        pairs=f"least({span.position(origin)} + 1 - {MONTHS_PER_YEAR}, array_size(swings))",
    )
    return aligned.selectExpr(
        *forecasts.columns,
        "actual",
        f"IF(abs(actual - mean) < {tolerance}, 0D, actual - mean) AS error",
        "try_divide(get(swings, pairs - 1), pairs) AS scale",
    )


def score(
    errors: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str] = SCORES,
    /,
    **custom: str,
) -> DataFrame:
    """Compute the requested :data:`METRICS` and any ``custom`` aggregates per key. Null errors are not scored."""
    unknown_metrics = [name for name in metrics if name not in METRICS]
    if unknown_metrics:
        raise ValueError(f"Choose metrics from {list(METRICS)}, not {unknown_metrics}.")
    return aggregate_by(
        errors, keys, **{name: METRICS[name] for name in metrics}, **custom
    )


def coverage(
    errors: DataFrame, keys: Sequence[str], levels: Sequence[int] = CONFIDENCE_LEVELS
) -> DataFrame:
    """Count the actuals below, inside and above the prediction intervals, per key and ``confidence`` level."""
    structs = []
    for level in levels:
        lower, upper = bounds(level)
        below = f"count_if(actual < {lower})"
        above = f"count_if(actual > {upper})"
        inside = f"count(1) - {below} - {above}"
        structs.append(
            f"struct({level} AS confidence, {below} AS n_below, {inside} AS n_inside, {above} AS n_above)"
        )
    valid = errors.filter(
        "actual IS NOT NULL AND mean IS NOT NULL AND variance IS NOT NULL"
    )
    counts = aggregate_by(
        valid, keys, tallies=f"array({', '.join(structs)})"
    ).selectExpr(*keys, "inline(tallies)")
    return with_sql_columns(
        counts, coverage="n_inside / (n_below + n_inside + n_above)"
    )


def rolling_baseline_errors(series: DataFrame, steps: int) -> DataFrame:
    """Compute rolling-origin errors of the naive and seasonal naive baselines for horizons ``h`` from 1 to ``steps``.

    Uses every origin with at least a full year of history.
    """
    horizons = with_sql_columns(series, h=f"explode(sequence(1, {steps}))").filter(
        f"size(values) >= {MONTHS_PER_YEAR} + h"
    )
    targets = with_sql_columns(
        horizons,
        target=f"explode(sequence({MONTHS_PER_YEAR} - 1 + h, size(values) - 1))",
    )
    seasonal_lag = f"{MONTHS_PER_YEAR} * int(ceil(h / {MONTHS_PER_YEAR}))"
    models = targets.selectExpr(
        "*",
        f"stack(2, 'Naive_base', h, 'Seasonal_naive_base', {seasonal_lag}) AS (model, lag)",
    )
    return models.selectExpr(
        *get_series_keys(series),
        "model",
        "h",
        "values[target] AS actual",
        "values[target] - values[target - lag] AS error",
    )
