"""Robust seasonal-trend decomposition using loess (STL) with periodic seasonality (Cleveland et al., 1990)."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, columns_except
from tillcast.functions.arrays import EMPTY_ARRAY, mean_centre, let, mean_square
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.operators.batches import series_udf
from tillcast.operators.series import SERIES_MONTHS_EXPR, get_series_keys

TREND_WINDOW = 61
STL_ITERATIONS = 16

# Separating seasonality from trend requires more than two full years of data.
MIN_LENGTH = 2 * MONTHS_PER_YEAR + 1

# A series whose seasonal strength exceeds this threshold needs seasonal differencing.
SEASONAL_STRENGTH_THRESHOLD = 0.64
NEGLIGIBLE_VARIANCE = 1e-6

# Remainders below this fraction of a series' magnitude are rounding error and must not drive the robustness weights.
ROUNDING_TOLERANCE = 1e-10

DISPLAY_ORDER = ("observed", "trend", "season", "remainder")


def decompose(series: DataFrame, trend_window: int = TREND_WINDOW) -> DataFrame:
    """Return each series' ``status`` and its ``month``, ``observed``, ``season``, ``trend`` and ``remainder`` arrays.

    The last three are empty for a series that is too short.
    """
    return _with_components(series, trend_window).selectExpr(
        *get_series_keys(series),
        f"{SERIES_MONTHS_EXPR} AS month",
        "values AS observed",
        *(
            f"coalesce(parts.{name}, {EMPTY_ARRAY}) AS {name}"
            for name in ("season", "trend", "remainder")
        ),
        "IF(parts IS NULL, 'too_short', 'ok') AS status",
    )


def explode_components(components: DataFrame) -> DataFrame:
    """Explode the output of :func:`decompose` to one row per series and month."""
    array_columns = ("month", "observed", "season", "trend", "remainder")
    keys = columns_except(components, *array_columns, "status")
    return components.selectExpr(
        *keys, f"inline(arrays_zip({', '.join(array_columns)}))", "status"
    )


def unpivot_components(components: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`explode_components` to one row per ``component``, numbered in display order."""
    stack_args = ", ".join(
        f"'{name}', {position}, {name}"
        for position, name in enumerate(DISPLAY_ORDER, start=1)
    )
    keys = columns_except(components, *DISPLAY_ORDER, "status")
    return components.selectExpr(
        *keys,
        f"stack({len(DISPLAY_ORDER)}, {stack_args}) AS (component, position, value)",
    )


def with_component_strengths(
    series: DataFrame, trend_window: int = TREND_WINDOW
) -> DataFrame:
    """Add the seasonal and trend strengths (variance explained, from 0 to 1) and the ``is_seasonal`` flag."""

    def strength_expr(component: str) -> str:
        return let(
            f"IF(total >= {NEGLIGIBLE_VARIANCE}, greatest(0D, 1 - noise / total), NULL)",
            combined=f"zip_with(parts.{component}, parts.remainder, (a, b) -> a + b)",
            deviations=mean_centre("combined"),
            total=mean_square("deviations"),
        )

    remainder_variance = let(
        mean_square("deviations"), deviations=mean_centre("parts.remainder")
    )
    with_strengths = with_sql_columns(
        with_sql_columns(
            _with_components(series, trend_window), noise=remainder_variance
        ),
        seasonal_strength=strength_expr("season"),
        trend_strength=strength_expr("trend"),
    )
    is_seasonal = f"coalesce(seasonal_strength > {SEASONAL_STRENGTH_THRESHOLD}, false)"
    return with_sql_columns(with_strengths, is_seasonal=is_seasonal).drop(
        "parts", "noise"
    )


def _with_components(series: DataFrame, trend_window: int) -> DataFrame:
    result_ddl = "season array<double>, trend array<double>, remainder array<double>"
    stl_udf = series_udf(
        partial(split_series, trend_window=trend_window), result_ddl, MIN_LENGTH
    )
    return series.withColumn("parts", stl_udf("values"))


def split_series(
    observed: np.ndarray, trend_window: int = TREND_WINDOW
) -> dict[str, np.ndarray]:
    """Apply STL to each row of a matrix. Matrix products are computed per row, so rows cannot affect each other."""
    length = observed.shape[1]
    month_one_hot = np.eye(MONTHS_PER_YEAR)[np.arange(length) % MONTHS_PER_YEAR]
    moments = _tricube_moments(length, trend_window)
    noise_floor = (
        ROUNDING_TOLERANCE * np.abs(observed).max(axis=1, keepdims=True)
        + np.finfo(float).tiny
    )
    trend = np.zeros_like(observed)
    weights = np.ones_like(observed)
    for _ in range(STL_ITERATIONS):
        season = _periodic_season(observed - trend, weights, month_one_hot)
        trend = _fit_loess(observed - season, weights, moments)
        remainder = observed - season - trend
        cutoff = np.maximum(
            6 * np.median(np.abs(remainder), axis=1, keepdims=True), noise_floor
        )
        weights = (1 - np.minimum(np.abs(remainder) / cutoff, 1) ** 2) ** 2
    return {"season": season, "trend": trend, "remainder": remainder}


def _periodic_season(
    detrended: np.ndarray, weights: np.ndarray, month_one_hot: np.ndarray
) -> np.ndarray:
    """Return zero-centred weighted means by calendar month. A month with zero total weight uses its unweighted mean."""
    total_weight, weighted_sum, unweighted_sum = (
        np.stack([weights, weights * detrended, detrended], axis=1) @ month_one_hot
    ).swapaxes(0, 1)
    means = np.divide(
        weighted_sum,
        total_weight,
        out=unweighted_sum / month_one_hot.sum(axis=0),
        where=total_weight > 0,
    )
    return (means - means.mean(axis=1, keepdims=True)).take(
        month_one_hot.argmax(axis=1), axis=1
    )


def _tricube_moments(length: int, window: int) -> np.ndarray:
    """Return the tricube weight of each month (rows) in each local fit (columns), times offset to the power 0, 1, 2."""
    offsets = np.subtract.outer(np.arange(length), np.arange(length)).astype(float)
    bandwidth = (
        np.sort(np.abs(offsets), axis=0)[min(window, length) - 1]
        + max(window - length, 0) // 2
    )
    tricube = (1 - np.minimum(np.abs(offsets) / bandwidth, 1) ** 3) ** 3
    return np.hstack([tricube, tricube * offsets, tricube * offsets**2])


def _fit_loess(
    deseasonalised: np.ndarray, weights: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Evaluate a weighted local linear fit at each month, falling back to the local mean if the fit is singular."""
    sums = np.stack([weights, weights * deseasonalised], axis=1) @ moments
    sum_w, sum_wx, sum_wxx = np.split(sums[:, 0], 3, axis=1)
    sum_wy, sum_wxy, _ = np.split(sums[:, 1], 3, axis=1)
    determinant = sum_w * sum_wxx - sum_wx**2
    local_mean = np.divide(sum_wy, sum_w, out=deseasonalised.copy(), where=sum_w > 0)
    return np.divide(
        sum_wxx * sum_wy - sum_wx * sum_wxy,
        determinant,
        out=local_mean,
        where=determinant > 1e-9 * sum_w * sum_wxx,
    )
