"""Exponential smoothing (ETS) state space models with model selection by AICc (Hyndman et al., 2008).

The eligible model forms for each series are determined in Spark. They are fitted on vectorised batches of series, and
only the best fit per series is returned. Forecasts are Spark expressions over the final states.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns
from tillcast.functions.arrays import array_sum, is_constant, let
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.models.least_squares import (
    PERFECT_FIT_THRESHOLD,
    corrected_aic,
    minimise_squares,
)
from tillcast.operators.batches import series_udf
from tillcast.operators.series import get_series_keys

SMOOTHING_RANGE = (1e-4, 0.9999)
DAMPING_RANGE = (0.8, 0.98)
UNBOUNDED = (-np.inf, np.inf)

# Batch size multiplier. Each smoothing step is cheap, so larger batches are needed to amortise NumPy's call overhead.
BATCH_WIDTH = 2

# ``season`` starts at the month after the last observation.
STATE_TYPE = """struct<alpha double, beta double, gamma double, phi double, sigma2 double,
    relative_error boolean, relative_season boolean, level double, slope double, season array<double>>"""


class Form(NamedTuple):
    """Error, trend and seasonal component types: N (none), A (additive), Ad (damped) or M (multiplicative)."""

    error: str
    trend: str
    season: str

    @property
    def bounds(self) -> dict[str, tuple[float, float]]:
        """Bounds of the estimated parameters. ``beta`` is a fraction of alpha and ``gamma`` a fraction of 1 - alpha."""
        bounds = {"alpha": SMOOTHING_RANGE, "level": UNBOUNDED}
        if self.trend != "N":
            bounds |= {"beta": SMOOTHING_RANGE, "slope": UNBOUNDED}
        if self.trend == "Ad":
            bounds |= {"phi": DAMPING_RANGE}
        if self.season != "N":
            bounds |= {"gamma": SMOOTHING_RANGE} | {
                f"season_{month}": UNBOUNDED for month in range(MONTHS_PER_YEAR - 1)
            }
        return bounds

    @property
    def suits_series(self) -> str:
        """SQL predicate that a series is non-constant, long enough for a finite AICc and positive if required."""
        sign_check = "array_min(values) > 0" if "M" in self else "true"
        return f"size(values) >= {len(self.bounds) + 3} AND NOT {is_constant('values')} AND {sign_check}"


# The simplest form comes first and is fitted to every series. Additive errors with multiplicative seasonality are
# excluded because they are numerically unstable.
CANDIDATE_SPECS = sorted(
    (
        Form(*parts)
        for parts in product("AM", ("N", "A", "Ad"), "NAM")
        if (parts[0], parts[2]) != ("A", "M")
    ),
    key=lambda form: len(form.bounds),
)


def fit(series: DataFrame) -> DataFrame:
    """Fit every eligible form to each series by maximum likelihood and keep the one with the lowest AICc."""
    schema = f"spec string, aicc double, resid_var double, residuals array<double>, ets {STATE_TYPE}"
    fit_udf = series_udf(fit_best_form, schema, width=BATCH_WIDTH)
    mask_bits = (
        f"IF({i == 0} OR {form.suits_series}, {1 << i}, 0)"
        for i, form in enumerate(CANDIDATE_SPECS)
    )
    fits_df = series.withColumn("fit", fit_udf("values", F.expr(" + ".join(mask_bits))))
    return with_sql_columns(
        fits_df, fit="IF(fit.ets.sigma2 IS NOT NULL, fit, NULL)"
    ).selectExpr(
        *get_series_keys(series),
        "last_month AS origin",
        "fit.*",
        "IF(fit IS NULL, 'failed', 'ok') AS status",
    )


def _damped_sum_expr(steps: str) -> str:
    return f"IF(ets.phi = 1, {steps}, ets.phi * (1 - pow(ets.phi, {steps})) / (1 - ets.phi))"


# Forecast variance propagated from the errors of earlier steps.
_PROPAGATED_VARIANCE_EXPR = array_sum(
    f"""transform(reverse(path), (earlier, gap) -> earlier.shock * pow(
        ets.alpha + ets.beta * {_damped_sum_expr("gap + 1")}
        + IF((gap + 1) % {MONTHS_PER_YEAR} = 0 AND NOT ets.relative_season, ets.gamma, 0D), 2))"""
)

# With multiplicative seasonality, the variance is exact up to a year ahead and a close approximation beyond that.
_NEXT_STEP_EXPR = let(
    """struct(centre * scale AS mean,
              (inherited + shock + (centre * centre + inherited + shock) * season_drift) * scale * scale AS variance,
              shock AS shock)""",
    seasonal=f"ets.season[(step - 1) % {MONTHS_PER_YEAR}]",
    centre=f"ets.level + ets.slope * {_damped_sum_expr('step')} + IF(ets.relative_season, 0D, seasonal)",
    scale="IF(ets.relative_season, seasonal, 1D)",
    inherited=_PROPAGATED_VARIANCE_EXPR,
    shock="ets.sigma2 * IF(ets.relative_error, centre * centre + inherited, 1D)",
    season_drift=f"""IF(ets.relative_season,
        pow(1 + ets.gamma * ets.gamma * ets.sigma2, (step - 1) div {MONTHS_PER_YEAR}) - 1, 0D)""",
)

PATH = f"""aggregate(
    sequence(1, steps),
    CAST(array() AS array<struct<mean double, variance double, shock double>>),
    (path, step) -> path || array({_NEXT_STEP_EXPR}),
    path -> transform(path, point -> struct(point.mean AS mean, point.variance AS variance)))"""


def fit_best_form(observed: np.ndarray, offered: int) -> dict:
    """Return the lowest-AICc fit for each row of ``observed``, among the forms enabled in the bitmask ``offered``."""
    fits = [
        fit_spec(observed, form)
        for i, form in enumerate(CANDIDATE_SPECS)
        if offered >> i & 1
    ]
    aicc, sigma2 = np.array(
        [(fit["aicc"], fit["ets"]["sigma2"]) for fit in fits]
    ).swapaxes(0, 1)
    # A perfect fit has no AICc, so rank it first.
    scores = np.where(
        np.isfinite(sigma2), np.where(np.isfinite(aicc), aicc, -np.inf), np.inf
    )
    return _select_by_row(fits, scores.argmin(axis=0))


def _select_by_row(candidates: list, choices: np.ndarray) -> dict | np.ndarray | list:
    """Take row ``i`` from ``candidates[choices[i]]``, recursing into dicts."""
    if isinstance(candidates[0], dict):
        return {
            name: _select_by_row([candidate[name] for candidate in candidates], choices)
            for name in candidates[0]
        }
    rows = np.array(candidates)[choices, np.arange(len(choices))]
    return rows if rows.dtype == float else rows.tolist()


def fit_spec(observed: np.ndarray, form: Form) -> dict:
    """Estimate the smoothing parameters and initial states of one form for each row of ``observed``."""
    n_series, length = observed.shape
    scale = np.abs(observed).max(axis=1)
    scale[scale == 0] = 1
    values = (observed / scale[:, None]).T.copy()

    def likelihood_residuals(problem_ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        actual = values.take(problem_ids, axis=1)
        fitted, _ = _smooth(actual, points, form)
        if form.error == "A":
            return actual - fitted
        # Scale relative errors by the geometric mean of the fitted values so least squares maximises the likelihood.
        return (actual / fitted - 1) * np.exp(np.log(fitted).mean(axis=0))

    initial_params = _initial_parameters(values, form)
    lower, upper = np.array(list(form.bounds.values())).T
    free = np.ones(initial_params.shape, bool)
    points, costs = minimise_squares(
        likelihood_residuals, initial_params, free, lower, upper, BATCH_WIDTH
    )

    fitted, state = _smooth(values, points.T, form)
    errors = (values - fitted) * scale
    innovations = errors if form.error == "A" else values / fitted - 1
    sigma2 = (innovations**2).sum(axis=0) / max(length - len(form.bounds), 1)
    aicc = corrected_aic(length * np.log(costs * scale**2), len(form.bounds), length)
    return {
        "spec": [f"ETS({','.join(form)})"] * n_series,
        "aicc": np.where(costs > PERFECT_FIT_THRESHOLD, aicc, np.nan),
        "resid_var": (errors**2).mean(axis=0),
        "residuals": errors.T,
        "ets": {
            **state,
            "sigma2": np.where(np.isfinite(costs), sigma2, np.nan),
            "relative_error": [form.error == "M"] * n_series,
            "relative_season": [form.season == "M"] * n_series,
            "level": state["level"] * scale,
            "slope": state["slope"] * scale,
            "season": (state["season"] * (1 if form.season == "M" else scale)).T,
        },
    }


def _initial_parameters(values: np.ndarray, form: Form) -> np.ndarray:
    rows = values.T.copy()
    initial = {"alpha": 0.5, "beta": 0.05, "gamma": 0.02, "phi": 0.95, "slope": 0.0}
    initial["level"] = rows[:, :MONTHS_PER_YEAR].mean(axis=1)
    if form.season != "N":
        years = rows[:, : len(values) - len(values) % MONTHS_PER_YEAR].reshape(
            len(rows), -1, MONTHS_PER_YEAR
        )
        yearly_means = years.mean(axis=2, keepdims=True)
        season = (
            years / yearly_means if form.season == "M" else years - yearly_means
        ).mean(axis=1)
        initial |= {
            f"season_{month}": season[:, month] for month in range(MONTHS_PER_YEAR)
        }
    return np.column_stack(
        np.broadcast_arrays(*(initial[name] for name in form.bounds))
    )


def _smooth(
    values: np.ndarray, points: np.ndarray, form: Form
) -> tuple[np.ndarray, dict]:
    """Run the ETS recursion per column, returning one-step fitted values, smoothing parameters and final states."""
    zeros = np.zeros(points.shape[1])
    params = {"beta": zeros, "gamma": zeros, "phi": zeros + 1, "slope": zeros} | dict(
        zip(form.bounds, points)
    )
    alpha = params["alpha"]
    phi = params["phi"]
    level = params["level"]
    slope = params["slope"]
    beta = alpha * params["beta"]
    gamma = (1 - alpha) * params["gamma"]
    season = np.zeros((MONTHS_PER_YEAR, len(zeros)))
    if form.season != "N":
        season[:-1] = points[1 - MONTHS_PER_YEAR :]
        season[-1] = (MONTHS_PER_YEAR if form.season == "M" else 0) - season[:-1].sum(
            axis=0
        )

    fitted = np.empty_like(values)
    for month, actual in enumerate(values):
        seasonal = season[month % MONTHS_PER_YEAR]
        if form.trend != "N":
            slope = phi * slope
            level = level + slope
        error = actual - (np.multiply if form.season == "M" else np.add)(
            level, seasonal, out=fitted[month]
        )
        level_error, season_error = (
            (error / seasonal, error / level) if form.season == "M" else (error, error)
        )
        level = level + alpha * level_error
        if form.trend != "N":
            slope += beta * level_error
        if form.season != "N":
            seasonal += gamma * season_error
    smoothing_params = {"alpha": alpha, "beta": beta, "gamma": gamma, "phi": phi}
    return fitted, {
        **smoothing_params,
        "level": level,
        "slope": slope,
        "season": np.roll(season, -len(values), axis=0),
    }
