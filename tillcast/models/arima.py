"""Seasonal ARIMA with automatic order selection (Hyndman and Khandakar, 2008).

Differencing orders are selected in Spark from each series' seasonal strength and KPSS tests. The stepwise search
for the remaining orders runs on vectorised batches of series. Forecasts are Spark expressions over the
final state.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns
from tillcast.functions.arrays import (
    EMPTY_ARRAY,
    array_sum,
    differences,
    cumulative_sum,
)
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.models.arma_likelihood import (
    MAX_TERMS,
    ArmaPredictor,
    is_stable,
    build_lag_polynomials,
)
from tillcast.models.least_squares import (
    PERFECT_FIT_THRESHOLD,
    corrected_aic,
    minimise_squares,
)
from tillcast.models.stationarity import with_differencing_order
from tillcast.operators.batches import series_udf
from tillcast.operators.decomposition import with_component_strengths
from tillcast.operators.series import get_series_keys

MAX_TOTAL_TERMS = 6
MAX_PARTIAL_AUTOCORRELATION = 0.995

# Initial (p, q, P, Q) orders for the stepwise search, and the moves added or subtracted to generate neighbours.
INITIAL_ORDERS = ((0, 0, 0, 0), (1, 0, 1, 0), (0, 1, 0, 1), (2, 2, 1, 1))
STEPWISE_MOVES = (
    (0, 0, 1, 0),
    (0, 0, 0, 1),
    (0, 0, 1, 1),
    (1, 0, 0, 0),
    (0, 1, 0, 0),
    (1, 1, 0, 0),
)

# ``ar`` and ``ma`` are the expanded lag polynomials starting at lag 0, including differencing. ``carried`` is
# the contribution of past values and errors to each forecast month.
STATE_TYPE = "struct<ar array<double>, ma array<double>, intercept double, sigma2 double, carried array<double>>"


class ArmaOrder(NamedTuple):
    """A seasonal ARMA order (p, q, P, Q), and whether the differenced series has a constant term."""

    terms: tuple[int, ...]
    constant: bool

    @property
    def free(self) -> list[bool]:
        """Mask of the likelihood parameters that are estimated for this order."""
        return [
            i < n_terms
            for n_terms, limit in zip(self.terms, MAX_TERMS)
            for i in range(limit)
        ] + [self.constant]

    def neighbours(self) -> Iterator[ArmaOrder]:
        """Yield the neighbouring orders for the stepwise search."""
        for move in STEPWISE_MOVES:
            for sign in (-1, 1):
                yield self._replace(
                    terms=tuple(
                        n_terms + sign * delta
                        for n_terms, delta in zip(self.terms, move)
                    )
                )
        yield self._replace(constant=not self.constant)

    def spec(self, diffs: int, seasonal_diffs: int) -> str:
        """Return the model name in standard ARIMA(p,d,q)(P,D,Q)[m] notation."""
        ar, ma, seasonal_ar, seasonal_ma = self.terms
        name = f"ARIMA({ar},{diffs},{ma})({seasonal_ar},{seasonal_diffs},{seasonal_ma})[{MONTHS_PER_YEAR}]"
        return f"{name} with constant" if self.constant else name


def fit(series: DataFrame) -> DataFrame:
    """Select the differencing and ARMA orders for each series, and fit the model by maximum likelihood."""
    adjusted_df = with_sql_columns(
        with_component_strengths(series),
        seasonal_diffs="int(is_seasonal)",
        adjusted=f"IF(is_seasonal, {differences('values', MONTHS_PER_YEAR)}, values)",
    )
    # The inline() generator stops the optimizer from fusing the decomposition UDF with the order search UDF.
    diff_orders_df = with_differencing_order(adjusted_df, "adjusted").selectExpr(
        *series.columns, "inline(array(struct(n_diffs, seasonal_diffs)))"
    )
    fit_udf = series_udf(
        fit_best_order,
        f"spec string, aicc double, resid_var double, residuals array<double>, arima {STATE_TYPE}",
    )
    fits_df = diff_orders_df.withColumn(
        "fit", fit_udf("values", "n_diffs", "seasonal_diffs")
    )
    return with_sql_columns(
        fits_df, fit="IF(fit.arima.sigma2 >= 0, fit, NULL)"
    ).selectExpr(
        *get_series_keys(series),
        "last_month AS origin",
        "fit.*",
        "IF(fit IS NULL, 'failed', 'ok') AS status",
    )


def _ar_filter_expr(inputs: str, offset: str = "0D") -> str:
    """Build an expression that zero-pads an array to ``steps``, adds ``offset`` and applies the AR filter."""
    feedback = array_sum(
        "transform(path, (value, at) -> value * coalesce(get(arima.ar, size(path) - at), 0D))"
    )
    next_value = f"{offset} + coalesce(get({inputs}, step), 0D) - {feedback}"
    return f"aggregate(sequence(0, steps - 1), {EMPTY_ARRAY}, (path, step) -> path || array({next_value}))"


FORECAST_EXPR = f"""zip_with(
    {_ar_filter_expr("arima.carried", "arima.intercept")},
    {cumulative_sum(f"transform({_ar_filter_expr('arima.ma')}, response -> response * response)")},
    (centre, spread) -> struct(centre AS mean, arima.sigma2 * spread AS variance))"""


def fit_best_order(observed: np.ndarray, diffs: int, seasonal_diffs: int) -> dict:
    """Difference each row of ``observed``, select its ARMA order and return the fit statistics and model state."""
    n_series, length = observed.shape
    diff_polynomial = np.array([[1.0], [-1.0]])
    diff_lags = [1] * diffs + [MONTHS_PER_YEAR] * seasonal_diffs

    def difference(columns: np.ndarray) -> np.ndarray:
        return reduce(
            lambda acc, lag: _apply_lag_polynomial(acc, diff_polynomial, lag),
            diff_lags,
            columns,
        )

    # The convolution tail is the contribution of the last observations to the differences of future months.
    values, tail = np.split(
        difference(observed.T)[sum(diff_lags) :], [length - sum(diff_lags)]
    )
    n_obs = len(values)
    scale = np.abs(values).max(axis=0)
    scale[scale == 0] = 1
    orders, params, costs = search_orders(
        values / scale, with_constant=len(diff_lags) <= 1
    )
    params[-1] *= scale

    ar, ma, seasonal_ar, seasonal_ma = build_lag_polynomials(params)
    ar = _apply_lag_polynomial(ar, seasonal_ar, MONTHS_PER_YEAR)
    ma = _apply_lag_polynomial(ma, seasonal_ma, MONTHS_PER_YEAR)
    full_ar = difference(ar)
    intercept = params[-1] * ar.sum(axis=0)
    predicted, variances = ArmaPredictor(n_obs + len(full_ar)).predict(values, params)
    errors = values - predicted[:n_obs]
    forecasts = predicted[n_obs:]
    forecasts[: len(tail)] -= tail
    n_params = np.array([sum(order.free) for order in orders])
    sigma2 = (errors**2 / variances[:n_obs]).sum(axis=0) / np.maximum(
        n_obs - n_params, 1
    )
    return {
        "spec": [order.spec(diffs, seasonal_diffs) for order in orders],
        "aicc": np.where(
            costs > PERFECT_FIT_THRESHOLD,
            _aicc(costs * scale**2, n_params, n_obs),
            np.nan,
        ),
        "resid_var": (errors**2).mean(axis=0),
        "residuals": np.hstack([np.full((n_series, length - n_obs), np.nan), errors.T]),
        "arima": {
            "ar": full_ar.T,
            "ma": ma.T,
            "intercept": intercept,
            "sigma2": np.where(np.isfinite(costs), sigma2, np.nan),
            "carried": (
                _apply_lag_polynomial(forecasts, ar, 1)[: len(forecasts)] - intercept
            ).T,
        },
    }


def search_orders(
    values: np.ndarray, with_constant: bool
) -> tuple[list[ArmaOrder], np.ndarray, np.ndarray]:
    """Run a stepwise order search for each column, moving to the best neighbour until the AICc stops improving.

    Returns the selected orders, their parameters (one column per series) and their scaled sums of squares.
    """
    length, n_series = values.shape

    def is_allowed(order: ArmaOrder) -> bool:
        in_bounds = all(
            0 <= n_terms <= limit for n_terms, limit in zip(order.terms, MAX_TERMS)
        )
        has_finite_aicc = sum(order.terms) + order.constant + 2 < length
        within_total_limit = sum(order.terms) <= (
            MAX_TOTAL_TERMS if has_finite_aicc else 0
        )
        return in_bounds and within_total_limit and order.constant <= with_constant

    initial_orders = [ArmaOrder(terms, with_constant) for terms in INITIAL_ORDERS]
    initial_orders = list(
        dict.fromkeys(
            filter(is_allowed, [*initial_orders, ArmaOrder(INITIAL_ORDERS[0], False)])
        )
    )
    orders = [None] * n_series
    best_params = np.zeros((n_series, sum(MAX_TERMS) + 1))
    scores, costs = np.full((2, n_series), np.inf)
    pending, visited = [
        (column, order) for column in range(n_series) for order in initial_orders
    ], set()
    while pending:
        visited.update(pending)
        columns = np.array([column for column, _ in pending])
        free = np.array([order.free for _, order in pending])
        trial_params, trial_costs = _estimate_parameters(
            values.take(columns, axis=1), best_params[columns], free
        )
        trial_scores = _aicc(
            np.maximum(trial_costs, PERFECT_FIT_THRESHOLD), free.sum(axis=1), length
        )
        trial_scores[~is_stable(trial_params.T)] = np.inf
        improved = {}
        for (column, order), params, cost, score in zip(
            pending, trial_params, trial_costs, trial_scores
        ):
            if score < scores[column] or orders[column] is None:
                orders[column], best_params[column], costs[column], scores[column] = (
                    order,
                    params,
                    cost,
                    score,
                )
                improved[column] = order
        candidates = (
            (column, neighbour)
            for column, order in improved.items()
            for neighbour in order.neighbours()
        )
        pending = [
            candidate
            for candidate in candidates
            if candidate not in visited and is_allowed(candidate[1])
        ]
    return orders, best_params.T.copy(), costs


def _estimate_parameters(
    values: np.ndarray, initial_params: np.ndarray, free: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Maximise each column's likelihood over its ``free`` parameters, warm-starting from the best fit so far."""
    # Each order uses only a few of the parameters, so pass just those and the mean to the minimiser.
    term_indices = np.argsort(~free[:, :-1], axis=1, kind="stable")[:, :MAX_TOTAL_TERMS]
    param_indices = np.column_stack([term_indices, np.full(len(term_indices), -1)])
    predictor = ArmaPredictor(len(values))
    upper = np.array([MAX_PARTIAL_AUTOCORRELATION] * MAX_TOTAL_TERMS + [np.inf])

    def unpack(problem_ids: np.ndarray, packed: np.ndarray) -> np.ndarray:
        params = np.zeros((free.shape[1], len(problem_ids)))
        np.put_along_axis(params, param_indices[problem_ids].T, packed, axis=0)
        return params

    def compute_residuals(problem_ids: np.ndarray, packed: np.ndarray) -> np.ndarray:
        return predictor.likelihood_residuals(
            values.take(problem_ids, axis=1), unpack(problem_ids, packed)
        )

    starts = (
        np.column_stack([initial_params[:, :-1], values.T.copy().mean(axis=1)]) * free
    )
    packed_starts, packed_free = (
        np.take_along_axis(array, param_indices, axis=1) for array in (starts, free)
    )
    solutions, costs = minimise_squares(
        compute_residuals, packed_starts, packed_free, -upper, upper
    )
    return unpack(np.arange(len(solutions)), solutions.T).T, costs


def _aicc(sum_of_squares: np.ndarray, n_params: np.ndarray, length: int) -> np.ndarray:
    return corrected_aic(
        length * (np.log(2 * np.pi * sum_of_squares / length) + 1), n_params, length
    )


def _apply_lag_polynomial(
    columns: np.ndarray, polynomial: np.ndarray, spacing: int
) -> np.ndarray:
    """Convolve each column with a lag polynomial whose terms are ``spacing`` months apart."""
    result = np.zeros(
        (len(columns) + spacing * (len(polynomial) - 1), columns.shape[1])
    )
    for degree, coefficient in enumerate(polynomial):
        result[degree * spacing :][: len(columns)] += coefficient * columns
    return result
