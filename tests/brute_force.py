"""Brute-force reference implementations of the numerical methods, for a single series or group."""

import numpy as np

from tillcast.columns import AGGREGATED


def stl_decompose(observed, window=61):
    """Return the seasonal and trend components after 16 iterations of monthly means, LOESS and bisquare weighting."""
    length = len(observed)
    time = np.arange(length)
    trend, weights = np.zeros(length), np.ones(length)
    for _ in range(16):
        detrended = observed - trend
        monthly_weights = [
            weights[month::12] if weights[month::12].any() else None
            for month in range(12)
        ]
        means = np.array(
            [
                np.average(detrended[month::12], weights=monthly_weights[month])
                for month in range(12)
            ]
        )
        season = (means - means.mean())[time % 12]
        for t in time:
            distance = np.abs(time - t)
            bandwidth = (
                np.sort(distance)[min(window, length) - 1]
                + max(window - length, 0) // 2
            )
            sqrt_weights = np.sqrt(
                weights * np.clip(1 - (distance / bandwidth) ** 3, 0, None) ** 3
            )
            design = np.column_stack([sqrt_weights, sqrt_weights * (time - t)])
            trend[t] = np.linalg.lstsq(design, sqrt_weights * (observed - season))[0][0]
        abs_residuals = np.abs(observed - season - trend)
        weights = (
            np.clip(
                1 - (abs_residuals / max(6 * np.median(abs_residuals), 1e-9)) ** 2,
                0,
                None,
            )
            ** 2
        )
    return season, trend


def outlier_bounds_and_directions(remainder):
    """Return the IQR bounds of the remainder and each month's outlier direction (-1, 0 or 1)."""
    q1, q3 = np.quantile(remainder, [0.25, 0.75])
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    outlier_indices = [
        i
        for i, value in enumerate(remainder)
        if not lower - 5e-7 <= value <= upper + 5e-7
    ]
    directions = np.zeros(len(remainder), int)
    for i in sorted(
        outlier_indices, key=lambda j: -abs(remainder[j] - (lower + upper) / 2)
    )[: len(remainder) // 5]:
        directions[i] = 1 if remainder[i] > upper else -1
    return lower, upper, directions


def summing_matrix(nodes, keys):
    """Build the summing matrix from a pandas DataFrame of nodes, with one row per node and one column per leaf."""
    labels = nodes[keys].to_numpy()
    leaves = labels[(labels != AGGREGATED).all(axis=1)]
    return (
        ((labels[:, None] == AGGREGATED) | (labels[:, None] == leaves[None]))
        .all(axis=2)
        .astype(float)
    )


def reconcile(nodes, keys, method):
    """Return the reconciled means and variances of one group, using the dense projection matrix."""
    s_matrix = summing_matrix(nodes, keys)
    mean = nodes["mean"].to_numpy()
    variance = nodes["variance"].to_numpy()
    if method == "bu":
        is_leaf = (nodes[keys] != AGGREGATED).all(axis=1).to_numpy()
        return [
            np.where(s_matrix > 0, values[is_leaf], 0).sum(axis=1)
            for values in (mean, variance)
        ]
    weights = (
        np.maximum(nodes["resid_var"].to_numpy(), 0.01)
        if method == "mint"
        else np.ones(len(nodes))
    )
    if np.isnan(mean + weights).any():
        return np.full((2, len(nodes)), np.nan)
    sqrt_weights = np.sqrt(weights)
    basis, _ = np.linalg.qr(s_matrix / sqrt_weights[:, None])
    projection = (basis * sqrt_weights[:, None]) @ (basis.T / sqrt_weights)
    return projection @ mean, projection**2 @ variance


def non_negative_least_squares(nodes, keys, method):
    """Solve for one group's non-negative leaf values with the Lawson-Hanson active-set method."""
    sqrt_weights = np.sqrt(
        np.maximum(nodes["resid_var"].to_numpy(), 0.01)
        if method == "mint"
        else np.ones(len(nodes))
    )
    design = summing_matrix(nodes, keys) / sqrt_weights[:, None]
    target = nodes["mean"].to_numpy() / sqrt_weights
    leaves = np.zeros(design.shape[1])
    if np.isnan(target).any():
        return leaves + np.nan
    while True:
        coord_steps = np.where(
            leaves > 0,
            0,
            design.T @ (target - design @ leaves) / np.square(design).sum(axis=0),
        )
        if coord_steps.max(initial=0) < 1e-10:
            return leaves
        is_free = (leaves > 0) | (np.arange(len(leaves)) == coord_steps.argmax())
        while True:
            candidate = np.zeros(len(leaves))
            candidate[is_free] = np.linalg.lstsq(design[:, is_free], target)[0]
            if (candidate >= 0).all():
                break
            step_limits = np.where(
                candidate < 0, leaves / np.maximum(leaves - candidate, 1e-300), np.inf
            )
            leaves += step_limits.min() * (candidate - leaves)
            is_free[step_limits.argmin()] = False
        leaves = candidate


def accuracy_metrics(actual, forecast, training):
    """Return the RMSE, MASE and MAPE of one series on its holdout set."""
    errors = np.where(np.abs(actual - forecast) < 1e-6, 0, actual - forecast)
    scale = np.abs(training[12:] - training[:-12]).mean()
    relative_errors = [
        abs(error / value) if value else np.inf
        for error, value in zip(errors, actual)
        if error or value
    ]
    return (
        np.sqrt(np.mean(errors**2)),
        np.abs(errors).mean() / scale if scale else np.nan,
        100 * np.mean(relative_errors) if relative_errors else np.nan,
    )


def arma_covariances(ar, ma, length):
    """Return the covariance matrix of an ARMA process with unit-variance errors, using a long impulse response."""
    response = np.zeros(4000)
    response[: len(ma)] = ma
    for lag in range(1, len(response)):
        lagged = response[:lag][::-1][: len(ar) - 1]
        response[lag] -= lagged @ ar[1 : len(lagged) + 1]
    autocovariances = np.array(
        [response[lag:] @ response[: len(response) - lag] for lag in range(length)]
    )
    return autocovariances[
        np.abs(np.subtract.outer(np.arange(length), np.arange(length)))
    ]


def simulate_ets(state, horizon, n_paths, rng):
    """Simulate future sample paths from a fitted exponential smoothing model, with one row per forecast step."""
    level = np.full(n_paths, state.level)
    slope = np.full(n_paths, state.slope)
    season = list(state.season)
    values = []
    for _ in range(horizon):
        slope, seasonal = state.phi * slope, season.pop(0)
        base = level + slope
        expected = base * seasonal if state.relative_season else base + seasonal
        error = rng.normal(0, np.sqrt(state.sigma2), n_paths) * (
            expected if state.relative_error else 1
        )
        level_error, season_error = (
            (error / seasonal, error / base)
            if state.relative_season
            else (error, error)
        )
        level = base + state.alpha * level_error
        slope = slope + state.beta * level_error
        season.append(seasonal + state.gamma * season_error)
        values.append(expected + error)
    return np.array(values)
