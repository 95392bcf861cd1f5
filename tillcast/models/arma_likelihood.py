"""Gaussian likelihood of stationary seasonal ARMA models, vectorised over columns of parameters.

Each lag polynomial is parameterised by its partial autocorrelations. Constraining them to (-1, 1) guarantees
stationarity and invertibility. A trailing zero omits a term, so models of different orders can share a batch.
"""

from __future__ import annotations

import math

import numpy as np

from tillcast.functions.dates import MONTHS_PER_YEAR

# Maximum number of terms and lag spacing in months for the AR, MA, seasonal AR and seasonal MA polynomials.
# Parameter vectors follow the same order, with the series mean as the last element.
MAX_TERMS = (5, 5, 2, 2)
LAG_SPACINGS = (1, 1, MONTHS_PER_YEAR, MONTHS_PER_YEAR)

# Roots with a smaller modulus are too close to the unit circle and make forecasts unstable.
MIN_ROOT_MODULUS = 1.01

# Autocovariances are integrated from the spectral density, using this many more frequencies than requested lags.
EXTRA_FREQUENCIES = 192

# Number of models whose spectra are computed per chunk. A chunk fits in the CPU cache, and its fixed shape makes
# rounding in the matrix products independent of the rest of the batch.
SPECTRA_PER_CHUNK = 96

_DOUBLES_PER_CACHE_LINE = 8


def build_lag_polynomials(params: np.ndarray) -> list[np.ndarray]:
    """Convert partial autocorrelations to the coefficients of the four lag polynomials, each starting with 1."""
    polynomials = []
    for pacfs in np.split(params[:-1], np.cumsum(MAX_TERMS)[:-1]):
        polynomial = np.vstack([np.ones(params.shape[1]), np.zeros_like(pacfs)])
        for degree, pacf in enumerate(pacfs, start=1):
            polynomial[1 : degree + 1] -= pacf * polynomial[degree - 1 :: -1]
        polynomials.append(polynomial)
    return polynomials


def is_stable(params: np.ndarray) -> np.ndarray:
    """Check that all roots of each model have a modulus above :data:`MIN_ROOT_MODULUS` (Schur-Cohn test)."""
    stable = np.ones(params.shape[1], bool)
    for polynomial, spacing in zip(build_lag_polynomials(params), LAG_SPACINGS):
        coeffs = (
            polynomial
            * MIN_ROOT_MODULUS ** (spacing * np.arange(len(polynomial)))[:, None]
        )
        while len(coeffs) > 1:
            stable &= np.abs(coeffs[-1]) < 1
            coeffs = (coeffs - coeffs[-1] * coeffs[::-1])[:-1] / (1 - coeffs[-1] ** 2)
    return stable


class ArmaPredictor:
    """Best linear predictor for the first ``length`` values of a batch of ARMA processes."""

    def __init__(self, length: int):
        n_freqs = length + EXTRA_FREQUENCIES
        frequencies = np.pi * (np.arange(n_freqs) + 0.5) / n_freqs
        self._to_lags = np.cos(np.outer(frequencies, np.arange(length))) / n_freqs
        self._waves = [
            np.vstack(
                [
                    np.ones(n_freqs),
                    2
                    * np.cos(
                        np.outer(spacing * np.arange(1, n_terms + 1), frequencies)
                    ),
                ]
            )
            for n_terms, spacing in zip(MAX_TERMS, LAG_SPACINGS)
        ]

    def predict(
        self, values: np.ndarray, params: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute one-step-ahead predictions and their relative variances with the Durbin-Levinson recursion.

        Predictions past the end of ``values`` are multi-step forecasts conditioned on all observed values.
        """
        covariances = self._autocovariances(params)
        mean = params[-1]
        weights, centred, predicted, variances, scratch = _empty_aligned(
            5, *covariances.shape
        )
        centred[:], predicted[0], variances[0] = 0, 0, covariances[0]
        np.subtract(values, mean, out=centred[: len(values), : len(mean)])
        for month in range(1, len(covariances)):
            prev_weights = weights[: month - 1]
            pacf = weights[month - 1]
            explained = np.einsum(
                "ij,ij->j", prev_weights, covariances[month - 1 : 0 : -1]
            )
            np.divide(covariances[month] - explained, variances[month - 1], out=pacf)
            prev_weights -= np.multiply(
                pacf, prev_weights[::-1], out=scratch[: month - 1]
            )
            np.multiply(variances[month - 1], 1 - pacf * pacf, out=variances[month])
            np.einsum(
                "ij,ij->j",
                weights[:month],
                centred[month - 1 :: -1],
                out=predicted[month],
            )
            if month >= len(values):
                centred[month] = predicted[month]
        return predicted[:, : len(mean)] + mean, variances[:, : len(mean)]

    def likelihood_residuals(
        self, values: np.ndarray, params: np.ndarray
    ) -> np.ndarray:
        """Return prediction errors scaled so that minimising their sum of squares maximises the likelihood."""
        predicted, variances = self.predict(values, params)
        return (values - predicted) * np.sqrt(
            np.exp(np.log(variances).mean(axis=0)) / variances
        )

    def _autocovariances(self, params: np.ndarray) -> np.ndarray:
        """Return one column of autocovariances per model, padded with white-noise models to whole cache lines."""
        n_models = params.shape[1]
        padded_params = np.pad(params, ((0, 0), (0, -n_models % SPECTRA_PER_CHUNK)))
        autocorrs = [
            _autocorrelate(polynomial)
            for polynomial in build_lag_polynomials(padded_params)
        ]
        covariances = np.empty((len(autocorrs[0]), self._to_lags.shape[1]))
        ar, ma, seasonal_factor = _empty_aligned(
            3, SPECTRA_PER_CHUNK, len(self._to_lags)
        )
        for start in range(0, n_models, SPECTRA_PER_CHUNK):
            chunk = slice(start, start + SPECTRA_PER_CHUNK)
            for spectrum, nonseasonal, seasonal in ((ar, 0, 2), (ma, 1, 3)):
                np.matmul(
                    autocorrs[nonseasonal][chunk],
                    self._waves[nonseasonal],
                    out=spectrum,
                )
                spectrum *= np.matmul(
                    autocorrs[seasonal][chunk],
                    self._waves[seasonal],
                    out=seasonal_factor,
                )
            np.matmul(np.divide(ma, ar, out=ma), self._to_lags, out=covariances[chunk])
        aligned = _empty_aligned(
            covariances.shape[1], n_models + -n_models % _DOUBLES_PER_CACHE_LINE
        )
        aligned[:] = covariances[: aligned.shape[1]].T
        return aligned


def _empty_aligned(*shape: int) -> np.ndarray:
    """Allocate an uninitialised, cache-line-aligned array. SIMD instructions spanning two lines run at half speed."""
    buffer = np.empty(math.prod(shape) + _DOUBLES_PER_CACHE_LINE)
    return buffer[-buffer.ctypes.data // buffer.itemsize % _DOUBLES_PER_CACHE_LINE :][
        : math.prod(shape)
    ].reshape(shape)


def _autocorrelate(polynomial: np.ndarray) -> np.ndarray:
    """Return the unnormalised autocorrelation of each column's coefficients at lags 0, 1, 2, ... as a row."""
    size = len(polynomial)
    return np.column_stack(
        [
            np.einsum("ij,ij->j", polynomial[lag:], polynomial[: size - lag])
            for lag in range(size)
        ]
    )
