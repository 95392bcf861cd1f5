"""Diagnostics, model fitting and forecasting jobs for both daily rates at every department hierarchy node."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import LEAF_KEYS
from tillcast.evaluation.accuracy import rolling_baseline_errors, score
from tillcast.evaluation.selection import DEFAULT_CUTOFF, HOLDOUT_MONTHS, training_end
from tillcast.models import quick
from tillcast.models.families import ALL_FAMILIES, describe_fits, fit_models, forecast
from tillcast.models.stationarity import with_differencing_order
from tillcast.operators.decomposition import with_component_strengths
from tillcast.operators.series import truncate_series
from tillcast.plans.inputs import load_node_series
from tillcast.sources.scratch import resolve_output_dir
from tillcast.sources.storage import table_path, write_table

SERIES_KEYS = ("level", *LEAF_KEYS, "measure")


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' seasonal and trend strength, and whether it needs seasonal differencing."""
    return with_component_strengths(load_node_series(spark, data_dir)).drop(
        "last_month", "values"
    )


def differencing_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for stationarity and return its non-seasonal differencing order."""
    return with_differencing_order(load_node_series(spark, data_dir)).drop(
        "last_month", "values"
    )


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series to year end by repeating its last value."""
    return forecast(fit_models(load_node_series(spark, data_dir), ["Naive"])).drop(
        "model"
    )


def forecast_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series to year end by repeating the latest value of each calendar month."""
    return forecast(
        fit_models(load_node_series(spark, data_dir), ["Seasonal_naive"])
    ).drop("model")


def forecast_ets(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each series' holdout months with an automatically selected exponential smoothing (ETS) model."""
    return _forecast_holdout(load_node_series(spark, data_dir), "ETS", cutoff)


def forecast_arima(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each series' holdout months using seasonal ARIMA with automatic order selection."""
    return _forecast_holdout(load_node_series(spark, data_dir), "ARIMA", cutoff)


def _forecast_holdout(series: DataFrame, family: str, cutoff: date | None) -> DataFrame:
    training_series = truncate_series(series, training_end(cutoff, "last_month"))
    forecasts = forecast(
        fit_models(training_series, [family]), HOLDOUT_MONTHS, keep=["spec", "status"]
    )
    return forecasts.select(*SERIES_KEYS, "month", "spec", "mean", "variance", "status")


def fit_model_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = ALL_FAMILIES,
) -> DataFrame:
    """Fit the given model families on the full history and write all state needed to forecast to ``model_fits``."""
    fits = fit_models(load_node_series(spark, data_dir), families)
    return describe_fits(
        write_table(
            fits, table_path(resolve_output_dir(spark, output_dir), "model_fits")
        )
    )


def forecast_stored_fits(spark: SparkSession, models_dir: str) -> DataFrame:
    """Forecast to year end from a saved ``model_fits`` table, without reading the history or refitting."""
    return forecast(spark.read.parquet(table_path(models_dir, "model_fits")), keep=())


def forecast_from_saved_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = ALL_FAMILIES,
) -> DataFrame:
    """Fit and save the given model families, then forecast to year end from the saved table."""
    output_dir = resolve_output_dir(spark, output_dir)
    fit_model_table(spark, data_dir, output_dir, families)
    return forecast_stored_fits(spark, output_dir)


def seasonal_smoothing_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast to year end with fixed-parameter damped Holt-Winters, as a fast refresh between model searches."""
    return forecast(
        quick.fit_seasonal_smoothing(load_node_series(spark, data_dir)), keep=()
    ).drop("variance")


def seasonal_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast to year end with an AR(1) model fitted by least squares to each series' year-over-year differences."""
    return quick.forecast_seasonal_autoregression(load_node_series(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both baselines from every possible cutoff, to show how their errors grow with the horizon."""
    errors = rolling_baseline_errors(load_node_series(spark, data_dir), HOLDOUT_MONTHS)
    return score(
        errors, [*SERIES_KEYS, "model", "h"], ["n_points", "bias", "rmse", "mape"]
    )
