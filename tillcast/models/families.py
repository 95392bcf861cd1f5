"""Fit model families to a series table and generate forecasts from the resulting model table.

A model table has one row per series and ``model``, with the fit's ``origin``, ``spec``, ``aicc``,
``resid_var``, ``residuals`` and ``status``, plus a state struct, so forecasting does not need the original series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns, key_hash, columns_except, union_all
from tillcast.functions.arrays import is_constant
from tillcast.functions.dates import MONTHS_PER_YEAR, months_to_year_end
from tillcast.models import arima, ets, naive
from tillcast.operators.series import get_series_keys
from tillcast.sources.scratch import materialise

# A model search over this many series takes about a minute, so tasks are cheap to retry if an executor is lost.
SERIES_PER_TASK = 4000

STEPS_TO_YEAR_END = months_to_year_end("origin")
FIT_COLUMNS = ("spec", "aicc", "resid_var", "residuals", "status")


@dataclass(frozen=True)
class ModelFamily:
    """The fitting and forecasting logic for a family of models.

    Attributes:
        fit: function that converts a series table into model table rows.
        state: name of the struct column that ``fit`` adds.
        path: SQL expression over the state struct and ``steps`` that returns an array of ``mean`` and ``variance``.
        searches: whether fitting runs a numerical search, which is far more expensive than reading a series.
    """

    fit: Callable[[DataFrame], DataFrame]
    state: str
    path: str
    searches: bool = False


# The slowest family comes first so that faster ones can use the cores it leaves idle.
FAMILIES = {
    "ARIMA": ModelFamily(arima.fit, "arima", arima.FORECAST_EXPR, searches=True),
    "ETS": ModelFamily(ets.fit, "ets", ets.PATH, searches=True),
    "Naive": ModelFamily(partial(naive.fit, lag=1), "naive", naive.PATH),
    "Seasonal_naive": ModelFamily(
        partial(naive.fit, lag=MONTHS_PER_YEAR), "naive", naive.PATH
    ),
}
ALL_FAMILIES = tuple(FAMILIES)
BASELINES = ("Naive", "Seasonal_naive")


def fit_models(
    series: DataFrame, families: Sequence[str] = ALL_FAMILIES, is_stored: bool = False
) -> DataFrame:
    """Fit the given model families to every series. A series that cannot be fitted gets the status 'failed'.

    Families that run a search read ``series`` more than once, so it is materialised first unless ``is_stored`` is set.
    """
    if not families or not set(families) <= set(FAMILIES):
        raise ValueError(
            f"Choose model families from {list(FAMILIES)}, not {list(families)}."
        )
    if any(FAMILIES[name].searches for name in families):
        series = _repartition_by_series(series if is_stored else materialise(series))
    return union_all(
        with_sql_columns(FAMILIES[name].fit(series), model=f"'{name}_base'")
        for name in dict.fromkeys(families)
    )


def describe_fits(fits_df: DataFrame) -> DataFrame:
    """Return the model table without its origin and state columns."""
    return fits_df.select(*_key_columns(fits_df, "origin"), *FIT_COLUMNS)


def forecast(
    fits_df: DataFrame,
    steps: int | str = STEPS_TO_YEAR_END,
    keep: Sequence[str] = ("resid_var",),
) -> DataFrame:
    """Forecast ``steps`` months (an integer or SQL expression) ahead of each fit's origin.

    Returns one row per fit and ``month``, with the horizon ``h``, the ``mean`` and ``variance`` of the normal
    forecast distribution, and the fit columns listed in ``keep``. Failed fits produce rows with null forecasts.
    """
    forecast_exprs = {
        family.state: family.path
        for family in FAMILIES.values()
        if family.state in fits_df.columns
    }
    cases = " ".join(
        f"WHEN {state} IS NOT NULL THEN {expr}"
        for state, expr in forecast_exprs.items()
    )
    null_forecast = (
        "array_repeat(struct(double(NULL) AS mean, double(NULL) AS variance), steps)"
    )
    horizon_df = with_sql_columns(fits_df, steps=str(steps)).filter("steps > 0")
    return horizon_df.selectExpr(
        "*", f"posexplode(CASE {cases} ELSE {null_forecast} END) AS (place, point)"
    ).selectExpr(
        *_key_columns(fits_df, "origin"),
        "add_months(origin, place + 1) AS month",
        "place + 1 AS h",
        "point.*",
        *keep,
    )


def _key_columns(fits_df: DataFrame, *excluded: str) -> list[str]:
    return columns_except(
        fits_df,
        *excluded,
        *FIT_COLUMNS,
        *(family.state for family in FAMILIES.values()),
    )


def _repartition_by_series(materialised_df: DataFrame) -> DataFrame:
    """Repartition based on the series count. Sizing partitions by bytes would run a long search on a single core.

    Hashing on the values co-locates identical series, such as a hierarchy node and its only child, so they are searched
    once. Constant series need no search and can be very numerous, so they are partitioned by key to avoid skew.
    """
    n_cores = materialised_df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = max(ceil(materialised_df.count() / SERIES_PER_TASK / n_cores), 1)
    partition_key = f"IF({is_constant('values')}, {key_hash(get_series_keys(materialised_df))}, xxhash64(values))"
    return materialised_df.repartition(tasks_per_core * n_cores, F.expr(partition_key))
