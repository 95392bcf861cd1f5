"""The KPSS test for level stationarity (Kwiatkowski et al., 1992), used to select the differencing order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns
from tillcast.functions.arrays import (
    array_sum,
    mean_centre,
    differences,
    dot,
    drop_first,
    is_constant,
    let,
    cumulative_sum,
)

# Critical value at the 5% significance level.
KPSS_CRITICAL_VALUE = 0.463


def kpss_statistic(values: str) -> str:
    """Return a SQL expression for an array's KPSS statistic; null if it is constant or has fewer than three values."""
    weighted_autocovariance = f"IF(lag = 0, 1, 2) * (1 - lag / (lags + 1)) * {dot('deviations', drop_first('deviations', 'lag'))}"
    scaled_long_run_variance = array_sum(
        f"transform(sequence(0, lags), lag -> {weighted_autocovariance})"
    )
    statistic = let(
        f"try_divide({dot('walk', 'walk')}, size(sample) * {scaled_long_run_variance})",
        deviations=mean_centre("sample"),
        walk=cumulative_sum("deviations"),
        lags="int(4 * pow(size(sample) / 100, 0.25))",
    )
    return let(
        f"IF(size(sample) < 3 OR {is_constant('sample')}, NULL, {statistic})",
        sample=values,
    )


def with_differencing_order(series: DataFrame, values: str = "values") -> DataFrame:
    """Add the KPSS statistics of an array column and its first differences, and the order ``n_diffs`` (0, 1 or 2)."""
    with_kpss = with_sql_columns(
        series,
        kpss_level=kpss_statistic(values),
        kpss_diff=kpss_statistic(differences(values)),
    )
    return with_sql_columns(
        with_kpss,
        n_diffs=f"IF(kpss_level > {KPSS_CRITICAL_VALUE}, IF(kpss_diff > {KPSS_CRITICAL_VALUE}, 2, 1), 0)",
    )
