"""Naive and seasonal naive baselines, which repeat the last value or the latest value of the same calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns
from tillcast.functions.arrays import differences, mean_square
from tillcast.operators.series import get_series_keys

# The forecast variance grows by one residual variance with each repeated cycle.
PATH = """transform(sequence(0, steps - 1), step -> struct(
    naive.cycle[step % size(naive.cycle)] AS mean,
    (step div size(naive.cycle) + 1) * resid_var AS variance))"""


def fit(series: DataFrame, lag: int) -> DataFrame:
    """Store each series' last ``lag`` values (null where missing), with its differences at that lag as residuals."""
    return with_sql_columns(series, changes=differences("values", lag)).selectExpr(
        *get_series_keys(series),
        "last_month AS origin",
        "string(NULL) AS spec",
        "double(NULL) AS aicc",
        f"{mean_square('changes')} AS resid_var",
        f"IF(size(values) > 0, array_repeat(double(NULL), least(size(values), {lag})) || changes, NULL) AS residuals",
        "IF(size(values) > 0, 'ok', 'failed') AS status",
        f"struct(transform(sequence({lag}, 1), back -> get(values, size(values) - back)) AS cycle) AS naive",
    )
