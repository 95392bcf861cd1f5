"""Incremental archive of forecasts to year end, with one snapshot per month close."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import LEAF_KEYS, RATES
from tillcast.frames import with_sql_columns
from tillcast.functions.dates import date_literal
from tillcast.models.families import fit_models, forecast
from tillcast.operators.panel import MonthSpan
from tillcast.operators.series import to_series
from tillcast.sources import files
from tillcast.sources.scratch import resolve_output_dir
from tillcast.sources.storage import PartitionedTable, replace_output, table_path
from tillcast.sources.tables import read_table

_FORECAST_KEYS = [*LEAF_KEYS, "measure", "month"]


def monthly_forecast_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origin: date | None = None,
) -> DataFrame:
    """Write a ``forecast_archive`` partition per month close of the latest year, with the change from the prior close.

    Partitions completed by an earlier run are skipped. Pass ``origin`` to recompute and overwrite only that partition.
    """
    rates = read_table(spark, data_dir, "dept_rates")
    span = MonthSpan.of(rates)
    path = table_path(resolve_output_dir(spark, output_dir), "forecast_archive")
    schema_template = _forecast_at(rates, span).selectExpr(
        "month AS origin", "*", "mean AS mean_change"
    )
    archive = PartitionedTable.like(schema_template, path, "origin")
    for close_month in [origin] if origin else _get_close_months(span):
        partition_path = f"{path}/origin={close_month.isoformat()}"
        if origin or not files.is_complete(spark, partition_path):
            current = _forecast_at(rates, MonthSpan(span.first, close_month))
            replace_output(
                _with_mean_change(current, archive, close_month), partition_path
            )
    return archive.read()


def _get_close_months(span: MonthSpan) -> list[date]:
    """Return the months in the span's last year, excluding December, which leaves nothing to forecast."""
    if span.last is None:
        return []
    months = (span.last.replace(month=month_number) for month_number in range(1, 12))
    return [month for month in months if span.first <= month <= span.last]


def _forecast_at(rates: DataFrame, history_span: MonthSpan) -> DataFrame:
    series = to_series(
        rates.filter(history_span.holds("month")), LEAF_KEYS, RATES, history_span
    )
    return forecast(fit_models(series, ["Naive"])).select(
        *_FORECAST_KEYS, "mean", "variance"
    )


def _with_mean_change(
    current: DataFrame, archive: PartitionedTable, close_month: date
) -> DataFrame:
    previous = archive.read().filter(
        f"origin = add_months({date_literal(close_month)}, -1)"
    )
    joined = current.join(
        previous.selectExpr(*_FORECAST_KEYS, "mean AS previous_mean"),
        _FORECAST_KEYS,
        "left",
    )
    return with_sql_columns(joined, mean_change="mean - previous_mean").drop(
        "previous_mean"
    )
