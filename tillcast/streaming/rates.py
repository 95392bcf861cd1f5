"""Streaming jobs over the monthly rates feed. Each processes all available data and returns its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillcast.columns import LEAF_KEYS, RATES
from tillcast.evaluation.markets import find_interval_breaches
from tillcast.frames import with_sql_columns, newest, aggregate_by
from tillcast.models.families import fit_models, forecast
from tillcast.operators.corrections import matching
from tillcast.operators.panel import fill_months_expr
from tillcast.operators.series import stack_measures
from tillcast.sources.scratch import cached
from tillcast.streaming.feeds import process_available_batches
from tillcast.streaming.logs import open_change_log


def append_breach_alerts(
    rates_df: DataFrame, filed_df: DataFrame, output_dir: str
) -> DataFrame:
    """Append to ``interval_breaches``, exactly once, each filed forecast whose interval excludes an incoming rate."""
    alerts_log = open_change_log(
        find_interval_breaches(rates_df, filed_df),
        f"{output_dir}/interval_breaches",
        lambda df: df,
        "month",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts_log.append(
                find_interval_breaches(
                    batch_df, matching(filed_df, batch_df, ["month", *LEAF_KEYS])
                ),
                batch_id,
            )

    return process_available_batches(rates_df, process_batch, alerts_log)


def update_naive_forecasts(rates_df: DataFrame, output_dir: str) -> DataFrame:
    """Update ``naive_forecasts`` with each leaf's one-month-ahead forecast.

    The streaming state holds each leaf's full monthly history, so late-arriving months are ordered correctly.
    Each micro-batch writes new forecasts only for the leaves it contains.
    """
    fields = {"month": "date", **dict.fromkeys(RATES, "bigint")}
    history_df = aggregate_by(
        rates_df,
        LEAF_KEYS,
        present=f"collect_set(struct({', '.join(fields)}))",
        last_month="max(month)",
    )
    dense_df = with_sql_columns(
        history_df, dense=f"sort_array({fill_months_expr(fields, ['0'] * len(RATES))})"
    )
    arrays_df = dense_df.selectExpr(
        *LEAF_KEYS, "last_month", *(f"dense.{name}" for name in RATES)
    )
    series_df = stack_measures(arrays_df, RATES, "last_month")
    forecasts_df = forecast(
        fit_models(with_sql_columns(series_df, n_months="size(values)"), ["Naive"]),
        steps=1,
    ).select(*LEAF_KEYS, "measure", "month", "n_months", "mean", "variance")
    keep_latest = partial(newest, keys=[*LEAF_KEYS, "measure"], order_by=["batch"])
    forecasts_log = open_change_log(
        with_sql_columns(forecasts_df, batch="0L"),
        f"{output_dir}/naive_forecasts",
        keep_latest,
        "month",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        forecasts_log.append(with_sql_columns(batch_df, batch=f"{batch_id}L"), batch_id)

    return process_available_batches(forecasts_df, process_batch, forecasts_log).drop(
        "batch"
    )
