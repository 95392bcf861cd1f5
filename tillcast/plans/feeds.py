"""Streaming jobs that read stored feeds in micro-batches until all available data is processed.

Rerunning a job with the same output directory resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators.corrections import CELL_KEYS
from tillcast.sources.scratch import resolve_output_dir
from tillcast.sources.tables import read_table
from tillcast.streaming import rates, units
from tillcast.streaming.feeds import DEFAULT_BATCHES, read_table_as_stream


def stream_latest_units(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the latest units per item, store and day, handling corrections, redeliveries and late reports."""
    output_dir = resolve_output_dir(spark, output_dir)
    reports = read_table_as_stream(spark, data_dir, "unit_reports", output_dir, batches)
    latest = units.update_latest_units(
        reports, read_table(spark, data_dir, "day_calendar"), output_dir
    )
    return latest.select(*CELL_KEYS, "date", "qty_sold", "report_id")


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain month-to-date units and revenue per leaf as daily reports arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    return units.update_monthly_totals(
        read_table_as_stream(spark, data_dir, "unit_reports", output_dir, batches),
        read_table(spark, data_dir, "day_calendar"),
        read_table(spark, data_dir, "sell_prices"),
        output_dir,
    )


def stream_report_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count redelivered, invalid, late and on-time reports per store and arrival date."""
    output_dir = resolve_output_dir(spark, output_dir)
    reports = read_table_as_stream(spark, data_dir, "unit_reports", output_dir, batches)
    return units.update_intake_counts(
        reports, read_table(spark, data_dir, "day_calendar"), output_dir
    )


def stream_revenue_with_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain weekly revenue per leaf from two streams: unit reports and price revisions."""
    output_dir = resolve_output_dir(spark, output_dir)
    return units.update_weekly_revenue(
        read_table_as_stream(spark, data_dir, "unit_reports", output_dir, batches),
        read_table_as_stream(spark, data_dir, "price_revisions", output_dir, batches),
        read_table(spark, data_dir, "day_calendar"),
        read_table(spark, data_dir, "sell_prices"),
        output_dir,
    )


def stream_interval_breaches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Emit an alert when an incoming monthly rate falls outside a filed forecast's 90% prediction interval."""
    output_dir = resolve_output_dir(spark, output_dir)
    rate_stream = read_table_as_stream(
        spark, data_dir, "dept_rates", output_dir, batches
    )
    return rates.append_breach_alerts(
        rate_stream, read_table(spark, data_dir, "filed_forecasts"), output_dir
    )


def stream_naive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each leaf's naive forecast for next month as monthly rates arrive, possibly out of order."""
    output_dir = resolve_output_dir(spark, output_dir)
    return rates.update_naive_forecasts(
        read_table_as_stream(spark, data_dir, "dept_rates", output_dir, batches),
        output_dir,
    )
