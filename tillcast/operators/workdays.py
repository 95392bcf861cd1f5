"""Working-day calendars and per-working-day rates, which make months of different lengths comparable."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.frames import with_sql_columns, aggregate_by
from tillcast.functions.dates import (
    date_literal,
    is_holiday,
    is_weekday,
    weekdays_in_month,
    working_days_in_month,
)
from tillcast.functions.numbers import rounded_quotient
from tillcast.operators.panel import MonthSpan


@dataclass(frozen=True)
class WorkCalendar:
    """The source of monthly working-day counts. Falls back to the built-in rule if neither table is set.

    Attributes:
        holidays: a table whose ``date`` column overrides the built-in holidays in all months.
        counts: precomputed ``days`` per ``month``, used for the months it covers when ``holidays`` is not set.
    """

    holidays: DataFrame | None = None
    counts: DataFrame | None = None


def build_date_spine(
    spark: SparkSession, span: MonthSpan, holidays: DataFrame | None = None
) -> DataFrame:
    """Build a date spine with one row per date from the span's first month through 31 December of its last year.

    ``holidays``, a table with a ``date`` column, overrides the built-in holiday rule.
    """
    num_days = (date(span.last.year, 12, 31) - span.first).days + 1 if span.last else 0
    days = spark.range(num_days, numPartitions=1).selectExpr(
        f"date_add({date_literal(span.first)}, int(id)) AS date"
    )
    if holidays is None:
        days = with_sql_columns(days, is_holiday=is_holiday("date"))
    else:
        holiday_dates = holidays.selectExpr("date", "true AS is_holiday").distinct()
        days = days.join(holiday_dates, "date", "left").fillna({"is_holiday": False})
    return days.selectExpr(
        "date",
        "trunc(date, 'month') AS month",
        "date_format(date, 'EEEE') AS weekday",
        "is_holiday",
        f"{is_weekday('date')} AND NOT is_holiday AS is_working_day",
    )


def count_working_days(spine: DataFrame) -> DataFrame:
    """Count the working ``days`` in each ``month`` of a date spine."""
    return aggregate_by(spine, ["month"], days="count_if(is_working_day)")


def with_working_days(panel: DataFrame, calendar: WorkCalendar) -> DataFrame:
    """Add ``days``, the number of working days in each row's month."""
    df = panel
    days_expr = working_days_in_month("month")
    if calendar.holidays is not None:
        weekday_holidays = with_sql_columns(
            calendar.holidays.filter(is_weekday("date")), month="trunc(date, 'month')"
        )
        df = panel.join(
            _broadcast_monthly(
                aggregate_by(
                    weekday_holidays, ["month"], days_off="count(DISTINCT date)"
                )
            ),
            "month",
            "left",
        )
        days_expr = f"{weekdays_in_month('month')} - coalesce(days_off, 0)"
    elif calendar.counts is not None:
        df = panel.join(_broadcast_monthly(calendar.counts), "month", "left")
        days_expr = f"coalesce(days, {days_expr})"
    return df.selectExpr(*panel.columns, f"{days_expr} AS days")


def _broadcast_monthly(df: DataFrame) -> DataFrame:
    """Broadcast a table with one row per month: its size is bounded by the calendar, and a shuffle by month would be heavily skewed."""
    return df.hint("broadcast")


def with_daily_rates(
    totals: DataFrame, calendar: WorkCalendar, rounded: bool = True
) -> DataFrame:
    """Add ``days`` and the per-working-day rates of the monthly totals, rounded half to even by default."""

    def rate_expr(total_col: str) -> str:
        return (
            rounded_quotient(total_col, "days")
            if rounded
            else f"try_divide(double({total_col}), days)"
        )

    return with_sql_columns(
        with_working_days(totals, calendar),
        daily_sales=rate_expr("sales_amount"),
        daily_qty=rate_expr("qty_sold"),
    )


def divide_by_working_days(
    series: DataFrame, span: MonthSpan, calendar: WorkCalendar
) -> DataFrame:
    """Divide each value of a series table over ``span`` by its month's working days, without rounding."""
    months = with_working_days(
        series.sparkSession.sql(f"SELECT explode({span.months}) AS month"), calendar
    )
    divisors = f"array({', '.join(str(days) for _, days in sorted(months.collect()))})"
    return with_sql_columns(
        series, values=f"zip_with(values, {divisors}, (total, days) -> total / days)"
    )


def count_open_days(
    stores: DataFrame, closures: DataFrame, spine: DataFrame
) -> DataFrame:
    """Count the closed and open working days per store and month of a date spine."""
    workday_closures = closures.join(
        spine.filter("is_working_day").selectExpr("date AS closed_on", "month"),
        "closed_on",
    )
    closed_counts = aggregate_by(
        workday_closures, ["store_id", "month"], closed_days="count(DISTINCT closed_on)"
    )
    store_months = with_sql_columns(
        stores.select("store_id").distinct(),
        month=f"explode({MonthSpan.of(spine).months})",
    )
    joined = store_months.join(closed_counts, ["store_id", "month"], "left").fillna(
        {"closed_days": 0}
    )
    calendar = WorkCalendar(counts=count_working_days(spine))
    return with_sql_columns(
        with_working_days(joined, calendar), days="days - closed_days"
    )
