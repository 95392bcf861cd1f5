"""Prediction intervals, and the report that converts per-working-day forecasts to monthly amounts."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, aggregate_by
from tillcast.functions.numbers import clip_negative, round_to_bigint
from tillcast.operators.workdays import WorkCalendar, with_working_days

CONFIDENCE_LEVELS = (50, 60, 70, 80, 90)

# The report's column prefix for each measure.
REPORT_PREFIXES = {"daily_sales": "sales_", "daily_qty": "qty_"}


def bounds(level: int, prefix: str = "") -> tuple[str, str]:
    """Return SQL expressions for the central ``level`` percent normal interval, given ``mean`` and ``variance``."""
    margin = f"{NormalDist().inv_cdf(0.5 + level / 200)!r}D * sqrt({prefix}variance)"
    return f"({prefix}mean - {margin})", f"({prefix}mean + {margin})"


def interval_columns(
    levels: Sequence[int] = CONFIDENCE_LEVELS, prefix: str = ""
) -> dict[str, str]:
    """Return SQL expressions for ``conf_int_<level>_lower`` and ``conf_int_<level>_upper``."""
    return {
        f"{prefix}conf_int_{level}_{side}": bound
        for level in levels
        for side, bound in zip(("lower", "upper"), bounds(level, prefix))
    }


def amount_columns(
    levels: Sequence[int] = CONFIDENCE_LEVELS, prefix: str = ""
) -> dict[str, str]:
    """Return SQL expressions for the mean and bounds times ``days``, as integers. Only the bounds are clipped at 0."""
    scaled_bounds = {
        name: round_to_bigint(clip_negative(f"{bound} * days"))
        for name, bound in interval_columns(levels, prefix).items()
    }
    return {f"{prefix}amount": round_to_bigint(f"{prefix}mean * days"), **scaled_bounds}


def report_columns(levels: Sequence[int] = CONFIDENCE_LEVELS) -> dict[str, str]:
    """Return SQL expressions for the amounts and bounds of both measures, in report order."""
    return {
        name: expr
        for prefix in REPORT_PREFIXES.values()
        for name, expr in amount_columns(levels, prefix).items()
    }


def build_wide_report(
    forecasts: DataFrame, keys: Sequence[str], calendar: WorkCalendar
) -> DataFrame:
    """Pivot forecasts to one row per key and ``key_date``, with monthly revenue, monthly units and their intervals.

    ``forecasts`` must have at most one row per key, measure and month. Months with only a units forecast are dropped.
    """
    pivot_exprs = {
        f"{prefix}{name}": f"max(IF(measure = '{measure}', {name}, NULL))"
        for measure, prefix in REPORT_PREFIXES.items()
        for name in ("mean", "variance")
    }
    pivoted = aggregate_by(
        forecasts,
        [*keys, "month"],
        **pivot_exprs,
        has_sales="bool_or(measure = 'daily_sales')",
    )
    amounts = with_sql_columns(
        with_working_days(pivoted.filter("has_sales"), calendar), **report_columns()
    )
    return amounts.selectExpr(*keys, "month AS key_date", *report_columns())
