"""Evaluation of forecasts filed by external teams.

Each market is a group of stores whose aggregates include only that market's leaves.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillcast.columns import LEAF_KEYS, RATES
from tillcast.evaluation.accuracy import score, with_errors
from tillcast.evaluation.selection import select_best_model, training_end
from tillcast.frames import with_sql_columns, salt_bucket, aggregate_by
from tillcast.functions.dates import date_literal
from tillcast.functions.numbers import lenient_sum, round_to_bigint
from tillcast.operators.hierarchy import DEPARTMENT_HIERARCHY, collect_levels, rollup
from tillcast.operators.intervals import bounds
from tillcast.operators.panel import MonthSpan
from tillcast.operators.series import build_node_arrays, stack_measures, to_series
from tillcast.operators.workdays import WorkCalendar, with_working_days
from tillcast.reconciliation.methods import ALL_METHODS, reconcile

FILING_KEYS = ("market_id", "origin", "measure", "model")

# Rows with the same GROUP_KEYS are reconciled together. ROW_KEYS uniquely identify a row.
GROUP_KEYS = (*FILING_KEYS, "month")
ROW_KEYS = (*FILING_KEYS, *LEAF_KEYS, "month")

# The best source is selected independently for each combination of these keys.
SELECTION_KEYS = ("market_id", *LEAF_KEYS, "measure")


def node_errors(
    filed: DataFrame, rates: DataFrame, forecasts: DataFrame | None = None
) -> DataFrame:
    """Compute errors at all hierarchy levels for the filed forecasts, or for ``forecasts`` derived from them."""
    span = MonthSpan.of(rates)
    leaves = (
        filed.filter(DEPARTMENT_HIERARCHY.is_leaf)
        .select("market_id", *LEAF_KEYS)
        .distinct()
    )
    levels = collect_levels(filed, DEPARTMENT_HIERARCHY)
    node_arrays = build_node_arrays(
        rates.join(leaves, list(LEAF_KEYS)),
        DEPARTMENT_HIERARCHY,
        RATES,
        span,
        ["market_id"],
        levels,
    )
    history = stack_measures(node_arrays.drop("level"), RATES, date_literal(span.last))
    return with_errors(
        filed if forecasts is None else forecasts, history, span, "origin"
    )


def leaf_errors(filed: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute errors for the filed leaf-level forecasts, which require no hierarchy rollup."""
    span = MonthSpan.of(rates)
    return with_errors(
        filed.filter(DEPARTMENT_HIERARCHY.is_leaf),
        to_series(rates, LEAF_KEYS, RATES, span),
        span,
        "origin",
    )


def filter_holdout_forecasts(
    filed: DataFrame, rates: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return forecasts whose origin is the cutoff or, if it is None, six months before the last month of ``rates``."""
    last_month = None if cutoff else MonthSpan.of(rates).last
    return filed.filter(f"origin = {training_end(cutoff, date_literal(last_month))}")


def holdout_scores(
    filed: DataFrame, rates: DataFrame, cutoff: date | None
) -> DataFrame:
    """Score each source per market, leaf and measure, using the forecasts it filed at the cutoff."""
    errors = leaf_errors(filter_holdout_forecasts(filed, rates, cutoff), rates)
    return score(
        errors,
        [*SELECTION_KEYS, "model"],
        ["mape", "mase", "n_points"],
        n_actuals="count(actual)",
    )


def get_latest_winning_forecasts(
    filed: DataFrame, rates: DataFrame, cutoff: date | None
) -> DataFrame:
    """Return the leaf forecasts at each market's latest origin, from the source with the best holdout score."""
    best_models = select_best_model(
        holdout_scores(filed, rates, cutoff), SELECTION_KEYS
    )
    best_forecasts = filed.filter(DEPARTMENT_HIERARCHY.is_leaf).join(
        best_models, [*SELECTION_KEYS, "model"], "left_semi"
    )
    # Market sizes are heavily skewed, so salt the join by store and replicate the latest origin to each salt bucket.
    salt_expr = salt_bucket(["store_id"])
    latest = aggregate_by(
        filed, ["market_id"], origin="max(origin)", salts=f"collect_set({salt_expr})"
    )
    latest = latest.selectExpr("market_id", "origin", "explode(salts) AS salt")
    return (
        with_sql_columns(best_forecasts, salt=salt_expr)
        .join(latest, latest.columns, "left_semi")
        .select(*ROW_KEYS, "mean", "variance")
    )


def full_year_outlook(
    filed: DataFrame, rates: DataFrame, cutoff: date | None, calendar: WorkCalendar
) -> DataFrame:
    """Sum year-to-date actuals and the best forecasts for the rest of the origin year, per market, node and measure."""
    best_forecasts = get_latest_winning_forecasts(filed, rates, cutoff)
    latest_origins = aggregate_by(filed, ["market_id"], origin="max(origin)")
    actuals_span = MonthSpan(
        *latest_origins.selectExpr("trunc(min(origin), 'year')", "max(origin)").first()
    )
    rest_of_year = aggregate_by(
        with_working_days(
            best_forecasts.filter("month > origin AND year(month) = year(origin)"),
            calendar,
        ),
        [*SELECTION_KEYS, "origin"],
        forecast_rest=lenient_sum(round_to_bigint("mean * days")),
        is_incomplete="bool_or(mean IS NULL)",
    )
    total_expr = "IF(measure = 'daily_sales', sales_amount, qty_sold)"
    leaf_totals = aggregate_by(
        rest_of_year.join(
            rates.filter(actuals_span.holds("month")), list(LEAF_KEYS), "left"
        ),
        [*SELECTION_KEYS, "forecast_rest", "is_incomplete"],
        actual_to_date=lenient_sum(
            f"IF(month BETWEEN trunc(origin, 'year') AND origin, {total_expr}, NULL)"
        ),
    )
    aggregations = {
        "actual_to_date": "sum(actual_to_date)",
        "forecast_rest": "sum(forecast_rest)",
        "full_year": "sum(actual_to_date) + sum(forecast_rest)",
        "n_leaves": "count(1)",
        "n_incomplete": "count_if(is_incomplete)",
    }
    return rollup(
        leaf_totals, DEPARTMENT_HIERARCHY, ["market_id", "measure"], aggregations
    ).select("market_id", "level", *LEAF_KEYS, "measure", *aggregations)


def compare_reconciliation_methods(
    filed: DataFrame, rates: DataFrame, cutoff: date | None
) -> DataFrame:
    """Compute holdout RMSE per measure, source, level and method, using only points forecast by every method."""
    reconciled = reconcile(
        filter_holdout_forecasts(filed, rates, cutoff), DEPARTMENT_HIERARCHY, GROUP_KEYS
    )
    points = aggregate_by(
        reconciled.filter("mean IS NOT NULL"),
        ROW_KEYS,
        variants="collect_list(struct(method, mean))",
    )
    common_points = points.filter(f"size(variants) = {len(ALL_METHODS)}").selectExpr(
        *ROW_KEYS, "inline(variants)"
    )
    errors = with_sql_columns(
        node_errors(filed, rates, common_points).filter("actual IS NOT NULL"),
        level=DEPARTMENT_HIERARCHY.level,
    )
    return score(errors, ["measure", "model", "level", "method"], ["n_points", "rmse"])


def find_interval_breaches(
    rates: DataFrame, filed: DataFrame, confidence: int = 90
) -> DataFrame:
    """Return filed leaf forecasts whose actual rate falls outside the prediction interval.

    ``rates`` may be a streaming DataFrame.
    """
    lower, upper = bounds(confidence)
    intervals = filed.filter(
        f"{DEPARTMENT_HIERARCHY.is_leaf} AND mean IS NOT NULL AND variance IS NOT NULL"
    )
    joined = rates.join(intervals, [*LEAF_KEYS, "month"]).selectExpr(
        *ROW_KEYS,
        f"CASE measure {' '.join(f'WHEN {name!r} THEN {name}' for name in RATES)} END AS actual",
        f"{lower} AS lower_bound",
        f"{upper} AS upper_bound",
    )
    return with_sql_columns(
        joined, direction="int(actual > upper_bound) - int(actual < lower_bound)"
    ).filter("direction != 0")
