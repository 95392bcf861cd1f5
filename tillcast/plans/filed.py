"""Jobs that reconcile, score, select and publish filed forecasts, which are submitted by external teams."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import LEAF_KEYS
from tillcast.evaluation import accuracy, markets, selection
from tillcast.evaluation.markets import (
    SELECTION_KEYS,
    FILING_KEYS,
    GROUP_KEYS,
    ROW_KEYS,
)
from tillcast.evaluation.selection import DEFAULT_CUTOFF
from tillcast.frames import with_sql_columns
from tillcast.operators import intervals
from tillcast.operators.hierarchy import DEPARTMENT_HIERARCHY
from tillcast.operators.workdays import with_working_days
from tillcast.plans.forecast import REPORT_KEYS
from tillcast.plans.inputs import load_calendar
from tillcast.reconciliation.bottom_up import with_leaf_sums
from tillcast.reconciliation.methods import WEIGHT_EXPRESSIONS, reconcile
from tillcast.reconciliation.non_negative import on_all_levels, reconcile_non_negative
from tillcast.sources.csv_files import csv_path, write_report
from tillcast.sources.scratch import resolve_output_dir
from tillcast.sources.tables import read_table


def _load_filed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filed_forecasts")


def _load_forecasts_and_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _load_filed_forecasts(spark, data_dir), read_table(
        spark, data_dir, "dept_rates"
    )


def _reconcile_filed_forecasts(
    spark: SparkSession, data_dir: str, method: str
) -> DataFrame:
    return reconcile(
        _load_filed_forecasts(spark, data_dir),
        DEPARTMENT_HIERARCHY,
        GROUP_KEYS,
        [method],
    ).select(*ROW_KEYS, "mean", "variance")


def coherence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between each filed aggregate forecast and the sum of its leaves."""
    return with_leaf_sums(
        _load_filed_forecasts(spark, data_dir), DEPARTMENT_HIERARCHY, GROUP_KEYS
    ).selectExpr(
        *ROW_KEYS,
        "mean",
        "n_leaves",
        "round(leaf_mean, 6) AS leaf_sum",
        "round(mean - leaf_mean, 6) AS gap",
    )


def reconcile_bottom_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the filed forecasts bottom-up by summing their leaves."""
    return _reconcile_filed_forecasts(spark, data_dir, "bu")


def reconcile_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the filed forecasts with ordinary least squares, weighting nodes on all levels equally."""
    return _reconcile_filed_forecasts(spark, data_dir, "mint_ols")


def reconcile_wls_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the filed forecasts with weighted least squares, adjusting nodes with the lowest residual variance least."""
    return _reconcile_filed_forecasts(spark, data_dir, "mint")


def non_negative_filed_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the filed forecasts on all nine levels with both OLS and WLS, constraining leaves to be non-negative.

    ``signed_mean`` is the same method's unconstrained result, and ``n_negative`` counts its negative leaves.
    """
    point_forecasts = _load_filed_forecasts(spark, data_dir).drop("variance")
    leaves = reconcile(
        point_forecasts,
        DEPARTMENT_HIERARCHY,
        GROUP_KEYS,
        list(WEIGHT_EXPRESSIONS),
        reconcile_non_negative,
    )
    return on_all_levels(leaves, DEPARTMENT_HIERARCHY, [*GROUP_KEYS, "method"])


def reconciliation_gain(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Report the levels on which each reconciliation method improves each model's holdout RMSE."""
    return markets.compare_reconciliation_methods(
        *_load_forecasts_and_rates(spark, data_dir), cutoff
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each filed forecast to its actual and compute the error, on all levels."""
    return markets.node_errors(*_load_forecasts_and_rates(spark, data_dir)).selectExpr(
        *ROW_KEYS,
        "int(months_between(month, origin)) AS h",
        "mean",
        "bigint(actual) AS actual",
        "error",
    )


def accuracy_table(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = accuracy.SCORES
) -> DataFrame:
    """Compute the given accuracy metrics for each model at every node that has actuals."""
    errors = markets.node_errors(*_load_forecasts_and_rates(spark, data_dir)).filter(
        "actual IS NOT NULL"
    )
    return accuracy.score(errors, [*FILING_KEYS, *LEAF_KEYS], ["n_points", *metrics])


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the empirical and nominal coverage of each model's prediction intervals on leaf actuals."""
    return accuracy.coverage(
        markets.leaf_errors(*_load_forecasts_and_rates(spark, data_dir)),
        ["measure", "model"],
    )


def lowest_mape_with_ties(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """List all models tied for the lowest holdout MAPE per leaf and measure."""
    scores = markets.holdout_scores(*_load_forecasts_and_rates(spark, data_dir), cutoff)
    return selection.select_tied_best_models(scores, SELECTION_KEYS).select(
        *SELECTION_KEYS, "model", "mape", "n_tied"
    )


def best_model_per_leaf(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Select exactly one model per leaf and measure by holdout MAPE."""
    scores = markets.holdout_scores(*_load_forecasts_and_rates(spark, data_dir), cutoff)
    return selection.select_best_model(scores, SELECTION_KEYS).select(
        *SELECTION_KEYS, "model", "mape"
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Compare models across all leaves by wins, failures and median scores."""
    scores = markets.holdout_scores(*_load_forecasts_and_rates(spark, data_dir), cutoff)
    flagged_scores = selection.mark_winners(scores, SELECTION_KEYS)
    return selection.build_leaderboard(
        flagged_scores.filter("n_actuals > 0"), ["measure", "model"]
    )


def winning_forecasts(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the latest forecasts from the best holdout model for each leaf and measure."""
    return markets.get_latest_winning_forecasts(
        *_load_forecasts_and_rates(spark, data_dir), cutoff
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute central 50% to 90% prediction intervals from each filed forecast distribution."""
    interval_exprs = intervals.interval_columns()
    return with_sql_columns(
        _load_filed_forecasts(spark, data_dir), **interval_exprs
    ).select(*ROW_KEYS, "mean", *interval_exprs)


def monthly_amount_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each filed leaf forecast from a per-working-day rate to a whole monthly amount with interval bounds."""
    leaves = _load_filed_forecasts(spark, data_dir).filter(DEPARTMENT_HIERARCHY.is_leaf)
    amount_exprs = intervals.amount_columns()
    leaves_with_days = with_working_days(leaves, load_calendar(spark, data_dir))
    return with_sql_columns(leaves_with_days, **amount_exprs).select(
        *ROW_KEYS, "days", *amount_exprs
    )


def year_end_outlook(
    spark: SparkSession, data_dir: str, cutoff: date | None = DEFAULT_CUTOFF
) -> DataFrame:
    """Add the winning forecasts to year-to-date actuals, on every level of each market."""
    forecasts, rates = _load_forecasts_and_rates(spark, data_dir)
    return markets.full_year_outlook(
        forecasts, rates, cutoff, load_calendar(spark, data_dir)
    )


def publish_filed_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date | None = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write ``filed_report.csv`` with each leaf's winning revenue and unit forecasts in wide format."""
    best_forecasts = winning_forecasts(spark, data_dir, cutoff)
    report = intervals.build_wide_report(
        best_forecasts, ["market_id", *REPORT_KEYS], load_calendar(spark, data_dir)
    )
    return write_report(
        report, csv_path(resolve_output_dir(spark, output_dir), "filed_report")
    )
