"""Holdout-based model selection. Each candidate combines a model family with a reconciliation method."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from tillcast.evaluation.accuracy import score, with_errors
from tillcast.frames import with_sql_columns, columns_except, aggregate_by
from tillcast.functions.dates import MONTHS_PER_YEAR, date_literal
from tillcast.models.families import (
    ALL_FAMILIES,
    BASELINES,
    STEPS_TO_YEAR_END,
    fit_models,
    forecast,
)
from tillcast.operators.hierarchy import DEPARTMENT_HIERARCHY, Hierarchy
from tillcast.operators.panel import MonthSpan
from tillcast.operators.quantiles import exact_median
from tillcast.operators.series import (
    build_node_series,
    get_series_keys,
    to_series,
    truncate_series,
)
from tillcast.reconciliation.exact import reconcile_exactly
from tillcast.reconciliation.methods import (
    ALL_METHODS,
    UNRECONCILED_METHODS,
    Solver,
    reconcile,
)
from tillcast.sources.scratch import materialise

logger = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2015, 11, 1)
HOLDOUT_MONTHS = 6

# Round scores before comparing them and treat tiny errors as zero, so floating-point noise never decides the winner.
MAPE_DECIMALS = 9
ERROR_TOLERANCE = 1e-6


def training_end(
    cutoff: date | None, last_month: str, holdout_months: int = HOLDOUT_MONTHS
) -> str:
    """Return a SQL expression for the cutoff month or, if it is None, for ``holdout_months`` before ``last_month``."""
    return (
        date_literal(cutoff.replace(day=1))
        if cutoff
        else f"add_months({last_month}, -{holdout_months})"
    )


@dataclass(frozen=True)
class SelectionConfig:
    """Candidate models and the train/holdout split used for model selection.

    Attributes:
        families: the model families to fit.
        methods: the reconciliation methods to apply to each family.
        cutoff: the last training month. None holds out the last ``holdout_months`` of the history.
        holdout_months: the number of months after the cutoff to score.
        steps: the forecast horizon in months after the history, as a number or a SQL expression over ``origin``.
        hierarchy: the hierarchy over which forecasts are reconciled.
        solver: the least-squares solver to use for the hierarchy.
        mape_decimals: the number of decimal places at which scores are compared.
    """

    families: tuple[str, ...] = ALL_FAMILIES
    methods: tuple[str, ...] = ALL_METHODS
    cutoff: date | None = DEFAULT_CUTOFF
    holdout_months: int = HOLDOUT_MONTHS
    steps: int | str = STEPS_TO_YEAR_END
    hierarchy: Hierarchy = DEPARTMENT_HIERARCHY
    solver: Solver = field(default=reconcile_exactly, repr=False)
    mape_decimals: int = MAPE_DECIMALS

    def series(
        self,
        panel: DataFrame,
        measures: Sequence[str],
        span: MonthSpan,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Build the series needed for leaf forecasts, per ``by``: all nodes if reconciling, otherwise only leaves."""
        if self.methods == UNRECONCILED_METHODS:
            return to_series(panel, [*self.hierarchy.keys, *by], measures, span)
        return build_node_series(panel, self.hierarchy, measures, span, by)

    def candidates(
        self, series: DataFrame, is_stored: bool = False, leaves_only: bool = False
    ) -> DataFrame:
        """Generate forecasts for every candidate. ``model`` is the family followed by the method, e.g. 'ETS_mint'."""
        base = forecast(fit_models(series, self.families, is_stored), self.steps).drop(
            "h"
        )
        if self.methods == UNRECONCILED_METHODS:
            return base.filter(self.hierarchy.is_leaf) if leaves_only else base
        group_keys = columns_except(
            base, "level", *self.hierarchy.keys, "mean", "variance", "resid_var"
        )
        reconciled = reconcile(
            materialise(base),
            self.hierarchy,
            group_keys,
            self.methods,
            self.solver,
            leaves_only,
        )
        return with_sql_columns(
            reconciled, model="left(model, length(model) - length('base')) || method"
        ).drop("method")

    def holdout_scores(self, series: DataFrame, span: MonthSpan) -> DataFrame:
        """Fit and reconcile using only months up to and including the cutoff, then score candidates on the holdout."""
        series = materialise(series)
        origin = self._cutoff_in(span)
        forecasts = replace(self, steps=self.holdout_months).candidates(
            truncate_series(series, origin), is_stored=True
        )
        return score(
            with_errors(forecasts, series, span, origin, ERROR_TOLERANCE),
            [*get_series_keys(series), "model"],
        )

    def winning_forecasts(self, series: DataFrame, span: MonthSpan) -> DataFrame:
        """Return each leaf series' forecasts from its best holdout candidate, refitted on the full history.

        The holdout fits and the final fits run in a single job, distinguished by the ``is_holdout`` key.
        """
        series, keys, origin = (
            materialise(series),
            get_series_keys(series),
            self._cutoff_in(span),
        )
        training_sets = truncate_series(
            with_sql_columns(series, is_holdout="explode(array(true, false))"),
            f"IF(is_holdout, {origin}, last_month)",
        )
        steps = f"IF(is_holdout, {self.holdout_months}, {self.steps})"
        forecasts = replace(self, steps=steps).candidates(
            training_sets, is_stored=True, leaves_only=True
        )
        errors = with_errors(
            forecasts,
            series.filter(self.hierarchy.is_leaf),
            span,
            origin,
            ERROR_TOLERANCE,
        )
        # Final forecasts fall outside the span, so their errors are null and do not affect the score.
        final_forecasts_expr = (
            "collect_list(IF(is_holdout, NULL, struct(month, mean, variance)))"
        )
        scores = score(errors, [*keys, "model"], ["mape"], ahead=final_forecasts_expr)
        return select_best_model(scores, keys, self.mape_decimals).selectExpr(
            *keys, "model", "inline(ahead)"
        )

    def training_span(self, span: MonthSpan) -> MonthSpan:
        """Return the months from the start of ``span`` through the cutoff. Warn if no holdout month can be scored."""
        if span.last is None:
            return span
        year_offset, month_index = divmod(
            span.last.month - 1 - self.holdout_months, MONTHS_PER_YEAR
        )
        end = (
            self.cutoff.replace(day=1)
            if self.cutoff
            else date(span.last.year + year_offset, month_index + 1, 1)
        )
        if not span.first <= end < span.last:
            logger.warning(
                "No holdout month can be scored: the cutoff is %s and the history runs from %s to %s. "
                "Winners will be chosen by name. Give another cutoff, or 'latest'.",
                *(f"{month:%Y-%m}" for month in (end, span.first, span.last)),
            )
        return MonthSpan(span.first, min(end, span.last))

    def _cutoff_in(self, span: MonthSpan) -> str:
        return date_literal(self.training_span(span).last)


FULL_SELECTION_CONFIG = SelectionConfig()
BASELINE_SELECTION_CONFIG = SelectionConfig(
    families=BASELINES, methods=UNRECONCILED_METHODS
)


def _mape_window(keys: Sequence[str], decimals: int, *tiebreakers: str) -> str:
    order_by = ", ".join([f"round(mape, {decimals}) NULLS LAST", *tiebreakers])
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"


def mark_winners(
    scores: DataFrame, keys: Sequence[str], decimals: int = MAPE_DECIMALS
) -> DataFrame:
    """Add ``is_winner``, flagging the lowest-``mape`` model per key. Nulls sort last and model name breaks ties."""
    return with_sql_columns(
        scores, is_winner=f"row_number() {_mape_window(keys, decimals, 'model')} = 1"
    )


def select_best_model(
    scores: DataFrame, keys: Sequence[str], decimals: int = MAPE_DECIMALS
) -> DataFrame:
    """Return the best model's row per key, as ranked by :func:`mark_winners`."""
    return mark_winners(scores, keys, decimals).filter("is_winner").drop("is_winner")


def select_tied_best_models(
    scores: DataFrame, keys: Sequence[str], decimals: int = MAPE_DECIMALS
) -> DataFrame:
    """Return all models tied for the lowest ``mape`` per key, with the number of tied models in ``n_tied``."""
    window = _mape_window(keys, decimals)
    return (
        with_sql_columns(scores, rank=f"rank() {window}", n_tied=f"count(1) {window}")
        .filter("rank = 1")
        .drop("rank")
    )


def winner_changes(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the best model per key and ``cutoff``, the previous winner's current MAPE, and the key's change rate."""
    winners = aggregate_by(
        mark_winners(scores.repartition(*keys), [*keys, "cutoff"]),
        [*keys, "cutoff"],
        model="max(IF(is_winner, model, NULL))",
        mapes="map_from_entries(collect_list(struct(model, mape)))",
    )
    partition_by = f"PARTITION BY {', '.join(keys)}"
    compared = with_sql_columns(
        winners,
        mape="mapes[model]",
        previous_model=f"lag(model) OVER ({partition_by} ORDER BY cutoff)",
    )
    compared = with_sql_columns(
        compared,
        previous_mape="mapes[previous_model]",
        changed="model != previous_model",
    )
    return with_sql_columns(
        compared, change_rate=f"avg(int(changed)) OVER ({partition_by})"
    ).drop("mapes")


def build_leaderboard(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate :func:`mark_winners` output into series, failure and win counts and median scores per key."""
    scores = materialise(scores)
    counts = aggregate_by(
        scores,
        keys,
        n_series="count(1)",
        n_failed="count_if(n_points = 0)",
        wins="count_if(is_winner)",
    )
    finite_scores = with_sql_columns(scores, mape="nullif(mape, double('Infinity'))")
    unpivoted = finite_scores.unpivot(list(keys), ["mape", "mase"], "metric", "score")
    medians = aggregate_by(
        exact_median(unpivoted, [*keys, "metric"], "score"),
        keys,
        **{
            f"median_{name}": f"max(IF(metric = '{name}', median, NULL))"
            for name in ("mape", "mase")
        },
    )
    return counts.join(medians, list(keys), "left")
