"""Select and apply reconciliation methods by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, union_all
from tillcast.operators.hierarchy import Hierarchy
from tillcast.reconciliation.bottom_up import reconcile_bottom_up
from tillcast.reconciliation.exact import reconcile_exactly

# A constant series has zero residual variance, so without a floor its forecast could never be adjusted.
MIN_WEIGHT = 0.01

# Maps each least-squares method to the weight that divides a node's squared change.
WEIGHT_EXPRESSIONS = {
    "mint": f"IF(resid_var < {MIN_WEIGHT}D, {MIN_WEIGHT}D, resid_var)",
    "mint_ols": "1D",
}

UNRECONCILED_METHODS = ("base",)
ALL_METHODS = ("base", "bu", *WEIGHT_EXPRESSIONS)

Solver = Callable[[DataFrame, Hierarchy, Sequence[str]], DataFrame]


def reconcile(
    forecasts: DataFrame,
    hierarchy: Hierarchy,
    group_keys: Sequence[str],
    methods: Sequence[str] = ALL_METHODS,
    solver: Solver = reconcile_exactly,
    leaves_only: bool = False,
) -> DataFrame:
    """Reconcile each group independently and return one set of forecasts per ``method``.

    'base' changes nothing and 'bu' sums the leaves. 'mint_ols' minimises the equally weighted changes across all
    levels, and 'mint' adjusts nodes with a small ``resid_var`` least. ``forecasts`` is read several times, so
    it should be stored or materialised. With ``leaves_only``, the aggregates are used but not returned.
    """
    if not methods or not set(methods) <= set(ALL_METHODS):
        raise ValueError(
            f"Choose reconciliation methods from {list(ALL_METHODS)}, not {list(methods)}."
        )
    results = []
    output_filter = hierarchy.is_leaf if leaves_only else "true"
    if "base" in methods:
        results.append(with_sql_columns(forecasts, method="'base'"))
    if "bu" in methods:
        bottom_up_df = (
            forecasts
            if leaves_only
            else reconcile_bottom_up(forecasts, hierarchy, group_keys)
        )
        results.append(with_sql_columns(bottom_up_df, method="'bu'"))
    method_weights = [
        f"'{method}', {weight}"
        for method, weight in WEIGHT_EXPRESSIONS.items()
        if method in methods
    ]
    if method_weights:
        weighted_df = forecasts.selectExpr(
            "*",
            f"stack({len(method_weights)}, {', '.join(method_weights)}) AS (method, weight)",
        )
        results.append(
            solver(weighted_df, hierarchy, [*group_keys, "method"]).drop("weight")
        )
    return union_all(results).filter(output_filter)
