"""Bottom-up reconciliation, which computes each aggregate as the sum of its leaves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns
from tillcast.functions.numbers import strict_sum
from tillcast.operators.hierarchy import Hierarchy, collect_levels, staged_rollup

_LEAF_SUM_COLUMNS = ("n_leaves", "leaf_mean", "leaf_variance")


def with_leaf_sums(
    forecasts: DataFrame, hierarchy: Hierarchy, group_keys: Sequence[str]
) -> DataFrame:
    """Return the aggregate rows with ``n_leaves``, ``leaf_mean`` and ``leaf_variance`` summed over their leaves.

    A sum is 0 if the aggregate has no leaves, and null if any leaf value is null.
    """
    leaves_df = with_sql_columns(
        forecasts.filter(hierarchy.is_leaf),
        n_leaves="1",
        leaf_mean="mean",
        leaf_variance="variance",
    )
    sums_df = staged_rollup(
        leaves_df,
        hierarchy,
        group_keys,
        {name: strict_sum(name) for name in _LEAF_SUM_COLUMNS},
        hierarchy.geography[-1],
        [level for level in collect_levels(forecasts, hierarchy) if level],
    )
    joined_df = forecasts.filter(f"NOT {hierarchy.is_leaf}").join(
        sums_df.drop("level"), [*group_keys, *hierarchy.keys], "left"
    )
    return joined_df.selectExpr(
        *forecasts.columns,
        *(f"IF(n_leaves IS NULL, 0, {name}) AS {name}" for name in _LEAF_SUM_COLUMNS),
    )


def reconcile_bottom_up(
    forecasts: DataFrame, hierarchy: Hierarchy, group_keys: Sequence[str]
) -> DataFrame:
    """Keep each group's leaves, and replace each aggregate's mean and variance with the sums over its leaves."""
    aggregates_df = with_sql_columns(
        with_leaf_sums(forecasts, hierarchy, group_keys),
        mean="leaf_mean",
        variance="leaf_variance",
    )
    return forecasts.filter(hierarchy.is_leaf).unionByName(
        aggregates_df.selectExpr(*forecasts.columns)
    )
