"""Exact weighted least-squares reconciliation, with variances, in one pass up the geography tree and one pass down.

This is the minimum-trace method of Wickramasuriya et al. (2019) for diagonal weights. Its textbook form inverts
a matrix as large as a whole group. Here the unit of work is a block: the product nodes of one store, of one
state, or of the total. Blocks send estimates to their parent by tree aggregation and receive adjustments through the
same tree, so the cost is linear in the number of stores and the number of messages per row is bounded.

A block's matrix size depends only on the number of product leaves under that block, not on other blocks or groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns, columns_except, aggregate_by, union_all
from tillcast.operators.batches import row_udf
from tillcast.operators.hierarchy import Hierarchy, is_aggregated
from tillcast.reconciliation import bundles
from tillcast.reconciliation.blocks import encode_node_expr
from tillcast.sources.scratch import materialise

# A state's stores are hashed into bundles of about this many nodes. Each bundle exchanges messages independently.
NODES_PER_BUNDLE = 4096
# Maximum number of estimates summed in one row, and of copies that one row makes of the parent's adjustment.
FAN_IN = 64


def reconcile_exactly(
    forecasts: DataFrame, hierarchy: Hierarchy, group: Sequence[str]
) -> DataFrame:
    """Replace ``mean`` with the coherent means that minimise the sum of squared changes, each divided by ``weight``.

    ``variance`` becomes the variance of the new mean, assuming uncorrelated forecasts. Aggregates may be missing, and
    may sum over any set of keys. A null mean or weight propagates to its whole group, and a null variance to the
    group's variances. Pass the dimension that grows with the data as the geography.
    """
    top_key, *lower_keys = geography = hierarchy.geography
    non_nested_conditions = (
        f"{is_aggregated(parent)} AND NOT {is_aggregated(child)}"
        for parent, child in pairwise(geography)
    )
    parent_stats_df = aggregate_by(
        forecasts,
        [*group, *geography[:-1]],
        n_nodes="count(1)",
        strays=f"bool_or({' OR '.join(non_nested_conditions) or 'false'})",
    )
    group_stats_df = aggregate_by(
        parent_stats_df,
        group,
        n_parents="count(1)",
        n_nodes="max(n_nodes)",
        strays="bool_or(strays)",
    )
    summary_df = group_stats_df.selectExpr(
        "coalesce(max(n_parents), 0)", "coalesce(max(n_nodes), 0)", "bool_or(strays)"
    )
    max_parents, max_nodes, has_non_nested_nodes = summary_df.first()
    if has_non_nested_nodes:
        # A node that aggregates over states but not stores couples the states, which is only supported within a block.
        return reconcile_exactly(
            forecasts,
            Hierarchy((top_key, *hierarchy.product), tuple(lower_keys)),
            group,
        )

    salts = max_nodes // NODES_PER_BUNDLE + 1
    bundles_df = materialise(_collect_node_bundles(forecasts, hierarchy, group, salts))
    max_children = [max_parents] * len(lower_keys) + [salts]
    reconciled_df = _run_tree_passes(
        bundles_df,
        [[*group, *geography[:depth]] for depth in range(len(geography))],
        max_children,
    )
    column_exprs = {name: f"node.row.{name}" for name in forecasts.columns} | {
        name: name for name in group
    }
    column_exprs |= {name: f"result.{name}[place]" for name in ("mean", "variance")}
    exploded_df = reconciled_df.selectExpr(
        *group, "result", "posexplode(nodes) AS (place, node)"
    )
    return exploded_df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in column_exprs.items())
    )


def _collect_node_bundles(
    forecasts: DataFrame, hierarchy: Hierarchy, group: Sequence[str], salts: int
) -> DataFrame:
    """Collect ``nodes`` into one row per store bundle and per higher-level block, with its ``depth`` and ``salt``."""
    *parent_keys, finest_key = hierarchy.geography
    keys = [*group, *parent_keys, "depth", "salt"]
    salted_df = with_sql_columns(
        forecasts,
        depth=" + ".join(
            f"int(NOT {is_aggregated(key)})" for key in hierarchy.geography
        ),
        salt=f"pmod(xxhash64({finest_key}), {salts})",
    )
    row_struct = (
        f"struct({', '.join(columns_except(forecasts, *group, 'mean', 'variance'))})"
    )
    numeric_struct = f"struct(xxhash64({finest_key}) AS block, {encode_node_expr(hierarchy.product)} AS code, mean, variance, weight)"
    return aggregate_by(
        salted_df.repartition(*keys),
        keys,
        nodes=f"collect_list(struct({row_struct} AS row, {numeric_struct} AS numbers))",
    )


def _run_tree_passes(
    bundles_df: DataFrame, keys_by_depth: list[list[str]], max_children: list[int]
) -> DataFrame:
    """Compute each row's ``result``. A tier is the rows at one depth, and ``below`` holds their children's estimates.

    ``max_children`` bounds the number of children per row at each depth. Siblings are distinguished by ``salt``.
    """
    estimate_col = row_udf(bundles.report, "binary")("nodes.numbers", "below")
    reconcile_udf = row_udf(
        bundles.settle, "mean array<double>, variance array<double>, pull binary"
    )
    result_col = reconcile_udf("nodes.numbers", "below", "above")

    tiers = [
        with_sql_columns(
            bundles_df.filter(f"depth = {len(keys_by_depth)}"),
            below="CAST(NULL AS array<binary>)",
        )
    ]
    merge_trees = []
    for depth, keys in reversed(list(enumerate(keys_by_depth))):
        nodes_df = bundles_df.filter(f"depth = {depth}").select(*keys, "nodes")
        estimates_df, merge_levels = _tree_aggregate(
            tiers[0].select(*keys, "salt", estimate_col.alias("report")),
            keys,
            max_children[depth],
        )
        tier_df = aggregate_by(
            union_all([nodes_df, estimates_df]),
            keys,
            nodes="flatten(collect_list(nodes))",
            below="collect_list(report)",
            salts="collect_set(salt)",
        ).withColumn("salt", F.lit(0))
        if depth and max_children[depth - 1] > FAN_IN:
            tier_df = _assign_sibling_salts(materialise(tier_df), keys)
        tiers.insert(0, materialise(tier_df) if depth else tier_df)
        merge_trees.insert(0, merge_levels)

    reconciled_tiers = []
    tier_df = with_sql_columns(tiers[0], above="CAST(NULL AS binary)")
    for keys, merge_levels, children_df in zip(keys_by_depth, merge_trees, tiers[1:]):
        reconciled_tiers.append(
            materialise(
                tier_df.select(*keys, "nodes", "salts", result_col.alias("result"))
            )
        )
        # Replicate the message once per bundle, so that the stores of a large state do not skew one join key.
        tier_df = with_sql_columns(reconciled_tiers[-1], above="result.pull")
        for receivers_df in [*merge_levels, children_df]:
            messages_df = tier_df.selectExpr(*keys, "explode(salts) AS salt", "above")
            tier_df = receivers_df.join(messages_df.hint("merge"), [*keys, "salt"])
    return union_all(
        [
            *reconciled_tiers,
            tier_df.select(*keys_by_depth[0], "nodes", result_col.alias("result")),
        ]
    )


def _tree_aggregate(
    estimates_df: DataFrame, keys: list[str], width: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return at most :data:`FAN_IN` merged estimates per parent, and the merge levels, top down, with child ``salts``."""
    merge_levels = []
    merge_udf = row_udf(bundles.merge, "binary")
    while width > FAN_IN:
        resalted_df = with_sql_columns(
            estimates_df, child="salt", salt=f"salt div {FAN_IN}"
        )
        level_df = aggregate_by(
            resalted_df,
            [*keys, "salt"],
            below="collect_list(report)",
            salts="collect_list(child)",
        )
        level_df = materialise(
            level_df.select(*keys, "salt", "salts", merge_udf("below").alias("report"))
        )
        merge_levels.insert(0, level_df.drop("report"))
        estimates_df = level_df.drop("salts")
        width = math.ceil(width / FAN_IN)
    return estimates_df, merge_levels


def _assign_sibling_salts(tier_df: DataFrame, keys: list[str]) -> DataFrame:
    """Assign sibling blocks consecutive salts from 0. Only their keys are shuffled into the window partition."""
    window_spec = f"PARTITION BY {', '.join(keys[:-1]) or '0'} ORDER BY {keys[-1]}"
    return tier_df.drop("salt").join(
        with_sql_columns(
            tier_df.select(*keys), salt=f"row_number() OVER ({window_spec}) - 1"
        ),
        keys,
    )
