"""The crossed product and geography hierarchy, and rollups over all of its levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AGGREGATED
from tillcast.frames import with_sql_columns, aggregate_by, union_all, with_group_sums
from tillcast.sources.scratch import materialise

# Distinct counts are exact up to 2 ** 13 values, and have a standard error of about 1.1% beyond that.
HLL_LG_CONFIG_K = 13


@dataclass(frozen=True)
class Hierarchy:
    """The key columns of the product and geography dimensions, each ordered from coarsest to finest.

    A node holds :data:`AGGREGATED` in the keys it aggregates over. Its level is a bitmask of those keys, from
    the finest geography key (1) to the coarsest product key, so leaves have level 0.
    """

    product: tuple[str, ...]
    geography: tuple[str, ...]

    @property
    def keys(self) -> tuple[str, ...]:
        """All key columns, in table order."""
        return self.geography + self.product

    @property
    def turned(self) -> Hierarchy:
        """The same hierarchy with the product and geography dimensions swapped."""
        return Hierarchy(product=self.geography, geography=self.product)

    @property
    def bits(self) -> dict[str, int]:
        """The bit that each key sets in the level when it is aggregated over."""
        return {
            key: 1 << position
            for position, key in enumerate(reversed(self.product + self.geography))
        }

    @property
    def levels(self) -> list[int]:
        """The sorted levels of all combinations of product depth and geography depth."""
        return sorted(
            self.level_keeping(
                self.product[:product_depth] + self.geography[:geography_depth]
            )
            for product_depth in range(len(self.product) + 1)
            for geography_depth in range(len(self.geography) + 1)
        )

    def level_keeping(self, kept: Sequence[str]) -> int:
        """Return the level that groups by the ``kept`` keys and aggregates over the others."""
        return sum(bit for key, bit in self.bits.items() if key not in kept)

    def keys_kept(self, level: int) -> list[str]:
        """Return the grouping keys of a level."""
        return [key for key in self.keys if not level & self.bits[key]]

    @property
    def level(self) -> str:
        """A SQL expression for the level of a row's node."""
        return f"({' + '.join(f'IF({is_aggregated(key)}, {bit}, 0)' for key, bit in self.bits.items())})"

    @property
    def is_leaf(self) -> str:
        """A SQL predicate that is true if a row's node is a leaf."""
        return f"({' AND '.join(f'NOT {is_aggregated(key)}' for key in self.keys)})"


DEPARTMENT_HIERARCHY = Hierarchy(
    product=("cat_id", "dept_id"), geography=("state_id", "store_id")
)
ITEM_HIERARCHY = Hierarchy(
    product=("cat_id", "dept_id", "item_id"), geography=("state_id", "store_id")
)


def is_aggregated(key: str) -> str:
    """Return a SQL predicate that is true if a node aggregates over ``key``."""
    return f"({key} = '{AGGREGATED}')"


def depth_name_expr(dimension_keys: Sequence[str]) -> str:
    """Return a SQL expression naming a node's finest grouping key in one dimension, such as 'dept', or 'all'."""
    cases = (
        f"WHEN NOT {is_aggregated(key)} THEN '{key.removesuffix('_id')}'"
        for key in reversed(dimension_keys)
    )
    return f"CASE {' '.join(cases)} ELSE 'all' END"


def collect_levels(nodes: DataFrame, hierarchy: Hierarchy) -> list[int]:
    """Collect the distinct levels in ``nodes`` to the driver. There are at most ``2 ** len(hierarchy.keys)``."""
    return sorted(
        row[0] for row in nodes.selectExpr(hierarchy.level).distinct().collect()
    )


def rollup(
    leaves: DataFrame,
    hierarchy: Hierarchy,
    by: Sequence[str],
    aggregates: Mapping[str, str],
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Aggregate leaf rows to every node of the given levels (all by default), also grouping by the ``by`` columns.

    Uses a single grouping-sets aggregation, so the top levels are partially aggregated before the shuffle.
    """
    grouping_sets = [
        [*by, *hierarchy.keys_kept(level)] for level in levels or hierarchy.levels
    ]
    grouped = leaves.groupingSets(
        grouping_sets, *by, *hierarchy.product, *hierarchy.geography
    )
    nodes = grouped.agg(
        F.expr("int(grouping_id()) AS level"),
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()),
    )
    key_exprs = (
        f"IF(level & {hierarchy.bits[key]} = 0, {key}, '{AGGREGATED}') AS {key}"
        for key in hierarchy.keys
    )
    return nodes.selectExpr("level", *key_exprs, *by, *aggregates)


def staged_rollup(
    leaves: DataFrame,
    hierarchy: Hierarchy,
    by: Sequence[str],
    aggregates: Mapping[str, str],
    high_cardinality_key: str,
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Compute a cheaper :func:`rollup` for aggregates that can be reapplied to their own partial results.

    Pre-aggregates over ``high_cardinality_key``, the key with the most distinct values, and computes the levels
    that aggregate over it from those subtotals.
    """
    other_keys = [key for key in hierarchy.keys if key != high_cardinality_key]
    subtotals = with_sql_columns(
        aggregate_by(leaves, [*other_keys, *by], **aggregates),
        **{high_cardinality_key: f"'{AGGREGATED}'"},
    )
    rollups = []
    for source_df, bit in (
        (leaves, 0),
        (subtotals, hierarchy.bits[high_cardinality_key]),
    ):
        target_levels = [
            level
            for level in levels or hierarchy.levels
            if level & hierarchy.bits[high_cardinality_key] == bit
        ]
        if target_levels:
            rollups.append(rollup(source_df, hierarchy, by, aggregates, target_levels))
    return union_all(rollups)


def staged_item_rollup(
    leaves: DataFrame, hierarchy: Hierarchy, aggregates: Mapping[str, str]
) -> DataFrame:
    """Compute a cheaper :func:`staged_rollup` to all levels when both dimensions have high cardinality.

    Expects one row per leaf. Each leaf is aggregated twice, within its item and within its store. All other
    levels are computed from those subtotals.
    """
    leaves = materialise(leaves)
    item_key = hierarchy.product[-1]
    store_key = hierarchy.geography[-1]
    subtotals = aggregate_by(
        leaves, [key for key in hierarchy.keys if key != item_key], **aggregates
    )
    subtotals = with_sql_columns(
        materialise(subtotals), **{item_key: f"'{AGGREGATED}'"}
    )
    rollups = [with_sql_columns(leaves, level="0")]
    for source_df, bit in ((leaves, 0), (subtotals, hierarchy.bits[item_key])):
        target_levels = [
            level
            for level in hierarchy.levels
            if level & hierarchy.bits[item_key] == bit and level != bit
        ]
        rollups.append(
            staged_rollup(
                source_df, hierarchy, [], aggregates, store_key, target_levels
            )
        )
    return union_all(
        [*rollups, with_sql_columns(subtotals, level=str(hierarchy.bits[item_key]))]
    )


def build_membership(leaves: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Build a bridge table from each distinct leaf to every node that contains it, with that node's leaf count."""
    node_keys = {
        f"node_{key}": f"IF(level & {hierarchy.bits[key]} = 0, {key}, '{AGGREGATED}')"
        for key in hierarchy.keys
    }
    level_expr = f"explode(array({', '.join(map(str, hierarchy.levels))}))"
    membership = with_sql_columns(
        with_sql_columns(leaves.select(*hierarchy.keys).distinct(), level=level_expr),
        **node_keys,
    )
    with_counts = with_group_sums(
        membership, list(node_keys), hierarchy.geography, node_leaves="1"
    )
    return with_counts.select(*membership.columns, "node_leaves")


def approx_distinct_counts(
    df: DataFrame, hierarchy: Hierarchy, by: Sequence[str], column: str
) -> DataFrame:
    """Return ``n_rows`` and an ``n_distinct`` estimate of ``column`` per node, by merging per-leaf Theta sketches."""
    sketches = aggregate_by(
        df,
        [*hierarchy.keys, *by],
        n_rows="count(1)",
        sketch=f"theta_sketch_agg(xxhash64({column}), {HLL_LG_CONFIG_K})",
    )
    merge_exprs = {
        "n_rows": "sum(n_rows)",
        "sketch": f"theta_union_agg(sketch, {HLL_LG_CONFIG_K})",
    }
    non_leaf_nodes = staged_rollup(
        sketches,
        hierarchy,
        by,
        merge_exprs,
        hierarchy.geography[-1],
        hierarchy.levels[1:],
    )
    nodes = union_all([non_leaf_nodes, with_sql_columns(sketches, level="0")])
    return with_sql_columns(nodes, n_distinct="theta_sketch_estimate(sketch)").drop(
        "sketch"
    )


def find_nesting_conflicts(
    facts: DataFrame, relations: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return the parents of every child that has more than one. ``relations`` maps names to (child, parent) keys.

    The main parent is the one with the most rows, with ties broken by lowest id.
    """
    keys = sorted({key for pair in relations.values() for key in pair})
    combinations = aggregate_by(
        facts,
        keys,
        n_rows="count(1)",
        first_month="min(month)",
        last_month="max(month)",
    )
    stack_args = ", ".join(
        f"'{name}', {child}, {parent}" for name, (child, parent) in relations.items()
    )
    edges = aggregate_by(
        combinations.selectExpr(
            "*",
            f"stack({len(relations)}, {stack_args}) AS (relation, child_id, parent_id)",
        ),
        ["relation", "child_id", "parent_id"],
        n_rows="sum(n_rows)",
        first_month="min(first_month)",
        last_month="max(last_month)",
    )
    child_window = (
        "OVER (PARTITION BY relation, child_id ORDER BY n_rows DESC, parent_id)"
    )
    ranked = with_sql_columns(
        edges,
        is_main=f"row_number() {child_window} = 1",
        runner_up=f"lead(n_rows) {child_window}",
    )
    return ranked.filter("NOT is_main OR runner_up IS NOT NULL").drop("runner_up")


def audit_concatenated_keys(leaves: DataFrame, store_id_width: int) -> DataFrame:
    """Check concatenated store and department ids for collisions and for round-tripping through a fixed-width split."""
    concatenated = with_sql_columns(
        leaves.select("store_id", "dept_id").distinct(),
        series_key="store_id || dept_id",
    )
    parsed = with_sql_columns(
        concatenated,
        split_store=f"left(series_key, {store_id_width})",
        split_dept=f"substr(series_key, {store_id_width + 1})",
    )
    return with_sql_columns(
        parsed,
        round_trips="split_store = store_id AND split_dept = dept_id",
        pairs_sharing_key="count(1) OVER (PARTITION BY series_key)",
    )
