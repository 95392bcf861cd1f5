"""Jobs that roll up the hierarchy and validate its parent-child keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import LEAF_KEYS, RATES
from tillcast.frames import with_sql_columns
from tillcast.functions.numbers import from_cents, lenient_sum, to_cents
from tillcast.operators import hierarchy
from tillcast.operators.hierarchy import DEPARTMENT_HIERARCHY, ITEM_HIERARCHY
from tillcast.operators.panel import MonthSpan, drop_null_months
from tillcast.operators.series import build_node_arrays
from tillcast.sources.tables import read_table

CHILD_PARENT_KEYS = {
    "item_dept": ("item_id", "dept_id"),
    "dept_cat": ("dept_id", "cat_id"),
    "store_state": ("store_id", "state_id"),
}


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up both daily rates to all nine hierarchy levels for every month, producing the series to forecast."""
    rates = read_table(spark, data_dir, "dept_rates")
    span = MonthSpan.of(rates)
    nodes = with_sql_columns(
        build_node_arrays(rates, DEPARTMENT_HIERARCHY, RATES, span), month=span.months
    )
    return nodes.selectExpr(
        "level", *LEAF_KEYS, f"inline(arrays_zip(month, {', '.join(RATES)}))"
    )


def hierarchy_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each leaf to the nine hierarchy nodes it rolls up to."""
    return hierarchy.build_membership(
        read_table(spark, data_dir, "dept_rates"), DEPARTMENT_HIERARCHY
    )


def item_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly units and revenue to all twelve levels, from item-store to the grand total."""
    facts = with_sql_columns(
        drop_null_months(read_table(spark, data_dir, "item_months")),
        cents=to_cents("sales_amount"),
    )
    agg_exprs = {name: lenient_sum(name) for name in ("qty_sold", "cents")}
    nodes = hierarchy.staged_rollup(
        facts, ITEM_HIERARCHY, ["month"], agg_exprs, "item_id"
    )
    return nodes.selectExpr(
        f"{hierarchy.depth_name_expr(ITEM_HIERARCHY.product)} AS product_level",
        f"{hierarchy.depth_name_expr(ITEM_HIERARCHY.geography)} AS geo_level",
        *ITEM_HIERARCHY.keys,
        "month",
        "qty_sold",
        f"{from_cents('cents')} AS sales_amount",
    )


def hierarchy_nesting_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items, departments and stores mapped to multiple parents, which splits their series."""
    return hierarchy.find_nesting_conflicts(
        read_table(spark, data_dir, "item_months"), CHILD_PARENT_KEYS
    )


def series_key_audit(
    spark: SparkSession, data_dir: str, store_id_width: int = 4
) -> DataFrame:
    """Check concatenated store-department keys for collisions and incorrect fixed-width parsing."""
    return hierarchy.audit_concatenated_keys(
        read_table(spark, data_dir, "dept_rates"), store_id_width
    )


def approx_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items sold per node and month, to distinguish assortment changes from demand changes."""
    items_with_sales = drop_null_months(
        read_table(spark, data_dir, "item_months")
    ).filter("qty_sold > 0")
    counts = hierarchy.approx_distinct_counts(
        items_with_sales, DEPARTMENT_HIERARCHY, ["month"], "item_id"
    )
    return counts.withColumnRenamed("n_distinct", "selling_items")
