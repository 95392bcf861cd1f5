import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    LEAF_COLUMNS,
    assert_close,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
)
from tillcast.columns import AGGREGATED
from tillcast.evaluation.markets import GROUP_KEYS, ROW_KEYS
from tillcast.frames import with_sql_columns
from tillcast.operators.hierarchy import (
    DEPARTMENT_HIERARCHY,
    ITEM_HIERARCHY,
    Hierarchy,
    rollup,
)
from tillcast.plans import filed, hierarchy
from tillcast.reconciliation import bundles, exact
from tillcast.reconciliation.methods import reconcile
from tillcast.sources.scratch import materialise
from tillcast.sources.tables import read_table

ITEM_NODE_COLUMNS = list(ITEM_HIERARCHY.keys)
JOBS = {
    "bu": filed.reconcile_bottom_up,
    "mint": filed.reconcile_wls_var,
    "mint_ols": filed.reconcile_ols,
}


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def random_forecasts(spark, leaves, tree, seed=0):
    """Generate random, incoherent forecasts for the given leaves and all their aggregate nodes."""
    nodes = rollup(
        spark.createDataFrame(leaves, list(tree.keys)), tree, [], {"size": "count(1)"}
    )
    nodes, rng = nodes.toPandas().sort_values(
        list(tree.keys), ignore_index=True
    ), np.random.default_rng(seed)
    moments = {
        name: nodes["size"] * rng.uniform(1, 30, len(nodes))
        for name in ("mean", "variance", "resid_var")
    }
    return nodes[list(tree.keys)].assign(**moments)


def is_item(nodes):
    return (nodes[ITEM_NODE_COLUMNS] != AGGREGATED).all(axis=1).to_numpy()


def assert_matches_dense_solution(result, nodes, keys, method="mint"):
    result = result.sort_values(list(keys))
    nodes = nodes.sort_values(list(keys))
    assert_close(
        [result["mean"], result.variance],
        brute_force.reconcile(nodes, list(keys), method),
    )


def test_reconcile_matches_worked_example(spark):
    rows = [
        ("T", "S", "C", AGGREGATED, 100.0, 4.0),
        ("T", "S", "C", "A", 30.0, 1.0),
        ("T", "S", "C", "B", 58.0, 3.0),
    ]
    forecasts_df = with_sql_columns(
        spark.createDataFrame(rows, [*LEAF_COLUMNS, "mean", "variance"]),
        resid_var="variance",
    )
    result = (
        reconcile(forecasts_df, DEPARTMENT_HIERARCHY, [])
        .orderBy("method", "dept_id")
        .toPandas()
    )
    assert list(result.method[::3]) == ["base", "bu", "mint", "mint_ols"]
    assert_close(result["mean"], [100, 30, 58, 88, 30, 58, 94, 31.5, 62.5, 96, 34, 62])
    assert_close(
        result.variance, [4, 1, 3, 4, 1, 3, 2, 0.875, 1.875, 20 / 9, 11 / 9, 17 / 9]
    )


@pytest.mark.parametrize("method", JOBS)
def test_filed_forecasts_match_dense_solution(result_of, data_dir, method):
    base_forecasts = pd.read_parquet(f"{data_dir}/filed_forecasts.parquet")
    result = result_of(JOBS[method], data_dir)
    joined = base_forecasts.merge(result, on=list(ROW_KEYS), suffixes=("", "_new"))
    assert len(joined) == len(base_forecasts) == len(result)
    for _, group in joined.groupby(list(GROUP_KEYS)):
        assert_close(
            [group.mean_new, group.variance_new],
            brute_force.reconcile(group, LEAF_COLUMNS, method),
            1e-6,
        )


@pytest.mark.parametrize(
    "tree",
    [
        Hierarchy(product=("dept",), geography=("shop",)),
        Hierarchy(product=("cat", "dept"), geography=("land", "town", "shop")),
    ],
)
def test_skewed_hierarchies_of_other_depths_match_dense_solution(
    spark, monkeypatch, tree
):
    monkeypatch.setattr(exact, "NODES_PER_BUNDLE", 40)
    locations = [
        {"land": f"L{shop % 7 // 6}", "town": f"T{shop % 7 // 3}", "shop": f"S{shop}"}
        for shop in range(150)
    ]
    products = [{"cat": f"C{dept // 2}", "dept": f"D{dept}"} for dept in range(3)]
    leaves = [
        tuple((location | product)[key] for key in tree.keys)
        for location in locations
        for product in products
    ]
    nodes = random_forecasts(
        spark, [leaf for i, leaf in enumerate(leaves) if i % 11], tree
    )
    result = (
        reconcile(spark.createDataFrame(nodes), tree, [], ["mint"])
        .toPandas()
        .sort_values(list(tree.keys))
    )
    assert_close(
        [result["mean"], result.variance],
        brute_force.reconcile(nodes, list(tree.keys), "mint"),
    )


@pytest.mark.parametrize("states", [1, 300], ids=["one state", "many states"])
def test_many_bundles_under_one_parent_are_merged_with_bounded_fan_in(
    spark, monkeypatch, states
):
    def with_fan_in_limit(func, arg_index):
        def wrapper(*args):
            if len(args[arg_index] or []) > 16:
                raise MemoryError(f"{len(args[arg_index])} reports in one row")
            return func(*args)

        return wrapper

    leaves = [
        (f"T{store % states}", f"S{store}", "C", f"D{dept}")
        for store in range(3000)
        for dept in range(2)
    ]
    forecasts_df = spark.createDataFrame(
        random_forecasts(spark, leaves, DEPARTMENT_HIERARCHY)
    )
    monkeypatch.setattr(exact, "FAN_IN", 10_000)
    expected = reconcile(forecasts_df, DEPARTMENT_HIERARCHY, [], ["mint"]).toArrow()
    monkeypatch.setattr(exact, "NODES_PER_BUNDLE", 3)
    monkeypatch.setattr(exact, "FAN_IN", 16)
    for name, arg_index in (("merge", 0), ("report", 1), ("settle", 1)):
        monkeypatch.setattr(
            bundles, name, with_fan_in_limit(getattr(bundles, name), arg_index)
        )
    assert_same_rows(
        reconcile(forecasts_df, DEPARTMENT_HIERARCHY, [], ["mint"]), expected
    )


def test_leaves_without_aggregates_are_unchanged(spark):
    leaves_df = spark.createDataFrame(
        [("T", "S", "C", "A", 3.0, 2.0, 1.0)],
        [*LEAF_COLUMNS, "mean", "variance", "resid_var"],
    )
    assert (
        collect_sorted_tuples(
            reconcile(leaves_df, DEPARTMENT_HIERARCHY, []), "mean", "variance"
        )
        == [(3, 2)] * 4
    )


def test_supports_store_level_aggregate_across_states(spark):
    leaves = [
        (state, store, "C", dept) for state in "TU" for store in "RS" for dept in "AB"
    ]
    nodes = random_forecasts(spark, leaves[1:], DEPARTMENT_HIERARCHY)
    nodes = pd.concat(
        [
            nodes,
            nodes.query("state_id == 'U' and store_id == 'S'").assign(
                state_id=AGGREGATED
            ),
        ]
    )
    assert_matches_dense_solution(
        reconcile(
            spark.createDataFrame(nodes), DEPARTMENT_HIERARCHY, [], ["mint"]
        ).toPandas(),
        nodes,
        LEAF_COLUMNS,
    )


def test_many_small_markets_with_disjoint_keys_match_dense_solution(spark):
    rows = [
        (
            market,
            f"T{market}",
            f"S{market}",
            f"C{market}",
            dept,
            mean + market,
            variance,
            variance,
        )
        for market in range(201)
        for dept, mean, variance in (
            (AGGREGATED, 100.0, 4.0),
            (f"A{market}", 30.0, 1.0),
            (f"B{market}", 58.0, 3.0),
        )
    ]
    nodes = pd.DataFrame(
        rows, columns=["market", *LEAF_COLUMNS, "mean", "variance", "resid_var"]
    )
    result = reconcile(
        spark.createDataFrame(nodes), DEPARTMENT_HIERARCHY, ["market"], ["mint"]
    ).toPandas()
    for market, market_nodes in nodes.groupby("market"):
        assert_matches_dense_solution(
            result[result.market == market], market_nodes, LEAF_COLUMNS
        )


def test_sparse_group_with_many_stores_and_departments_matches_dense_solution(spark):
    pairs = {
        (store, (store + offset) % 220) for store in range(220) for offset in (0, 7, 90)
    }
    leaves = [
        (f"T{store % 5}", f"S{store}", f"C{dept % 9}", f"D{dept}")
        for store, dept in pairs
    ]
    nodes = random_forecasts(spark, leaves, DEPARTMENT_HIERARCHY)
    result_df = reconcile(
        spark.createDataFrame(nodes), DEPARTMENT_HIERARCHY, [], ["mint"]
    )
    assert_matches_dense_solution(result_df.toPandas(), nodes, LEAF_COLUMNS)


def test_store_to_state_join_is_salted_and_each_tier_is_solved_once(
    spark, assortment, no_broadcasts
):
    plan = get_physical_plan(
        reconcile(spark.createDataFrame(assortment), ITEM_HIERARCHY, [], ["mint"]),
        "simple",
    )
    assert plan.count("ArrowEvalPython") == 1 and re.search(
        r"SortMergeJoin \[[^]]*state_id#\d+, salt#", plan
    )


def test_methods_are_compared_on_common_forecast_points(result_of, data_dir):
    rows = result_of(filed.forecast_errors, data_dir).rename(columns={"mean": "base"})
    for method, job in JOBS.items():
        rows = rows.merge(
            result_of(job, data_dir)
            .drop(columns="variance")
            .rename(columns={"mean": method})
        )
    rows = rows[rows.origin == date(2015, 11, 1)].dropna()
    rows["level"] = (
        rows[["store_id", "state_id", "dept_id", "cat_id"]] == AGGREGATED
    ) @ np.array([1, 2, 4, 8])
    points = rows.melt(
        ["measure", "model", "level", "actual"], ["base", *JOBS], "method"
    )
    keys = ["measure", "model", "level", "method"]
    squared_errors = (
        points.assign(square=(points.actual - points.value) ** 2).groupby(keys).square
    )
    gain = result_of(filed.reconciliation_gain, data_dir).set_index(keys).sort_index()
    assert list(gain.index) == list(squared_errors.groups)
    assert_close(
        [gain.n_points, gain.rmse],
        [squared_errors.size(), np.sqrt(squared_errors.mean())],
    )


@pytest.fixture(scope="module")
def assortment(spark):
    rng = np.random.default_rng(1)
    leaves = [
        (f"T{store % 3}", f"S{store}", f"C{item % 4 // 2}", f"D{item % 4}", f"I{item}")
        for store in range(12)
        for item in range(30)
        if store == 0 or rng.random() < 0.25
    ]
    return random_forecasts(spark, leaves, ITEM_HIERARCHY)


def make_sparse_forecasts(spark, n_stores):
    """Generate forecasts where few items are sold in every store and variances span six orders of magnitude."""
    rng = np.random.default_rng(2)
    pairs = [
        (store, item)
        for store in range(n_stores)
        for item in range(80)
        if rng.random() < 3 / (item + 3)
    ]
    leaves = [
        (f"T{store % 3}", f"S{store}", f"C{item % 4 // 2}", f"D{item % 4}", f"I{item}")
        for store, item in pairs
    ]
    nodes = random_forecasts(spark, leaves, ITEM_HIERARCHY)
    scale = 10 ** rng.uniform(-2, 4, len(nodes))
    return nodes.assign(
        variance=nodes.variance * scale, resid_var=nodes.resid_var * scale
    )


def assert_items_match_dense_solution(spark, nodes, solver):
    result = reconcile(
        spark.createDataFrame(nodes), ITEM_HIERARCHY, [], ["mint", "mint_ols"], solver
    ).toPandas()
    for method in ("mint", "mint_ols"):
        leaves = result[result.method == method].sort_values(ITEM_NODE_COLUMNS)
        expected = np.array(brute_force.reconcile(nodes, ITEM_NODE_COLUMNS, method))[
            :, is_item(nodes)
        ]
        assert_close([leaves["mean"], leaves.variance], expected, 1e-6)
