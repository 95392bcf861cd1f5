import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import LEAF_COLUMNS, assert_close, run_sql
from tillcast.columns import AGGREGATED
from tillcast.evaluation.markets import GROUP_KEYS
from tillcast.frames import with_sql_columns
from tillcast.plans import filed, items_sql
from tillcast.reconciliation.methods import reconcile


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def make_category_forecasts(spark, **means_by_run):
    """Build equally weighted forecasts for a category and its departments (A, B, ...) for each run."""
    rows = [
        (run, "T", "S", "C", *node)
        for run, means in means_by_run.items()
        for node in zip([AGGREGATED, *"ABC"], means)
    ]
    nodes_df = spark.createDataFrame(rows, ["run", *LEAF_COLUMNS, "mean"])
    return with_sql_columns(nodes_df, mean="double(mean)", variance="1D", weight="1D")


def reference_median_forecasts(data_dir, months_ahead):
    return run_sql(
        f"WITH {items_sql.median_forecasts_cte('item_months', months_ahead)} FROM medians",
        data_dir,
    ).to_pandas()


def test_filed_forecasts_match_dense_solution_at_all_levels(result_of, data_dir):
    forecast_groups = (
        pd.read_parquet(f"{data_dir}/filed_forecasts.parquet")
        .sort_values(LEAF_COLUMNS)
        .groupby(list(GROUP_KEYS))
    )
    result = result_of(filed.non_negative_filed_forecasts, data_dir).sort_values(
        LEAF_COLUMNS
    )
    assert result.n_negative.any() and not (result["mean"] < 0).any()
    for (*group_key, method), nodes in result.groupby([*GROUP_KEYS, "method"]):
        leaf_means = brute_force.non_negative_least_squares(
            forecast_groups.get_group(tuple(group_key)), LEAF_COLUMNS, method
        )
        assert_close(
            nodes["mean"],
            brute_force.summing_matrix(nodes, LEAF_COLUMNS) @ leaf_means,
            1e-6,
        )
