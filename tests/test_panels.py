from datetime import date

import pytest

from tests.support import LEAF_COLUMNS, months, run_sql, collect_sorted_tuples
from tillcast.errors import PanelError
from tillcast.functions.dates import working_days_in_month
from tillcast.functions.numbers import round_to_bigint, rounded_quotient
from tillcast.operators.hierarchy import (
    DEPARTMENT_HIERARCHY,
    ITEM_HIERARCHY,
    Hierarchy,
    approx_distinct_counts,
    rollup,
)
from tillcast.operators.panel import MonthSpan, fill_gaps, require_unique_index
from tillcast.operators.workdays import count_working_days, build_date_spine
from tillcast.plans import hierarchy
from tillcast.plans.shared_sql import label_aggregated_keys

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = months(2014, 1, 6)


def test_working_day_counts_for_known_years(spark):
    counts = [
        days
        for _, days in collect_sorted_tuples(
            count_working_days(
                build_date_spine(spark, MonthSpan(date(2011, 1, 1), JANUARY))
            )
        )
    ]
    assert counts[:12] == [20, 19, 23, 21, 21, 22, 20, 23, 21, 20, 20, 22]
    assert counts[-12:] == [21, 19, 21, 22, 21, 21, 22, 21, 21, 22, 18, 22]


def test_closed_form_working_days_match_date_spine_over_four_centuries(spark):
    counts_df = count_working_days(
        build_date_spine(spark, MonthSpan(date(1800, 1, 1), date(2199, 1, 1)))
    )
    assert collect_sorted_tuples(
        counts_df.selectExpr(
            "count(1)", f"count_if(days = {working_days_in_month('month')})"
        )
    ) == [(4800, 4800)]


def test_rounds_half_to_even(spark):
    totals_df = spark.sql("SELECT explode(array(10, 30, 50, -50, 50.01)) AS total")
    rounded = totals_df.selectExpr(
        rounded_quotient("total", "20"), round_to_bigint("double(total) / 20")
    ).collect()
    assert [tuple(row) for row in rounded] == [(0, 0), (2, 2), (2, 2), (-2, -2), (3, 3)]


def test_fills_gaps_within_series_or_given_span(spark):
    rows = [("a", FEBRUARY, 5), ("a", APRIL, None), ("a", MAY, 7)]
    panel_df = spark.createDataFrame(rows, "key string, month date, value int")
    expected_within_series = [
        (FEBRUARY, 5, False),
        (MARCH, 0, True),
        (APRIL, None, False),
        (MAY, 7, False),
    ]
    assert (
        collect_sorted_tuples(fill_gaps(panel_df, ["key"], ["value"]).drop("key"))
        == expected_within_series
    )
    full_span_df = fill_gaps(panel_df, ["key"], ["value"], MonthSpan(JANUARY, JUNE))
    assert collect_sorted_tuples(full_span_df.drop("key")) == [
        (JANUARY, 0, True),
        *expected_within_series,
        (JUNE, 0, True),
    ]


@pytest.mark.parametrize("extra", [MAY, None])
def test_rejects_duplicate_or_null_month(spark, extra):
    panel_df = spark.createDataFrame(
        [("a", APRIL), ("a", MAY), ("b", MAY), ("a", extra)], "key string, month date"
    )
    with pytest.raises(PanelError, match="1 null or repeated"):
        require_unique_index(panel_df, ["key"])


def test_levels_are_cross_product_of_product_and_geography():
    assert DEPARTMENT_HIERARCHY.levels == [0, 1, 3, 4, 5, 7, 12, 13, 15]
    assert len(ITEM_HIERARCHY.levels) == 12


def test_rollup_supports_custom_hierarchy_keys(spark):
    leaves_df = spark.createDataFrame(
        [("x", "north", 1), ("x", "south", 2)], "brand string, area string, units int"
    )
    nodes_df = rollup(
        leaves_df,
        Hierarchy(product=("brand",), geography=("area",)),
        [],
        {"units": "sum(units)"},
    )
    assert collect_sorted_tuples(nodes_df, "level", "units") == [
        (0, 1),
        (0, 2),
        (1, 3),
        (2, 1),
        (2, 2),
        (3, 3),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_distinct_counts_are_exact_at_low_cardinality(
    request, result_of, folder
):
    data_dir = request.getfixturevalue(folder)
    keys = ", ".join(LEAF_COLUMNS)
    query = f"""
        SELECT {label_aggregated_keys(keys)}, month, n_rows, selling_items
        FROM (SELECT {keys}, month, count(*) AS n_rows, count(DISTINCT item_id) AS selling_items FROM item_months
              WHERE month IS NOT NULL AND qty_sold > 0
              GROUP BY month, ROLLUP (cat_id, dept_id), ROLLUP (state_id, store_id))"""
    exact = run_sql(query, data_dir).to_pandas()
    estimated = result_of(hierarchy.approx_selling_items, data_dir)
    assert len(exact) == len(estimated) == len(exact.merge(estimated))


def test_approx_distinct_counts_are_close_and_ignore_duplicates_at_high_cardinality(
    spark,
):
    items_df = spark.range(150_000).selectExpr(
        "string(id % 3) AS area", "'x' AS brand", "string(id div 2) AS item"
    )
    tree = Hierarchy(product=("brand",), geography=("area",))
    counts, counts_with_duplicates = (
        collect_sorted_tuples(
            approx_distinct_counts(df, tree, [], "item"), "level", "area", "n_distinct"
        )
        for df in (items_df, items_df.union(items_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert all(
        estimate == pytest.approx(75_000 if level % 2 else 50_000, rel=0.05)
        for level, _, estimate in counts
    )
