import re

from tests.support import assert_same_rows
from tillcast.operators.hierarchy import ITEM_HIERARCHY, rollup, staged_item_rollup


def item_leaves(spark):
    pairs = [
        (store, item) for store in range(5) for item in range(7) if (store + item) % 3
    ]
    rows = [
        (
            f"T{store % 2}",
            f"S{store}",
            f"C{item // 4}",
            f"D{item // 2}",
            f"I{item}",
            store * item,
        )
        for store, item in pairs
    ]
    return spark.createDataFrame(
        [*rows, (None, "S9", "C0", None, "I0", 5)], [*ITEM_HIERARCHY.keys, "units"]
    )


def test_staged_rollup_matches_plain_rollup(spark):
    leaves_df = item_leaves(spark)
    aggregations = {"units": "sum(units)"}
    staged_df = staged_item_rollup(leaves_df, ITEM_HIERARCHY, aggregations)
    plain_df = rollup(leaves_df, ITEM_HIERARCHY, [], aggregations)
    assert_same_rows(staged_df.select(*plain_df.columns), plain_df.toArrow())
