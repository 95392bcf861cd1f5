"""Tests for series deduplication: a node with one child duplicates its series, which must not be fitted twice."""

import numpy as np

from tests.support import make_series_df, collect_sorted_tuples
from tillcast.models import families
from tillcast.operators.batches import series_udf


def test_duplicate_series_are_computed_once_and_share_the_result(spark):
    def compute_totals(matrix):
        return {"total": matrix.sum(axis=1), "n_computed": [len(matrix)] * len(matrix)}

    series_df = make_series_df(
        spark, a=[1, 2], b=[5, 2], c=[1, 2], d=[np.inf, 2], e=[5, 2], f=[3]
    ).coalesce(1)
    result_df = series_df.select(
        "name",
        series_udf(compute_totals, "total double, n_computed int")("values").alias(
            "found"
        ),
    )
    expected = [
        ("a", 3, 2),
        ("b", 7, 2),
        ("c", 3, 2),
        ("d", None, None),
        ("e", 7, 2),
        ("f", 3, 1),
    ]
    assert collect_sorted_tuples(result_df, "name", "found.*") == expected


def test_duplicate_series_share_a_partition_unless_constant(spark, monkeypatch):
    monkeypatch.setattr(families, "SERIES_PER_TASK", 5)
    series_df = make_series_df(
        spark, **{f"node_{i}": [1, 1 + i % 2] for i in range(40)}
    )
    assignments = (
        families._repartition_by_series(series_df)
        .selectExpr("values[1] AS last", "spark_partition_id() AS task")
        .toPandas()
    )
    n_constant_partitions, n_varying_partitions = assignments.groupby(
        "last"
    ).task.nunique()
    assert n_varying_partitions == 1 < n_constant_partitions
