"""Connected components of a graph given as an edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.keyed import lookup_join
from tillcast.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``high``, ``low``) with high > low, return each ``high`` once with its component's minimum node.

    This alternates the small-star and large-star steps of Kiveris et al. (2014), "Connected components in MapReduce
    and beyond". The edge count never grows, a path of n nodes takes about log n iterations, and no node's adjacency
    list is ever collected.
    """
    edges = materialise(edges.distinct())
    while True:
        # Small-star: connect each node and its smaller neighbours to its minimum neighbour.
        joined_df = lookup_join(edges, F.col("high"), _min_neighbours(edges), "lowest")
        new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
            F.col("low")
        )
        edges = materialise(
            joined_df.select(
                new_high.alias("high"), F.col("lowest").alias("low")
            ).distinct()
        )
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        min_neighbours_df = _min_neighbours(edges)
        if min_neighbours_df.filter("n_rows > 1").isEmpty():
            return edges
        joined_df = lookup_join(edges, F.col("low"), min_neighbours_df, "lowest")
        edges = materialise(
            joined_df.select("high", F.coalesce("lowest", "low").alias("low"))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and total degree of each node that has a smaller neighbour."""
    endpoints_df = edges.selectExpr("stack(2, high, low, low, NULL) AS (key, lower)")
    node_stats_df = endpoints_df.groupBy("key").agg(
        F.min("lower").alias("value"), F.count("*").alias("n_rows")
    )
    return materialise(node_stats_df.filter("value IS NOT NULL"))


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of ``left[i]`` and ``right[i]`` by in-memory union-find. A set's label is its smallest index."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels
