"""Nearest neighbour search by inner product, with one vantage-point tree (Yianilos 1993) per shard of vectors."""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns, aggregate_by
from tillcast.llm.buffers import concat_ranges, run_lengths, run_starts
from tillcast.llm.columns import column
from tillcast.llm.keyed import lookup_join
from tillcast.llm.vantage_cells import partition_into_shards
from tillcast.sources.scratch import materialise

LEAF_ROWS = 256
# Number of queries per vectorised tree traversal.
_QUERY_BATCH_SIZE = 128
# Floating-point tolerances on the unit sphere, for inner products and for the distances derived from them.
_PRODUCT_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for each query's ``k`` largest inner products.

    Vectors are partitioned by vantage points into shards of about ``shard_rows``, and each shard's tree is built
    once. A query searches its most promising shard first, then only the shards that could improve its top k. Each
    task searches one tree for up to about ``block_rows`` queries; lower both settings for vectors with many hundreds
    of dimensions. A subtree is pruned if its distance lower bound, scaled by ``relax``, exceeds the current k-th best
    distance. The scaling is limited by the subtree's width, so a tight cluster far from the query is still searched.
    ``relax=1`` is exact, and larger values trade recall for speed. Scores are always exact, in double precision, and
    ties are broken by the smaller id.

    A query never matches its own id, and returns fewer than ``k`` rows if there are too few candidates. Rows are
    dropped if the id is null, or if the vector is null, empty, all zeros, or contains a null or non-finite value. Only
    vectors of the same dimension are compared. Duplicate rows count once. Distinct vectors that share an id are
    separate candidates and are sharded like any others; as queries they share one ranking. Other columns are ignored.
    """
    if k < 1 or relax < 1:
        raise ValueError("Both k and relax must be at least 1.")
    sharded, cells = partition_into_shards(
        _prepare_vectors(vectors, id_column, vector_column), shard_rows
    )
    if not len(cells.points):
        return _rank_top_k(
            vectors.sparkSession.createDataFrame(_HITS_SCHEMA.empty_table()), k
        )

    def build_tree(shard: pa.Table) -> pa.Table:
        tree = cloudpickle.dumps(VantageTree(*_to_sorted_matrix(shard), copies=k + 1))
        return pa.table(
            {"shard": shard["shard"][:1], "length": shard["length"][:1], "tree": [tree]}
        )

    trees = materialise(
        sharded.groupBy("shard", "length").applyInArrow(
            build_tree, "shard long, length int, tree binary"
        )
    )
    search_shards = partial(_visit, trees, k=k, relax=relax, block_rows=block_rows)
    query_df = _prepare_vectors(queries, id_column, vector_column).distinct()
    query_df = materialise(
        query_df.withColumn(
            "shards", F.array(cells.home_shard(F.col("vector"), F.col("digest")))
        )
    )
    home_hits = _rank_top_k(search_shards(query_df), k)
    if cells.first_shards[-1] + cells.n_shards[-1] == 1:
        return home_hits

    home_hits = materialise(home_hits)
    thresholds = home_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    other_shards = F.array_except(
        cells.shards_reaching(F.col("vector"), F.col("bar")), "shards"
    )
    other_hits = search_shards(
        materialise(
            query_df.join(thresholds, "id", "left")
            .withColumn("shards", other_shards)
            .drop("bar")
        )
    )
    return _rank_top_k(home_hits.drop("rank").unionByName(other_hits), k)


def _visit(
    trees: DataFrame, routes: DataFrame, k: int, relax: float, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` hits in each of its ``shards``. Trees are replicated once per block of queries."""

    def search_block(tree_table: pa.Table, block: pa.Table) -> pa.Table:
        if not len(tree_table) or not len(block):
            return _HITS_SCHEMA.empty_table()
        tree, (query_ids, points) = pickle.loads(
            tree_table["tree"][0].as_buffer()
        ), _to_sorted_matrix(block)
        batches = (
            slice(start, start + _QUERY_BATCH_SIZE)
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            pa.table(
                list(tree.search(query_ids[batch], points[batch], k, relax)),
                schema=_HITS_SCHEMA,
            )
            for batch in batches
        )

    probes = with_sql_columns(routes, shard="explode(shards)").drop("shards")
    shard_load = aggregate_by(
        probes.selectExpr("shard AS key"), ["key"], n_rows="count(1)"
    )
    shard_load = materialise(
        with_sql_columns(shard_load, value=f"ceil(n_rows / {block_rows})")
    )
    probes = with_sql_columns(
        lookup_join(probes, F.col("shard"), shard_load, "block"),
        block="pmod(xxhash64(digest), block)",
    )
    replicas = with_sql_columns(
        lookup_join(trees, F.col("shard"), shard_load, "block"),
        block="explode(sequence(0L, block - 1))",
    )
    group_keys = ("shard", "block", "length")
    cogrouped = replicas.groupBy(*group_keys).cogroup(probes.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search_block, "query_id long, vec_id long, score double"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    rows = rows.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("vector", lambda value: value != 0)
    rows = rows.filter(F.isnotnull("id") & is_finite & is_nonzero)
    return rows.withColumns(
        {"length": F.size("vector"), "digest": F.xxhash64("id", "vector")}
    )


def _to_sorted_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vector matrix sorted by id, so that a retried task builds the same tree."""
    rows = rows.sort_by([("id", "ascending"), ("digest", "ascending")])
    values = rows["vector"].combine_chunks().flatten().to_numpy()
    return rows["id"].to_numpy(), values.reshape(len(rows), -1)


class _BoundedSubtree(NamedTuple):
    """A subtree with the minimum and maximum distance of its points from the parent's vantage point."""

    nearest: float
    farthest: float
    node: _InternalNode | np.ndarray

    def gap(self, distances: np.ndarray, relax: float) -> np.ndarray:
        """Return the relaxed lower bound on the distance to this subtree for queries at ``distances`` from the vantage point.

        ``relax`` scales only the part of the bound up to half the subtree's distance range. Points can form a tight
        cluster far from the query, as happens when one large-norm vector dominates the mapping onto the sphere. Their
        distances are then nearly equal, and scaling the whole bound would prune the best matches along with the rest.
        """
        lower_bound = (
            np.maximum(self.nearest - distances, distances - self.farthest)
            - _DISTANCE_SLACK
        )
        return lower_bound + (relax - 1) * np.minimum(
            lower_bound, (self.farthest - self.nearest) / 2
        )


class _InternalNode(NamedTuple):
    vantage: np.ndarray
    inner: _BoundedSubtree
    outer: _BoundedSubtree


class VantageTree:
    """A vantage-point tree for maximum inner product search.

    An extra coordinate maps all vectors onto the unit sphere (Bachrach et al. 2014), where a larger inner product
    means a smaller Euclidean distance and the triangle inequality applies. Leaves are arrays of row indices.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, copies: int):
        """Index rows that are sorted by ascending id, keeping only the first ``copies`` of any identical vectors."""
        group_ids = np.unique(
            vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
        )[1]
        rows = _first_n_per_key(np.argsort(group_ids, kind="stable"), group_ids, copies)
        self.ids, self.vectors = ids[rows], vectors[rows]
        self.root = self._grow(np.arange(len(rows)))

    def __getstate__(self) -> dict:
        """Exclude the cached ``points`` from pickling; they are larger than the vectors and cheap to recompute."""
        return {name: value for name, value in vars(self).items() if name != "points"}

    @cached_property
    def points(self) -> np.ndarray:
        """The vectors mapped onto the unit sphere."""
        scaled = self.vectors.astype(np.float64)
        scaled /= np.abs(scaled).max()
        sq_norms = np.square(scaled).sum(axis=1)
        return np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)]) / np.sqrt(
            sq_norms.max()
        )

    def _grow(self, rows: np.ndarray) -> _InternalNode | np.ndarray:
        if len(rows) <= LEAF_ROWS:
            return rows
        # Use the last row: it is the farthest from the parent's vantage point, and outliers give the best splits.
        vantage = self.points[rows[-1]]
        distances = _distance_from_dot_products(self.points[rows] @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        return _InternalNode(
            vantage,
            *(
                _BoundedSubtree(*distances[half[[0, -1]]], self._grow(rows[half]))
                for half in halves
            ),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query ids, vector ids and scores of up to ``k`` hits per query."""
        queries = queries.astype(np.float64)
        query_idx, vector_idx = self._candidates(query_ids, queries, k, relax)
        # Accumulate one dimension at a time, so that identical vectors get identical scores regardless of position.
        scores = np.zeros(len(query_idx))
        for query_values, vector_values in zip(queries.T, self.vectors.T):
            scores += query_values[query_idx] * vector_values[vector_idx]
        top_k = _first_n_per_key(
            np.lexsort((self.ids[vector_idx], -scores, query_idx)), query_idx, k
        )
        return query_ids[query_idx[top_k]], self.ids[vector_idx[top_k]], scores[top_k]

    def _candidates(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float
    ) -> tuple[np.ndarray, ...]:
        """Return paired query and vector indices for each query's top ``k``, including ties within rounding tolerance."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        points = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        # Running top k inner products per query. Column 0 holds the smallest, which is the pruning threshold.
        top_k = np.full((len(points), k), -np.inf)
        candidates = []

        def iter_leaves(
            node: _InternalNode | np.ndarray,
            active: np.ndarray,
            is_home: np.ndarray,
            first_pass: bool,
        ) -> Iterator[tuple]:
            """Yield leaves with their queries: the home leaf on the first pass, other unpruned leaves on the second."""
            if isinstance(node, np.ndarray):
                yield node, active[is_home == first_pass]
                return
            distances = _distance_from_dot_products(points[active] @ node.vantage)
            is_inside = distances <= node.inner.farthest
            for child, is_home_child in (
                (node.inner, is_home & is_inside),
                (node.outer, is_home & ~is_inside),
            ):
                should_visit = (
                    is_home_child
                    if first_pass
                    else child.gap(distances, relax)
                    <= _distance_from_dot_products(top_k[active, 0])
                )
                if should_visit.any():
                    yield from iter_leaves(
                        child.node,
                        active[should_visit],
                        is_home_child[should_visit],
                        first_pass,
                    )

        for first_pass in (True, False):
            for rows, active in iter_leaves(
                self.root,
                np.arange(len(points)),
                np.ones(len(points), bool),
                first_pass,
            ):
                is_not_self = query_ids[active, None] != self.ids[rows]
                products = np.where(
                    is_not_self, points[active] @ self.points[rows].T, -np.inf
                )
                top_k[active] = np.partition(
                    np.hstack([top_k[active], products]), -k, axis=1
                )[:, -k:]
                query_pos, row_pos = np.nonzero(
                    is_not_self & (products >= top_k[active, :1] - _PRODUCT_SLACK)
                )
                candidates.append(
                    (active[query_pos], rows[row_pos], products[query_pos, row_pos])
                )
        query_idx, vector_idx, products = map(np.concatenate, zip(*candidates))
        in_top_k = products >= top_k[query_idx, 0] - _PRODUCT_SLACK
        return query_idx[in_top_k], vector_idx[in_top_k]


def _distance_from_dot_products(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _first_n_per_key(order: np.ndarray, keys: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` indices per key from ``order``, which must sort ``keys``."""
    starts = run_starts(keys[order])
    return order[
        concat_ranges(starts, np.minimum(run_lengths(starts, len(order)), count))
    ]
