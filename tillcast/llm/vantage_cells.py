"""Partition vectors into shards by vantage point, with score bounds for pruning shards at query time.

Each vector is assigned to the cell of its nearest vantage point. Nearby cells share a shard, and large cells are
hash-partitioned across several shards. By the triangle inequality, the score of any vector in a cell is at most the
vantage point's score plus the query norm times the cell radius.

Vectors of different lengths are treated as zero-padded, which preserves inner products.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns, broadcast_lookup_table, aggregate_by
from tillcast.llm.buffers import concat_ranges
from tillcast.llm.columns import uniform_hash, with_struct_fields
from tillcast.sources.scratch import materialise

CELLS_PER_SHARD, MAX_CELLS = 4, 4096
# Sample size for selecting vantage points: vectors per cell, and a cap on the total number of vector components.
SAMPLE_PER_CELL, MAX_SAMPLE_VALUES = 8, 1 << 22

_CHUNK_ROWS = 1024
# Floating-point tolerance, relative to the maximum score possible given a cell's radius and norm.
_DISTANCE_TOLERANCE = 1e-9


class VantageCells(NamedTuple):
    """Per-cell index metadata: vantage point, radius, maximum vector norm and shard range."""

    points: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    first_shards: np.ndarray
    n_shards: np.ndarray

    def home_shard(self, vector: Column, digest: Column) -> Column:
        """Return a shard of the cell with the top-scoring vantage point, which likely holds good neighbours."""

        def assign_home_shards(vectors: pa.Array, digests: pa.Array) -> pa.Array:
            scores = (
                queries @ points.T
                for queries, points in _iter_padded_chunks(vectors, self.points)
            )
            best_cells = np.concatenate(
                [chunk_scores.argmax(axis=1) for chunk_scores in scores]
            )
            return pa.array(
                self.first_shards[best_cells]
                + digests.to_numpy() % self.n_shards[best_cells]
            )

        return F.arrow_udf(assign_home_shards, "long")(vector, digest)

    def shards_reaching(self, vector: Column, min_score: Column) -> Column:
        """Return all shards that may hold a vector scoring at least ``min_score``. A null disables pruning."""

        def find_candidate_shards(vectors: pa.Array, min_scores: pa.Array) -> pa.Array:
            bounds = (
                row
                for padded in _iter_padded_chunks(vectors, self.points)
                for row in self._bounds(*padded)
            )
            cell_masks = (
                ~(bound < cutoff)
                for bound, cutoff in zip(
                    bounds, min_scores.to_numpy(zero_copy_only=False)
                )
            )
            shards = [
                np.unique(concat_ranges(self.first_shards[mask], self.n_shards[mask]))
                for mask in cell_masks
            ]
            return pa.array(shards, pa.list_(pa.int64()))

        return F.arrow_udf(find_candidate_shards, "array<long>")(vector, min_score)

    def _bounds(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        query_norms = _euclidean_norms(queries)[:, None]
        slack = _DISTANCE_TOLERANCE * (self.radii + self.norms)
        return np.minimum(
            queries @ points.T + query_norms * (self.radii + slack),
            query_norms * (self.norms + slack),
        )


def partition_into_shards(
    df: DataFrame, rows_per_shard: int
) -> tuple[DataFrame, VantageCells]:
    """Deduplicate rows of ``vector``, ``length`` and ``digest``, and assign each to a ``shard``.

    Each shard holds about ``rows_per_shard`` rows. Sampling is only used to select the vantage points; the bounds
    are computed over all rows.
    """
    n_rows, dim = df.selectExpr("count(1)", "coalesce(max(length), 1)").first()
    n_cells = min(CELLS_PER_SHARD * (n_rows // rows_per_shard), MAX_CELLS)
    n_sampled = min(SAMPLE_PER_CELL * n_cells, MAX_SAMPLE_VALUES // dim)
    sample_df = (
        df.filter(uniform_hash(F.col("digest")) * n_rows < n_sampled)
        .orderBy("digest")
        .limit(n_sampled)
    )
    points = _farthest_first_traversal(
        _to_matrix(
            sample_df.select("vector").toArrow()["vector"].combine_chunks(), dim
        ),
        n_cells,
    )

    def assign_cells(vectors: pa.Array) -> pa.Array:
        parts = []
        for chunk, padded_points in _iter_padded_chunks(vectors, points):
            cells = (
                2 * chunk @ padded_points.T - np.square(padded_points).sum(axis=1)
            ).argmax(axis=1)
            parts.append(
                [
                    cells,
                    _euclidean_norms(chunk - padded_points[cells]),
                    _euclidean_norms(chunk),
                ]
            )
        return pa.StructArray.from_arrays(
            list(map(np.concatenate, zip(*parts))), ["cell", "radius", "norm"]
        )

    assigned_df = with_struct_fields(
        df.distinct(),
        F.arrow_udf(assign_cells, "cell long, radius double, norm double")("vector"),
    )
    assigned_df = materialise(assigned_df)
    cell_stats_df = aggregate_by(
        assigned_df, ["cell"], size="count(1)", radius="max(radius)", norm="max(norm)"
    )
    cell_ids, sizes, radii, norms = (
        values.to_numpy() for values in cell_stats_df.toArrow().sort_by("cell").columns
    )
    starts = sizes.cumsum() - sizes
    cell_ranges = np.column_stack([cell_ids, starts, sizes]).tolist()
    cell_ranges = assigned_df.join(
        broadcast_lookup_table(
            df.sparkSession, cell_ranges, "cell long, start long, size long"
        ),
        "cell",
    )
    sharded_df = with_sql_columns(
        cell_ranges, shard=f"(start + pmod(digest, size)) div {rows_per_shard}"
    ).select(*df.columns, "shard")
    first_shards = starts // rows_per_shard
    last_shards = (starts + sizes - 1) // rows_per_shard
    return sharded_df, VantageCells(
        points[cell_ids], radii, norms, first_shards, last_shards - first_shards + 1
    )


def _farthest_first_traversal(sample: np.ndarray, n_points: int) -> np.ndarray:
    """Select points farthest-first (Gonzalez 1985), inserting each after its nearest already selected point."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    selected = [0]
    nearest = np.zeros(len(sample), int)
    sq_norms = np.square(sample).sum(axis=1)
    sq_dists = sq_norms + sq_norms[0] - 2 * (sample @ sample[0])
    for _ in range(min(n_points, len(sample)) - 1):
        farthest = sq_dists.argmax()
        selected.insert(selected.index(nearest[farthest]) + 1, farthest)
        new_sq_dists = sq_norms + sq_norms[farthest] - 2 * (sample @ sample[farthest])
        nearest[new_sq_dists < sq_dists], sq_dists = farthest, np.minimum(
            sq_dists, new_sq_dists
        )
    return sample[selected]


def _to_matrix(vectors: pa.Array, min_dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _iter_padded_chunks(
    vectors: pa.Array, points: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each chunk of vectors and the vantage points as matrices zero-padded to the same width."""
    for start in range(0, len(vectors), _CHUNK_ROWS):
        chunk = _to_matrix(vectors[start : start + _CHUNK_ROWS], points.shape[1])
        yield chunk, np.pad(points, ((0, 0), (0, chunk.shape[1] - points.shape[1])))


def _euclidean_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm of each row, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny)
    return max_abs * np.linalg.norm(matrix / max_abs[:, None], axis=1)
