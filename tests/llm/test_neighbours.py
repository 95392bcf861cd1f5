import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import with_conflicting_columns
from tillcast.llm import jobs, neighbours
from tillcast.llm.neighbours import VantageTree, nearest_neighbours


def brute_force_knn(ids, vectors, query_indices, k):
    hits = []
    for query_index in query_indices:
        scores = (vectors * vectors[query_index]).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if row != query_index][:k]
        hits += [
            (ids[query_index], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return hits


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def tree_recall(vectors, query_indices):
    ids, k = np.arange(len(vectors)), jobs.NEIGHBOURS
    exact = {
        (hit[0], hit[2]) for hit in brute_force_knn(ids, vectors, query_indices, k)
    }
    query_ids, neighbour_ids, _ = VantageTree(ids, vectors, copies=k + 1).search(
        query_indices, vectors[query_indices], k, jobs.PRUNING_FACTOR
    )
    return len(exact.intersection(zip(query_ids, neighbour_ids))) / len(exact)


def test_pruning_factor_one_is_exact_across_shards_norms_and_ties(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 8)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 4)) * rng.lognormal(size=(1500, 1))
    vectors[::3], vectors[1::10] = vectors[0] * 9, rng.integers(1, 4, size=(150, 4))
    ids = np.arange(len(vectors))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors.tolist()})
    )
    result_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 7 = 0"),
        k=10,
        shard_rows=400,
        block_rows=150,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        ids, vectors, ids[::7], 10
    )


def test_job_meets_recall_target(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    exact = {
        (hit[0], *hit[2:])
        for hit in brute_force_knn(ids, vectors, (ids % 20 == 0).nonzero()[0], 20)
    }
    actual = [
        (row.query_id, row.vec_id, row.score)
        for row in jobs.nearest_embeddings(spark, medium_dir).collect()
    ]
    assert len(actual) == len(exact) and len(exact.intersection(actual)) >= 0.95 * len(
        exact
    )


def test_larger_pruning_factor_lowers_recall(monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 16)
    vectors = np.random.default_rng(2).normal(size=(4000, 8))
    ids = np.arange(4000)
    tree = VantageTree(ids, vectors, copies=11)
    exact = {(hit[0], hit[2]) for hit in brute_force_knn(ids, vectors, ids[:100], 10)}
    hits_per_factor = [
        set(zip(*tree.search(ids[:100], vectors[:100], 10, factor)[:2]))
        for factor in (1, jobs.PRUNING_FACTOR, 50)
    ]
    assert all(len(hits) == len(exact) for hits in hits_per_factor)
    exact_recall, default_recall, aggressive_recall = (
        len(hits & exact) / len(exact) for hits in hits_per_factor
    )
    assert exact_recall == 1 and default_recall >= 0.95 and aggressive_recall < 0.9


@pytest.mark.parametrize("stretch", [3, 10])
@pytest.mark.parametrize(
    "dimensions, offset",
    [(64, 0), (4, 0), (64, 10)],
    ids=["even", "few axes", "narrow cone"],
)
def test_large_norm_outlier_does_not_degrade_recall_in_full_shard(
    dimensions, offset, stretch
):
    vectors = l2_normalise(
        np.random.default_rng(5).normal(offset, size=(16_000, dimensions))
    )
    vectors[-1] *= stretch
    assert tree_recall(vectors, np.arange(399, 16_000, 400)) >= 0.99


def test_recall_stays_high_for_queries_far_from_dense_cluster():
    vectors = np.random.default_rng(6).normal(size=(16_000, 64))
    vectors[20:] += 3
    assert tree_recall(l2_normalise(vectors), np.arange(20)) >= 0.99


def test_vectors_with_duplicate_ids_are_spread_across_shards_and_all_searched(
    spark, monkeypatch
):
    class SizeLimitedTree(VantageTree):
        def __init__(self, ids, vectors, copies):
            if len(ids) > 200:
                raise MemoryError(f"{len(ids)} vectors in one task")
            super().__init__(ids, vectors, copies)

    monkeypatch.setattr(neighbours, "VantageTree", SizeLimitedTree)
    embeddings_df = spark.range(1500).selectExpr(
        "least(id, 1000) AS vec_id", "array(1D, double(id)) AS embedding"
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 1000)"), k=2, shard_rows=100
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (1, 1, 1000, 1 + 1499),
        (1, 2, 1000, 1 + 1498),
        (1000, 1, 999, 1 + 1499 * 999),
        (1000, 2, 999, 1 + 1498 * 999),
    ]


def test_fraction_of_shards_probed_drops_with_more_shards_on_clustered_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(7)
    ids = np.arange(8000)
    probed_fractions = []
    original_visit = neighbours._visit
    vectors = l2_normalise(
        l2_normalise(rng.normal(size=(24, 32)))[ids % 24]
        + rng.normal(0, 0.02, (8000, 32))
    )
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": vectors.tolist()})
    )

    def spy_visit(trees, routes, **kwargs):
        assert trees.count() == trees.select("shard").distinct().count()
        probed_fractions.append(
            routes.selectExpr("avg(size(shards))").first()[0] / trees.count()
        )
        return original_visit(trees, routes, **kwargs)

    monkeypatch.setattr(neighbours, "_visit", spy_visit)
    for shard_rows in (2000, 200):
        result_df = nearest_neighbours(
            embeddings_df,
            embeddings_df.filter("vec_id % 97 = 0"),
            k=10,
            shard_rows=shard_rows,
        )
        assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
            ids, vectors, ids[::97], 10
        )
    few_shards_fraction, many_shards_fraction = np.reshape(
        probed_fractions, (2, 2)
    ).sum(axis=1)
    assert many_shards_fraction < min(few_shards_fraction / 3, 0.1)


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (2, [2.0, 5.0]),
        (1, [2.0, -1.0]),
        (3, [-1.0, 0.0]),
        (4, [1.0] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [9.0, None],
        [math.nan, 9.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=5), (None, [9.0, 9.0])]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id NOT BETWEEN 1 AND 3")
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]
    assert (
        nearest_neighbours(embeddings_df.limit(0), embeddings_df).isEmpty()
        and nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
    )
