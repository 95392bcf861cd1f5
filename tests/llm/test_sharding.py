import struct
from hashlib import shake_128
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    collect_records,
    with_conflicting_columns,
)
from tillcast.llm import jobs
from tillcast.llm.sharding import FeistelPermutation, assign_shards, write_shards


def reference_shuffle_position(row_number, n_rows, seed=0):
    """Permute one row number with an eight-round balanced Feistel network, cycle walking until it is in range."""
    radix = 2
    while radix * radix < n_rows:
        radix *= 2
    while True:
        left, right = divmod(row_number, radix)
        for round_key in struct.unpack("<8Q", shake_128(str(seed).encode()).digest(64)):
            round_hash = (right + round_key) % 2**64
            for shift, multiplier in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                round_hash = (
                    (round_hash ^ (round_hash // 2**shift)) * multiplier % 2**64
                )
            left, right = right, left ^ (round_hash % radix)
        row_number = right * radix + left
        if row_number < n_rows:
            return row_number


@pytest.mark.parametrize("rows", [1, 2, 4, 5, 17, 1000, 4097, 3 * 10**12])
def test_permutation_matches_scalar_feistel_network_with_cycle_walking(rows):
    row_numbers = range(0, rows, rows // 500 + 1)
    assert FeistelPermutation(rows, 3).position_of(row_numbers).tolist() == [
        reference_shuffle_position(row_number, rows, 3) for row_number in row_numbers
    ]


@pytest.mark.parametrize("rows", [0, 1, 2, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(rows):
    permutation = FeistelPermutation(rows, seed=3)
    positions = permutation.position_of(np.arange(rows))
    assert (
        sorted(positions) == permutation.row_at(positions).tolist() == list(range(rows))
    )


def test_permutation_is_uncorrelated_and_scales_to_trillions_of_rows():
    row_numbers = np.arange(20_000)
    seed0_positions, seed1_positions = (
        FeistelPermutation(len(row_numbers), seed).position_of(row_numbers)
        for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [row_numbers, seed0_positions, seed1_positions, np.roll(seed0_positions, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.03
    large_permutation = FeistelPermutation(3 * 10**12)
    sampled_rows = row_numbers * 10**8
    assert (
        large_permutation.row_at(large_permutation.position_of(sampled_rows))
        == sampled_rows
    ).all()


def test_job_fills_shards_evenly_without_gaps(spark, corpus_dir, texts):
    rows_by_id = collect_by_id(jobs.shard_manifest(spark, corpus_dir))
    for doc_id, text in enumerate(texts):
        text_bytes = (text or "").encode()
        position = reference_shuffle_position(doc_id, len(texts))
        expected = [
            doc_id,
            len(text_bytes) + 16,
            crc32(text_bytes),
            "rows",
            position % 40,
            position // 40,
            None,
            doc_id,
        ]
        assert list(rows_by_id[doc_id].values()) == expected


def test_shard_assignments_are_independent_of_partitioning_and_written_in_order(
    spark, tmp_path
):
    docs = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id", "sha2(string(id), 512) AS text"
    )
    sharded_df, other_sharded_df = (
        assign_shards(docs.repartition(n_partitions), 3, seed=5)
        for n_partitions in (2, 7)
    )
    assert sharded_df.exceptAll(other_sharded_df).isEmpty()
    write_shards(sharded_df, str(tmp_path / "shards"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df.limit(0), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(10_000))


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, ["a", "a", None, "", "b"], ids=[1, 1, None, 2, 1])
    )
    rows = sorted(
        collect_records(assign_shards(docs, 2)), key=lambda row: row["row_number"]
    )
    assert [row["doc_id"] for row in rows] == [None, 1, 1, 1, 2] and rows[0][
        "count"
    ] == "mine"
    assert sorted((row["shard"], row["slot"]) for row in rows) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert collect_records(assign_shards(docs.limit(0), 2)) == []
