import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    random_text,
    collect_records,
    with_conflicting_columns,
)
from tests.support import get_physical_plan as formatted_plan
from tillcast.llm import jobs, keyed, simhash
from tillcast.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_hamming_pairs(fingerprints, max_distance=3):
    return [
        (a, b)
        for b in range(len(fingerprints))
        for a in range(b)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, corpus_dir, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    components = reference_connected_components(
        len(texts), brute_force_hamming_pairs(fingerprints)
    )
    rows_by_id = collect_by_id(jobs.near_duplicates(spark, corpus_dir))
    assert [list(rows_by_id[doc_id].values()) for doc_id in range(len(texts))] == [
        [doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id]]
        for doc_id in range(len(texts))
    ]
    assert components[-1] == len(texts) - 2


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_trie_join_connects_exactly_the_pairs_within_hamming_distance(distance):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    keys = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    expected = reference_connected_components(
        len(keys), brute_force_hamming_pairs(keys.view(np.uint64).tolist(), distance)
    )
    assert simhash.self_join_tries(keys, np.array([0]), distance).tolist() == expected


def test_dense_cluster_avoids_pairwise_comparison(monkeypatch):
    pair_counts = []
    original_child_pairs = simhash._child_pairs
    monkeypatch.setattr(
        simhash,
        "_child_pairs",
        lambda *args: pair_counts.append(len(args[0].T)) or original_child_pairs(*args),
    )
    keys = np.arange(1 << 16)
    assert not simhash.self_join_tries(keys, np.array([0]), 3).any()
    n_close_pairs = len(keys) * (16 + 120 + 560) // 2
    assert sum(pair_counts) < n_close_pairs / 10


def test_splitting_large_tries_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_TRIE_KEYS", 20)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 10)
    texts = [
        f"{random_text('base', 300)} {random_text(i, 1 + i % 12)}" for i in range(300)
    ]
    components = reference_connected_components(
        len(texts), brute_force_hamming_pairs(list(map(plain_fingerprint, texts)))
    )
    rows_by_id = collect_by_id(
        simhash.near_duplicate_groups(make_documents_df(spark, texts))
    )
    assert [
        rows_by_id[doc_id]["component_id"] for doc_id in range(len(texts))
    ] == components
    assert 1 < len(set(components)) < 200


def test_connected_components_on_chains_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(30, 60), 30)
    edges = [*zip(range(29), range(1, 30)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    edges += [rng.sample(range(60, 200), 2) for _ in range(90)]
    edge_table = pa.table({"high": list(map(max, edges)), "low": list(map(min, edges))})
    actual = sorted(
        map(tuple, connected_components(spark.createDataFrame(edge_table)).collect())
    )
    assert actual == [
        (node, label)
        for node, label in enumerate(reference_connected_components(200, edges))
        if node != label
    ]


@pytest.mark.parametrize(
    "removals, shuffles",
    [(keyed.MAX_BROADCAST_REMOVALS, 0), (4, 1)],
    ids=["list", "bitmap"],
)
def test_removes_duplicates_without_shuffling_other_texts(
    spark, monkeypatch, no_broadcasts, removals, shuffles
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_REMOVALS", removals)
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(spark, [random_text(i % 300, 30) for i in range(320)])
    )
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput \[\d+\]: \[.*\btext#",
                formatted_plan(deduplicated_df),
            )
        )
        == shuffles
    )
    assert sorted(collect_by_id(deduplicated_df)) == list(range(300))


def test_handles_edge_case_rows(spark):
    text = random_text("odd", 40)
    texts = [
        text,
        text,
        text.upper().replace(" ", "\n\t"),
        text,
        None,
        "",
        "other words",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[-7, -7, 3, None, 9, 5, 6])
    )
    groups = [
        (row["doc_id"], row["component_id"])
        for row in collect_records(simhash.near_duplicate_groups(docs))
    ]
    assert groups == [(-7, -7), (-7, -7), (3, -7), (None, None), (9, 5), (5, 5), (6, 6)]
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [-7, 5, 6]
    assert collect_records(simhash.drop_near_duplicates(docs.limit(0))) == []
