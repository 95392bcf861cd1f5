import math
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    collect_records,
    with_conflicting_columns,
)
from tillcast.llm import jobs, keyed
from tillcast.llm.mixing import cyclic_weights, mix_sources, named_weights, plan_mix


def brute_force_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: weight * size_per_weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]


def reference_uniform_hash(doc_id, seed=0):
    """Map an id to [0, 1) using the top 53 bits of its XXH64 hash, seeded with the hash of ``seed``."""
    return (
        xxh64_intdigest(
            struct.pack("<q", doc_id), xxh64_intdigest(struct.pack("<q", seed), 42)
        )
        >> 11
    ) / 2**53


def test_job_matches_reference_targets_and_sampling_without_python_udfs(
    spark, corpus_dir, texts
):
    result_df = jobs.source_mix(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    rows_by_id = collect_by_id(result_df)
    docs = collect_records(jobs.read_documents(spark, corpus_dir))
    sizes = Counter()
    for doc in docs:
        doc["size"] = len((doc["text"] or "").encode().split())
        sizes[doc["source"]] += doc["size"]
    targets = brute_force_targets(sizes)
    for doc in docs:
        row = rows_by_id[doc["doc_id"]]
        source = doc["source"]
        assert (row["size"], row["source_size"]) == (doc["size"], sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        base_copies, fraction = divmod(targets[source] / sizes[source], 1)
        assert (
            row["taken"]
            == (base_copies + (reference_uniform_hash(doc["doc_id"]) < fraction))
            * doc["size"]
            <= 3 * doc["size"]
        )


def test_sampling_error_matches_independent_draws_and_stays_within_four_sigma(spark):
    docs = spark.range(100_000).selectExpr(
        "id AS doc_id", "string(id % 200) AS source", "1 + id % 97 AS n"
    )
    mix_plan_df = plan_mix(docs, cyclic_weights(jobs.SOURCE_WEIGHTS), size=F.col("n"))
    z_score_expr = "sum((copies - rate) * size) / sqrt(sum(rate % 1 * (1 - rate % 1) * size * size)) AS deviations"
    z_scores = [
        row["deviations"]
        for row in collect_records(
            mix_plan_df.groupBy("source").agg(F.expr(z_score_expr))
        )
    ]
    assert (
        max(map(abs, z_scores)) < 4
        and 0.85 < math.hypot(*z_scores) / math.sqrt(len(z_scores)) < 1.15
    )


def test_job_reports_duplicate_rows_separately(spark, tmp_path):
    docs = make_documents_df(
        spark, ["a b", "a b", "w " * 100], ids=[1, 1, 2], source=["rare", "rare", "web"]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_records(jobs.source_mix(spark, str(tmp_path)))
    assert (
        len(rows) == 3
        and [(row["size"], row["taken"]) for row in rows if row["doc_id"] == 1]
        == [(2, 6)] * 2
    )


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"Z": 1, "a": 30, "b": 25, "￿": 300, "\U00010000": 0, None: 200}
    docs = make_documents_df(
        spark, ["w " * size for size in sizes.values()], source=list(sizes)
    )
    rows = collect_records(plan_mix(docs, cyclic_weights([5, 2, 1])))
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        brute_force_targets(sizes)
    )
    assert {row["source"]: row["copies"] for row in rows if row["rate"] % 1 == 0} == {
        "Z": 3,
        "a": 3,
        "\U00010000": 0,
    }


def test_mix_approximates_targets_regardless_of_join_strategy(spark, monkeypatch):
    source_expr = "CASE WHEN id < 8000 THEN 'web' WHEN id < 9500 THEN 'books' ELSE 'spam' END AS source"
    docs = spark.range(10_000).selectExpr(
        "id AS doc_id", "'one two' AS text", source_expr
    )
    weight_fn = named_weights({"web": 2, "books": 1})
    copy_counts = Counter(
        (row["doc_id"], row["source"])
        for row in collect_records(mix_sources(docs, weight_fn))
    )
    assert Counter(source for _, source in copy_counts.elements()) == pytest.approx(
        {"web": 6667, "books": 3333}, rel=0.03
    )
    assert {
        copies for (_, source), copies in copy_counts.items() if source == "books"
    } == {2, 3}

    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 2)
    sort_merge_df = mix_sources(docs.repartition(3), weight_fn)
    assert "SortMergeJoin" in get_physical_plan(sort_merge_df)
    assert (
        Counter(
            (row["doc_id"], row["source"]) for row in collect_records(sort_merge_df)
        )
        == copy_counts
    )
    assert {
        row["doc_id"] for row in collect_records(mix_sources(docs, weight_fn, seed=1))
    } != {doc_id for doc_id, _ in copy_counts}


def test_handles_edge_case_rows(spark):
    texts = ["a b", "a b", "c", None, "", "d e f g"]
    sources = ["x", "x", None, "y", None, "z"]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[1, 1, None, 3, 4, 5], source=sources)
    )
    mixed_df = mix_sources(docs, named_weights({"x": 8, None: 1, "y": 5, "z": -1}))
    assert mixed_df.columns == docs.columns
    rows = collect_records(mixed_df)
    assert (
        Counter(row["doc_id"] for row in rows) == {1: 4, None: 1, 4: 1}
        and rows[0]["size"] == "mine"
    )
    assert {
        row["size"]
        for row in collect_records(
            plan_mix(docs, named_weights({}, 1), size=F.length("text"))
        )
    } == {0, 1, 3, 7}
    assert collect_records(mix_sources(docs.limit(0), cyclic_weights([1]))) == []
