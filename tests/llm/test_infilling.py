import re
from hashlib import sha256

import pytest

from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    collect_records,
    with_conflicting_columns,
)
from tillcast.llm import infilling, jobs


def reference_infilling(doc_id, text, seed=7, percent=100, spm_percent=50):
    """Return the line count, fill-in-the-middle format, prefix length, middle length and output text."""
    text = text or ""
    hash_hex = sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    draws = [int(hash_hex[i : i + 8], 16) for i in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= percent
    ):
        return len(lines), "plain", None, None, text
    start, end = sorted(value % (len(lines) + 1) for value in draws[:2])
    prefix, middle, suffix = map(
        "".join, (lines[:start], lines[start:end], lines[end:])
    )
    if draws[3] % 100 < spm_percent:
        return (
            len(lines),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(lines),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def digest(text):
    return sha256((text or "").encode()).hexdigest()


def collect_sorted_rows(df):
    return sorted((tuple(row.values()) for row in collect_records(df)), key=repr)


def test_job_matches_reference_with_one_shuffle_and_two_sorts(spark, corpus_dir, texts):
    result_df = jobs.infilling_round_trip(spark, corpus_dir)
    expected = []
    assert [
        get_physical_plan(result_df).count(operator)
        for operator in ("Exchange ", "Sort ")
    ] == [1, 2]
    for doc_id, text in enumerate(texts):
        *metadata, output = reference_infilling(doc_id, text)
        expected.append((doc_id, *metadata, digest(output), digest(text)))
    assert collect_sorted_rows(result_df) == sorted(expected, key=repr)


def test_training_texts_match_reference(spark, corpus_dir, texts):
    actual = {
        row["doc_id"]: row["text"]
        for row in collect_records(jobs.infilling_texts(spark, corpus_dir))
    }
    assert actual == {
        doc_id: reference_infilling(doc_id, text)[-1]
        for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("piece_bytes", [1, 7])
def test_edge_case_rows_round_trip_for_any_chunk_size(spark, piece_bytes):
    texts = [
        None,
        "",
        "\n",
        "\n\n\n",
        "é\r\n日本\n\U0001f600",
        "<\nP>\n<",
        "a <M> b\nc",
        "<P>",
        "x" * 300 + "\ny\n",
    ] * 12
    ids = [None] * 9 + [5] * 18 + list(range(-9, 72))
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, ids, piece=texts, origin=texts)
    )
    chunks_df = infilling.build_infilling_chunks(docs, 3, 80, 30, piece_bytes)
    rows = [
        (doc_id, reference_infilling(doc_id, text, 3, 80, 30), text or "")
        for doc_id, text in zip(ids, texts)
    ]
    expected = sorted(
        ((doc_id, reference[1], reference[4]) for doc_id, reference, _ in rows),
        key=repr,
    )
    assert collect_sorted_rows(infilling.concat_chunks(chunks_df)) == expected
    restored = collect_sorted_rows(
        infilling.concat_chunks(infilling.restore_chunks(chunks_df))
    )
    assert restored == sorted(
        ((doc_id, reference[1], text) for doc_id, reference, text in rows), key=repr
    )
    assert chunks_df.selectExpr("max(length(piece))").first()[0] == piece_bytes + len(
        "<P>"
    )
    assert infilling.compute_round_trip_digests(
        infilling.build_infilling_chunks(docs.limit(0))
    ).isEmpty()


def test_round_trip_detects_swapped_sentinels_in_output(spark):
    text = "".join(f"line {number}\n" for number in range(50))
    chunks_df = infilling.build_infilling_chunks(
        make_documents_df(spark, [text]), percent=100
    )
    swapped_df = chunks_df.selectExpr(
        *chunks_df.columns[:4],
        "binary(translate(string(piece), 'PS', 'SP')) AS piece",
        "about",
    )
    assert infilling.compute_round_trip_digests(
        chunks_df
    ).first().restored_sha256 == digest(text)
    assert infilling.compute_round_trip_digests(
        swapped_df
    ).first().restored_sha256 != digest(text)


def test_duplicate_ids_do_not_cause_partition_skew(spark):
    docs = spark.range(0, 4000, 1, 40).selectExpr(
        "1L AS doc_id", "'same\\ntext' AS text"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = collect_records(
            infilling.compute_round_trip_digests(
                infilling.build_infilling_chunks(docs)
            ).selectExpr("spark_partition_id() AS part")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == 4000 and len({row["part"] for row in rows}) > 4
