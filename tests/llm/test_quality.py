import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    get_physical_plan,
    random_text,
    collect_records,
    with_conflicting_columns,
)
from tillcast.llm import jobs
from tillcast.llm.quality import QualityRule, apply_quality_rules


def reference_quality_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def test_job_matches_reference_in_single_projection(spark, corpus_dir, texts):
    result_df = jobs.quality_verdicts(spark, corpus_dir)
    assert not re.search(
        "Exchange|Python|Arrow|Generate|Aggregate", get_physical_plan(result_df)
    )
    rows_by_id = collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        expected = reference_quality_counts(text or "")
        assert {name: rows_by_id[doc_id][name] for name in expected} == expected
        assert not (rows_by_id[doc_id]["kept"] and expected["base_failed"])


def test_quality_filter_agrees_with_labels(spark, medium_dir):
    rows_by_id = collect_by_id(jobs.quality_verdicts(spark, medium_dir))
    labels = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    matches = [
        rows_by_id[row["doc_id"]]["kept"] == row["quality"]
        for row in labels
        if rows_by_id[row["doc_id"]]["n_words"] >= 50
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_each_rule_flags_its_own_violation(spark):
    lines = [f"the {random_text(i, 9)}" for i in range(10)]
    cases = {
        "\n".join(lines): [],
        "\n".join(lines[:4]): ["n_words"],
        " ".join(lines[:4] * 2): ["repeat_word_ratio"],
        "\n".join(f"{line} {'x' * 90}{i}" for i, line in enumerate(lines)): [
            "mean_word_length"
        ],
        "\n".join(f"{line}##" for line in lines): ["symbol_ratio"],
        " ".join(f"word{i}" for i in range(60)): ["stop_word_ratio"],
        "\n".join(lines).upper(): ["capital_ratio"],
        "\nmenu\n".join(lines): ["dup_line_ratio"],
        "\n".join(f" • {line}" for line in lines): ["bullet_line_ratio"],
        "\n".join(f"{line}... \r" for line in lines): ["ellipsis_line_ratio"],
    }
    assert [
        row["failed_rules"]
        for row in collect_records(
            apply_quality_rules(make_documents_df(spark, list(cases)))
        )
    ] == list(cases.values())


def test_handles_edge_case_rows_and_custom_rules(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, ["a b", "a b", "a b c", None, ""], ids=[1, 1, None, 2, 3]
        )
    )
    rows = collect_records(apply_quality_rules(docs, [QualityRule("n_words", 2, 2)]))
    assert [row["kept"] for row in rows] == [True, True, False, False, False]
    assert (
        rows[3]["symbol_ratio"] == 0
        and rows[0]["_record_0"] == "mine"
        and "KEPT" not in rows[0]
    )
    assert all(row["kept"] for row in collect_records(apply_quality_rules(docs, [])))
    assert collect_records(apply_quality_rules(docs.limit(0))) == []
    with pytest.raises(ValueError, match="Unknown metrics"):
        apply_quality_rules(docs, [QualityRule("beauty", 1)])
