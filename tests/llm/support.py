"""Test data builders and helpers for the corpus operator tests."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Names that collide with the operators' own columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "value",
    "n_rows",
    "count",
    "place",
    "row",
    "label",
    "size",
    "rate",
    "weight",
    "copy",
    "KEPT",
    "shard",
    "fingerprint",
    "node",
    "digest",
    "spans",
    "language",
    "id",
    "_record_0",
    "_key_0",
    "_text_0",
    "a.b",
    "c`d",
)


def random_text(seed, n_words):
    """Generate a text of random words with no intentional repetition."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeiounrstlhd", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def edge_case_texts():
    long_text = random_text("long", 60_000)
    return [
        None,
        "",
        " \t\r\n\v\f ",
        "word",
        "two words",
        "Ünï cödé 日本語 \U0001f600 x\x1c\x85y İ K",
        "a\0b",
        "a" * 5000,
        "ab " * 700,
        "same line\nsame line\n\n \nsame line\r\n",
        long_text,
        f"{long_text} and one end",
    ]


def make_documents_df(spark, texts, ids=None, **columns):
    """Create a DataFrame with ``doc_id``, ``text`` and any additional string columns."""
    arrays = {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
    arrays |= {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_records(df):
    return df.toArrow().to_pylist()


def collect_by_id(df):
    rows = collect_records(df)
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
