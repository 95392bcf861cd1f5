"""Group spelling variants by linking each word to a much more frequent word at edit distance one.

One edit changes a word's letter counts by at most two. For each pair of adjacent lengths, the shorter words are
indexed in a k-d tree by letter counts. Every word runs a range query on that tree, and only the resulting candidates
are checked for letter order.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.frames import with_sql_columns, aggregate_by, union_all
from tillcast.llm.columns import column, valid_utf8_text
from tillcast.llm.count_trees import find_one_edit_pairs
from tillcast.llm.keyed import lookup_join
from tillcast.sources.scratch import materialise

LETTER_CLASS = r"A-Za-zÀ-ÿ"

# A pair of lengths that exceeds either the word or the letter limit is split across several trees.
MAX_TREE_WORDS, MAX_TREE_LETTERS = 50_000, 1 << 21
# Minimum tree capacity in words, regardless of word length.
_SMALL_GROUP_SIZE = 8


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    letters: str = LETTER_CLASS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row for each maximal run of at least ``min_length`` letters.

    ASCII letters are lower-cased. Null and empty texts produce no rows. Duplicate rows and rows with a null id are
    processed like any other.
    """
    matches = F.regexp_extract_all(
        valid_utf8_text(text_column), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    words = docs.select(
        column(id_column).alias("doc_id"), F.explode(matches).alias("word")
    )
    lowercased = F.when(
        F.col("word").rlike("[A-Z]"),
        F.translate("word", ascii_uppercase, ascii_lowercase),
    )
    return words.withColumn("word", lowercased.otherwise(F.col("word")))


def group_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    word_column: str = "word",
) -> DataFrame:
    """Aggregate one row per occurrence into ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Null and empty words are excluded, as are words with fewer than ``min_length`` code points or ``min_count``
    occurrences. Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour, with ties broken by code-point order, provided that the neighbour is at
    least ``dominance`` times as frequent as the word; otherwise it is null. Its ``root`` is the last word in the chain
    of forms. Words may have any length, every pair of neighbours is found, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or forms could go round in a circle."
        )
    counts = occurrences.groupBy(
        F.make_valid_utf8(column(word_column)).alias("word")
    ).agg(F.count("*").alias("n"))
    words = materialise(
        counts.filter(
            (F.col("n") >= min_count) & (F.length("word") >= max(min_length, 1))
        )
    )

    pairs = _partition_into_trees(words).groupBy("length", "tree")
    pairs = pairs.applyInArrow(
        _find_near_pairs, "word string, n long, other string, other_n long"
    ).distinct()
    edges = pairs.selectExpr(
        "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
    )
    top_neighbours = aggregate_by(
        edges, ["word"], n_near="count(1)", best="min(struct(-near_n, near, near_n))"
    )
    linked = words.join(top_neighbours.hint("merge"), "word", "left")
    linked = with_sql_columns(
        linked,
        n_near="coalesce(n_near, 0)",
        best=f"IF(best.near_n >= {dominance} * n, best, NULL)",
    )
    linked = with_sql_columns(linked, form="best.near", form_n="best.near_n").drop(
        "best"
    )
    return _propagate_roots(materialise(linked)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _partition_into_trees(words: DataFrame) -> DataFrame:
    """Replicate words into bounded-size trees, so that every pair at edit distance one shares at least one tree.

    A tree holds words of ``length`` and ``length + 1``, and covers edits at positions from ``low`` up to ``high``.
    Words that differ by such an edit have the same prefix and suffix outside that range. An oversized tree is
    therefore split into one set of trees per half of its range, hash-partitioned by the letters outside that half.
    This also separates anagrams, which letter counts cannot do.
    """
    pending_df = with_sql_columns(
        words, length="explode(array(length(word) - 1, length(word)))"
    ).filter("length > 0")
    pending_df = with_sql_columns(
        pending_df, low="0", high="length", tree="xxhash64(length)"
    )
    finished_dfs = []
    capacity_expr = f"least({MAX_TREE_WORDS}, greatest({MAX_TREE_LETTERS} div (max(length) + 1), {_SMALL_GROUP_SIZE}))"
    while True:
        oversized = aggregate_by(
            pending_df.filter("high - low > 1"),
            ["tree"],
            n_rows="count(1)",
            room=capacity_expr,
        ).filter("n_rows > room")
        split_counts = materialise(
            oversized.selectExpr(
                "tree AS key", "n_rows", "2 * n_rows div room AS value"
            )
        )
        if split_counts.isEmpty():
            return union_all([*finished_dfs, pending_df]).select(
                "length", "tree", "word", "n"
            )
        pending_df = materialise(
            lookup_join(pending_df, F.col("tree"), split_counts, "n_trees")
        )
        finished_dfs.append(pending_df.filter("n_trees IS NULL"))
        bisect_expr = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high) AS (low, high)"
        pending_df = pending_df.filter("n_trees IS NOT NULL").selectExpr(
            "word", "n", "length", "tree", "n_trees", bisect_expr
        )
        affix_hash_expr = "xxhash64(tree, left(word, low), right(word, length - high))"
        pending_df = with_sql_columns(
            pending_df, tree=f"xxhash64(tree, low, pmod({affix_hash_expr}, n_trees))"
        ).drop("n_trees")


def _find_near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tree_batch = pa.concat_batches(list(batches))
    words = tree_batch.select(["word", "n"])
    for left_indices, right_indices in find_one_edit_pairs(
        tree_batch["word"].to_pylist(), tree_batch["length"][0].as_py()
    ):
        pair_columns = [
            *words.take(left_indices).columns,
            *words.take(right_indices).columns,
        ]
        yield pa.record_batch(pair_columns, ["word", "n", "other", "other_n"])


def _propagate_roots(words: DataFrame) -> DataFrame:
    """Propagate each root down its chains of forms, one level per iteration.

    A form has few direct variants, however many words share its root, so the join key is not skewed. Counts shrink
    geometrically with each level, so the number of iterations is logarithmic in the largest count.
    """
    levels = [with_sql_columns(words.filter("form IS NULL"), root="word")]
    variants = words.filter("form IS NOT NULL")
    while not levels[-1].isEmpty():
        forms = levels[-1].selectExpr("word AS form", "root")
        levels.append(materialise(variants.join(forms.hint("merge"), "form")))
    return union_all(levels)
