"""Heuristic text quality rules, defined as thresholds and compiled into a single native Spark expression."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import WORD_PATTERN, let, valid_utf8_text, with_struct_fields

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as be by for from have in is it of on that the this to was with
    auf das dem den der des die ein eine für im in ist mit nicht sich und von zu
    au dans de des du en est et la le les pas pour que qui un une
    al con de del el en es la las lo los no para por que se un una y
    """.split())

# Ratio name -> (numerator count, denominator count).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "capital_ratio": ("n_capitals", "word_chars"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


class QualityRule(NamedTuple):
    """Bounds on a count or ratio metric. A text fails if the metric is below ``low`` or above ``high``."""

    metric: str
    low: float | None = None
    high: float | None = None


# Most thresholds are from Rae et al. (2021), "Scaling language models", appendix A.
PROSE_RULES = (
    QualityRule("n_words", low=50),
    QualityRule("repeat_word_ratio", high=0.5),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("stop_word_ratio", low=0.02),
    QualityRule("capital_ratio", high=0.5),
    QualityRule("dup_line_ratio", high=0.3),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

REPEAT_WINDOW = 3


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add columns for text counts, :data:`RATIOS`, ``failed_rules`` (the out-of-bounds metrics) and ``kept``.

    This is a projection with no shuffle or Python UDF. Rows, including duplicates, are evaluated independently.
    All counts are zero for null or empty text, and a ratio with a zero denominator is zero. Bounds are inclusive.
    Lines without a word are ignored. A text of n words takes O(n log n) time.
    """
    counts = let(
        valid_utf8_text(text_column),
        lambda text: _compute_text_counts(text, stop_words),
    )
    count_names = docs.select(counts).schema[0].dataType.names
    unknown_metrics = [
        rule.metric for rule in rules if rule.metric not in (*count_names, *RATIOS)
    ]
    if unknown_metrics:
        raise ValueError(
            f"Unknown metrics {unknown_metrics}. Choose from {[*count_names, *RATIOS]}."
        )
    return with_struct_fields(
        docs,
        let(
            counts,
            lambda counts_struct: _evaluate_rules(
                {name: counts_struct[name] for name in count_names}, rules
            ),
        ),
    )


def _evaluate_rules(counts: dict[str, Column], rules: Sequence[QualityRule]) -> Column:
    ratios = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    metrics = counts | ratios
    failure_exprs = (
        F.when((metrics[name] < low) | (metrics[name] > high), name)
        for name, low, high in rules
    )
    failed_rules = F.array_compact(F.array(*failure_exprs).cast("array<string>"))
    fields = metrics | {"failed_rules": failed_rules, "kept": F.size(failed_rules) == 0}
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: F.ltrim(line).substr(1, 1).isin(*"-*•‣◦"))
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    all_words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(
            lines_with_words, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return let(
        F.rtrim(line, F.lit(" \t\r")),
        lambda trimmed: trimmed.endswith("...") | trimmed.endswith("…"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of :data:`REPEAT_WINDOW` words.

    Duplicates are found by sorting. The first pass sorts longs that pack each n-gram's hash into the high bits and
    its position into the low bits. Only n-grams that share a hash are then sorted and compared as strings.
    """

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        next_words = (words[position + offset] for offset in range(1, REPEAT_WINDOW))
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32) + position

    def build_ngram_struct(packed: Column) -> Column:
        position = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        ngram = F.concat_ws(
            " ", *(words[position + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(ngram.alias("text"), position.alias("at"))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    candidates = _filter_duplicates_by_key(
        F.transform(first_words, pack_hash_and_position),
        lambda packed: F.shiftright(packed, 32),
    )
    starts = F.sort_array(
        _filter_duplicates_by_key(
            F.transform(candidates, build_ngram_struct), lambda ngram: ngram["text"]
        )["at"]
    )

    def count_covered_words(starts: Column) -> Column:
        widths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(widths, F.lit(0), lambda acc, width: acc + width)

    return let(starts, count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_adjacent_duplicates)
