"""Language identification that combines text likelihoods with priors from the markup, URL and host."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.frames import aggregate_by
from tillcast.llm.columns import (
    column,
    let,
    unique_column_name,
    valid_utf8_text,
    with_struct_fields,
)
from tillcast.llm.keyed import digest_key, lookup_join, anti_join
from tillcast.llm.language_model import (
    UNDETERMINED,
    LanguageModel,
    LanguageScorer,
    primary_language_subtag,
)
from tillcast.sources.scratch import materialise

# Smoothing pseudo-count: the number of pages at which a host, domain or suffix weighs as much as its parent level.
SMOOTHING_PAGES = 10.0
# Uniform probability mass added to every prior, so that no host can rule out a language.
PRIOR_FLOOR = 0.02

# Primary language of selected country-code TLDs, and the odds multiplier that such a suffix applies to it.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "it": "it",
    "jp": "ja",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "uk": "en",
    "us": "en",
}
SUFFIX_ODDS = 10.0

# Stop words used to label the unambiguous documents in an unlabelled corpus.
MARKER_WORDS = {
    "de": "der die und das ist nicht mit den von zu ein auf",
    "en": "the of and to that with is for have be it was",
    "es": "el los las y del por con una para es se al",
    "fr": "le les et des du une est dans pour qui pas avec",
}
MIN_MARKER_WORDS = 5

# Classes below this fraction of the best likelihood are pruned, since no prior can make up the difference.
_MIN_RELATIVE_LIKELIHOOD = 1e-16
# Vote counts for this many classes take about as much space as a key (one unit of lookup_join's width).
_CLASSES_PER_WIDTH = 16
_SCORES_PER_BATCH = 1 << 20


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    declared: Column | None = None,
    host: Column | None = None,
    accepted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    declared_odds: float = 20.0,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``text_language`` (the text-only prediction), ``language``, its posterior ``confidence``, and ``kept``.

    The posterior is proportional to the product of the text likelihood, ``declared_odds`` for the ``declared``
    language, and the prior for the row's ``host``. That prior is estimated from the text-only predictions of all
    other rows, with hierarchical smoothing over corpus, suffix, domain and host; a country-code suffix also boosts
    its country's language. As a result, context decides short texts, while a long text overrides a wrong declaration.

    Texts with no letters, including null and empty ones, are ``und`` with confidence 0. Texts that fit the noise
    class better than any model language are also ``und``. ``kept`` is true if the language is in ``accepted`` (by
    default, all model languages) with at least ``min_confidence``. Null or unknown declarations are ignored, and rows
    with a null host form a single group. Ties resolve to ``und``, then alphabetically. Duplicate rows are counted
    separately. Raises ``InputError`` if the model has no languages and ``docs`` is not empty.

    Each text is scored once, and the scores are materialised with the columns in ``keep``. This defaults to all
    columns, so list only the ones you need.
    """
    if not model.languages and not docs.isEmpty():
        raise InputError(
            "The model knows no language. Label some of the documents, or use a stored model."
        )
    classes = (UNDETERMINED, *model.languages)
    null_string = F.lit(None).cast("string")
    declared, host = (
        null_string if col is None else col.cast("string") for col in (declared, host)
    )
    evidence_col = unique_column_name(docs, "evidence")
    vote_cols = {level: unique_column_name(docs, level) for level in _PRIOR_LEVELS}
    evidence = F.struct(
        _text_likelihoods(docs, model, text_column).alias("text"),
        _class_index(primary_language_subtag(declared), model).alias("declared"),
        F.lower(host).alias("host"),
    )
    scored = materialise(
        docs.select(
            *map(column, docs.columns if keep is None else keep),
            evidence.alias(evidence_col),
        )
    )
    text_scores, declared, host = (
        F.col(evidence_col)[name] for name in ("text", "declared", "host")
    )
    votes = _aggregate_votes(scored.select(host, text_scores["best"]))
    width = len(classes) // _CLASSES_PER_WIDTH + 1
    for level, key_fn in _PRIOR_LEVELS.items():
        scored = lookup_join(
            scored,
            digest_key(key_fn(host)),
            votes.filter(F.col("level") == level),
            vote_cols[level],
            width,
        )

    tld_languages = F.map_from_arrays(
        F.lit(list(SUFFIX_LANGUAGES)), F.lit(list(SUFFIX_LANGUAGES.values()))
    )
    tld_class = _class_index(
        F.try_element_at(tld_languages, _top_level_domain(host)), model
    )

    def score_candidate(candidate: Column, tld_class: Column) -> Column:
        prior = _smoothed_prior(
            candidate["class"], text_scores["best"], tld_class, vote_cols, len(classes)
        )
        weight = (
            prior
            * candidate["fit"]
            * F.when(candidate["class"] == declared, declared_odds).otherwise(1.0)
        )
        return F.struct(
            weight.alias("weight"), (-candidate["class"]).alias("precedence")
        )

    def get_label(class_index: Column) -> Column:
        return F.get(F.lit(list(classes)), F.coalesce(class_index, F.lit(0)))

    def build_prediction(candidates: Column) -> Column:
        best = F.array_max(candidates)
        total = F.aggregate(candidates["weight"], F.lit(0.0), lambda acc, x: acc + x)
        language = get_label(-best["precedence"])
        confidence = F.coalesce(best["weight"] / total, F.lit(0.0))
        is_accepted = language.isin(
            list(model.languages if accepted is None else accepted)
        )
        return F.struct(
            get_label(text_scores["best"]).alias("text_language"),
            language.alias("language"),
            confidence.alias("confidence"),
            (is_accepted & (confidence >= min_confidence)).alias("kept"),
        )

    candidates = let(
        tld_class,
        lambda tld: F.transform(
            text_scores["fits"], lambda candidate: score_candidate(candidate, tld)
        ),
    )
    return with_struct_fields(scored, let(candidates, build_prediction)).drop(
        evidence_col, *vote_cols.values()
    )


def filter_by_language(
    docs: DataFrame, model: LanguageModel, declared: Column, host: Column, **options
) -> DataFrame:
    """Return the rows that :func:`identify_language` keeps, with their original columns, without materialising text.

    Rows with the same ``text``, declared language and host get the same prediction, so rejected rows are removed by
    an anti join on a 96-bit hash of those values.
    """
    evidence = [valid_utf8_text("text"), *(digest_key(col) for col in (declared, host))]
    key = F.struct(F.xxhash64(*evidence).alias("high"), F.hash(*evidence).alias("low"))
    key_col = unique_column_name(docs, "row")
    predictions = identify_language(
        docs.withColumn(key_col, key), model, declared, host, keep=[key_col], **options
    )
    rejected_keys = predictions.select(
        F.explode(F.when(~F.col("kept"), F.array(key_col)))
    )
    return anti_join(docs, key, materialise(rejected_keys.distinct()))


def detect_marker_language(text: Column) -> Column:
    """Return the language with the most distinct :data:`MARKER_WORDS` in the text, or null if too few match."""

    def select_best_language(words: Column) -> Column:
        best = F.greatest(
            *(
                F.struct(
                    F.size(F.array_intersect(words, F.lit(markers.split()))).alias("n"),
                    F.lit(name).alias("name"),
                )
                for name, markers in MARKER_WORDS.items()
            )
        )
        return let(
            best, lambda match: F.when(match["n"] >= MIN_MARKER_WORDS, match["name"])
        )

    return let(F.split(text, r"\s+"), select_best_language)


def extract_html_language(html: Column) -> Column:
    """Return the language declared in the ``html`` element, falling back to a ``meta`` element, or null."""
    html_pattern = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([\w-]+)"""
    meta_pattern = (
        r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([\w-]+)"""
    )
    declared = F.coalesce(
        *(
            primary_language_subtag(F.regexp_extract(html, pattern, 1))
            for pattern in (html_pattern, meta_pattern)
        )
    )
    # Most plain texts have no tags, and a substring check is much cheaper than running the regexes.
    return F.when(html.contains("<"), declared)


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and entities from HTML. Approximate, but sufficient for language ID."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    return F.regexp_replace(html, markup_pattern, " ")


def extract_url_host(url: Column) -> Column:
    """Return the host of a URL without user info, port or trailing dot, or null if there is none."""
    host = F.regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1
    )
    return F.nullif(host, F.lit(""))


def _corpus_key(host: Column) -> Column:
    """Return an empty-string key shared by all hosts. A literal would prevent Spark from using a hash join."""
    return F.substring_index(F.concat_ws("", host), ".", 0)


def _top_level_domain(host: Column) -> Column:
    return F.when(host.contains("."), F.substring_index(host, ".", -1))


def _registered_domain(host: Column) -> Column:
    """Return the registered domain: the last two labels, or three for a suffix such as ``co.uk``."""
    has_long_suffix = host.rlike(r"\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}$")
    three_label_domain = F.when(has_long_suffix, F.substring_index(host, ".", -3))
    return three_label_domain.when(host.contains("."), F.substring_index(host, ".", -2))


# Levels of the host prior, from coarsest to finest, each mapped to the function that derives its grouping key.
_PRIOR_LEVELS = {
    "corpus": _corpus_key,
    "suffix": _top_level_domain,
    "domain": _registered_domain,
    "host": lambda host: host,
}


def _class_index(language: Column, model: LanguageModel) -> Column:
    """Return a language's class index, or null if it is not in the model. Index 0 is reserved for noise."""
    languages = F.lit(list(model.languages)).cast("array<string>")
    return F.nullif(F.array_position(languages, language), F.lit(0)).cast("int")


def _aggregate_votes(predictions: DataFrame) -> DataFrame:
    """Aggregate (host, predicted class) rows into per-class ``votes`` and their ``total`` for each level and key."""
    by_host = aggregate_by(
        predictions.toDF("host", "best"), ["host", "best"], n="count(1)"
    )
    level_keys = (
        F.struct(
            F.lit(level).alias("level"), digest_key(key_fn(F.col("host"))).alias("key")
        )
        for level, key_fn in _PRIOR_LEVELS.items()
    )
    by_class = aggregate_by(
        by_host.select(F.inline(F.array(*level_keys)), "best", "n"),
        ["level", "key", "best"],
        n="sum(n)",
    )
    vote_filter = "FILTER (WHERE best IS NOT NULL)"
    value_expr = f"struct(map_from_entries(collect_list(struct(best, n)) {vote_filter}) AS votes, sum(n) {vote_filter} AS total)"
    return materialise(
        aggregate_by(by_class, ["level", "key"], n_rows="sum(n)", value=value_expr)
    )


def _smoothed_prior(
    class_index: Column,
    own_vote: Column,
    tld_class: Column,
    vote_cols: dict[str, str],
    n_classes: int,
) -> Column:
    """Compute a class prior by hierarchical Dirichlet smoothing, excluding the row's own vote to avoid double counting."""

    def smooth(
        target_class: Column, parent_prior: Column | float, level: str
    ) -> Column:
        group = F.col(vote_cols[level])
        other_votes = F.coalesce(
            F.try_element_at(group["votes"], target_class), F.lit(0)
        ) - (target_class == own_vote).cast("int")
        return (other_votes + SMOOTHING_PAGES * parent_prior) / (
            group["total"] - 1 + SMOOTHING_PAGES
        )

    tld_class_prior = F.coalesce(smooth(tld_class, 1 / n_classes, "corpus"), F.lit(0.0))
    odds = F.when(class_index == tld_class, SUFFIX_ODDS).otherwise(1.0) / (
        1 + (SUFFIX_ODDS - 1) * tld_class_prior
    )
    prior = smooth(class_index, 1 / n_classes, "corpus") * odds
    for level in ("suffix", "domain", "host"):
        prior = smooth(class_index, prior, level)
    return prior + PRIOR_FLOOR / n_classes


def _text_likelihoods(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    """Return the ``best`` text-only class and class likelihoods relative to it (``fits``); null if there are no letters."""
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.counts)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = LanguageScorer(LanguageModel(broadcast_counts.value))
        slice_size = _SCORES_PER_BATCH // (len(broadcast_counts.value) + 1) + 1
        for texts in (
            batch[start : start + slice_size]
            for batch in batches
            for start in range(0, len(batch), slice_size)
        ):
            scores = np.pad(scorer.log_odds(texts)[0], ((0, 0), (1, 0)))
            # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
            likelihoods = np.exp((scores - scores.max(axis=1, keepdims=True)) / 3)
            row_ids, class_ids = (likelihoods >= _MIN_RELATIVE_LIKELIHOOD).nonzero()
            entries = pa.StructArray.from_arrays(
                [class_ids.astype(np.int32), likelihoods[row_ids, class_ids]],
                ["class", "fit"],
            )
            entries_by_row = pa.ListArray.from_arrays(
                row_ids.searchsorted(np.arange(len(texts) + 1)), entries
            )
            best = scores.argmax(axis=1).astype(np.int32)
            has_letters = pc.match_substring_regex(texts, r"\pL")
            yield pa.StructArray.from_arrays(
                [best, entries_by_row], ["best", "fits"], mask=pc.invert(has_letters)
            )

    return_type = "struct<best: int, fits: array<struct<class: int, fit: double>>>"
    return F.arrow_udf(score_batches, return_type)(valid_utf8_text(text_column))
