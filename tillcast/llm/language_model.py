"""Training, serialisation and scoring for a naive Bayes language identification model over hashed byte trigrams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.frames import with_sql_columns, broadcast_lookup_table, aggregate_by
from tillcast.llm.buffers import SLICE_BYTES, flatten_bytes, run_starts
from tillcast.llm.columns import column, uniform_hash, valid_utf8_text
from tillcast.sources.scratch import materialise

UNDETERMINED = "und"
BUCKET_BITS = 16

# Smoothing weight: the fraction of a text's trigrams that may come from outside its language, e.g. names and quotations.
NOISE_SHARE = 0.05
# A label is rare if it is on fewer than 1 in RARE_LABEL_ROWS labelled rows. Rare languages keep only their most
# frequent RARE_LANGUAGE_BUCKETS buckets.
RARE_LABEL_ROWS, RARE_LANGUAGE_BUCKETS = 100, 512
# A text matches a language if its score per trigram is at least this fraction of the language's training average.
EXPLAINED_FIT = 0.85
# Upper bound on the rows in a trained model. It holds because rare labels must be two- or three-letter codes.
MAX_COUNTS = (RARE_LABEL_ROWS << BUCKET_BITS) + (26**2 + 26**3) * RARE_LANGUAGE_BUCKETS


@dataclass(frozen=True)
class LanguageModel:
    """Sparse trigram counts per language, as ``(buckets, counts)`` arrays. Unseen buckets are not stored."""

    counts: dict[str, tuple[np.ndarray, np.ndarray]]

    @property
    def languages(self) -> tuple[str, ...]:
        """The model's languages, sorted by name."""
        return tuple(sorted(self.counts))

    @classmethod
    def from_table(cls, table: DataFrame) -> LanguageModel:
        """Load a model from a table of ``language``, ``bucket`` and ``n``, as produced by :meth:`to_table`."""
        rows = (
            table.limit(MAX_COUNTS + 1)
            .toArrow()
            .sort_by([("language", "ascending"), ("bucket", "ascending")])
        )
        if len(rows) > MAX_COUNTS:
            raise InputError(
                f"A table with over {MAX_COUNTS} rows is not a language model."
            )
        languages = rows["language"].combine_chunks().dictionary_encode()
        splits = run_starts(languages.indices.to_numpy())[1:]
        arrays = (
            np.split(rows[name].to_numpy().astype(dtype), splits)
            for name, dtype in (("bucket", "u2"), ("n", "f4"))
        )
        return cls(dict(zip(languages.dictionary.to_pylist(), zip(*arrays))))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame so it can be saved and applied to other corpora."""
        schema = pa.schema(
            {"language": pa.string(), "bucket": pa.int32(), "n": pa.float32()}
        )
        batches = (
            pa.record_batch([[name] * len(arrays[0]), *arrays], schema=schema)
            for name, arrays in self.counts.items()
        )
        return spark.createDataFrame(pa.Table.from_batches(batches, schema))


class LanguageScorer:
    """Scores texts by their log odds under each language of a model, relative to a uniform noise baseline."""

    def __init__(self, model: LanguageModel):
        self._gains, self._usual_fits = [], []
        for buckets, counts in map(model.counts.get, model.languages):
            probs = counts / counts.sum(dtype=float)
            weights = np.log1p(
                (1 - NOISE_SHARE) / NOISE_SHARE * probs * (1 << BUCKET_BITS)
            )
            self._gains.append((buckets, weights.astype(np.float32)))
            self._usual_fits.append(probs @ weights + math.log(NOISE_SHARE))

    def log_odds(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds as a texts-by-languages matrix, and the trigram count of each text."""
        scores = np.zeros((len(texts), len(self._gains)))
        n_trigrams = np.zeros(len(texts))
        dense_weights = np.zeros(1 << BUCKET_BITS, np.float32)
        for rows, row_starts, buckets in _iter_trigrams(texts):
            n_trigrams[rows] += np.diff(row_starts, append=len(buckets))
            for lang_idx, (lang_buckets, weights) in enumerate(self._gains):
                dense_weights.fill(0)
                dense_weights[lang_buckets] = weights
                scores[rows, lang_idx] += np.add.reduceat(
                    dense_weights.take(buckets), row_starts, dtype=np.float64
                )
        return scores + n_trigrams[:, None] * math.log(NOISE_SHARE), n_trigrams

    def explains(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that reach the ``EXPLAINED_FIT`` threshold for at least one language."""
        scores, n_trigrams = self.log_odds(texts)
        return (scores >= EXPLAINED_FIT * np.outer(n_trigrams, self._usual_fits)).any(
            axis=1
        )


def train_language_model(
    docs: DataFrame,
    rows_per_language: int = 1000,
    min_rare_rows: int = 5,
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Train a model on up to ``rows_per_language`` untruncated texts per label, sampled by a hash of the id.

    Label cardinality is unbounded. Rare labels are often noise, so one is kept only if it is a two- or three-letter
    code, has at least ``min_rare_rows`` rows, and most of its texts match none of the common languages. Rows with a
    rejected or missing label are dropped, and rows with duplicate ids count once. The model is empty if no row has a
    label.
    """
    label = primary_language_subtag(column(label_column))
    id_hash = uniform_hash(column(id_column))
    labelled = docs.select(
        label.alias("label"),
        id_hash.alias("draw"),
        valid_utf8_text(text_column).alias("text"),
    )
    labelled = labelled.filter(F.col("label") != UNDETERMINED)
    label_counts = materialise(aggregate_by(labelled, ["label"], n_rows="count(1)"))
    n_labelled = label_counts.selectExpr("coalesce(sum(n_rows), 0)").first()[0]
    label_counts = with_sql_columns(
        label_counts, is_rare=f"n_rows * {RARE_LABEL_ROWS} < {n_labelled}"
    )
    label_counts = label_counts.filter(
        f"NOT is_rare OR length(label) <= 3 AND n_rows >= {min_rare_rows}"
    ).collect()

    # Hash each row to a sample slot (`seat`), then keep one text from each of the first `rows_per_language` slots.
    labels = broadcast_lookup_table(
        docs.sparkSession, label_counts, "label string, n_rows long, is_rare boolean"
    )
    slotted = with_sql_columns(
        labelled.join(labels, "label"),
        seat=f"floor(draw * greatest(n_rows, {rows_per_language}))",
    )
    candidates = slotted.filter(F.col("seat") < rows_per_language)
    sample = aggregate_by(
        candidates, ["label", "is_rare", "seat"], text="min(struct(draw, text)).text"
    )
    if not any(row.is_rare for row in label_counts):
        return LanguageModel.from_table(_bucket_counts(sample))
    sample = materialise(sample)
    common_model = LanguageModel.from_table(
        _bucket_counts(sample.filter("NOT is_rare"))
    )
    return LanguageModel(
        common_model.counts
        | _train_rare_language_model(sample.filter("is_rare"), common_model).counts
    )


def _bucket_counts(sample: DataFrame) -> DataFrame:
    partial_counts = sample.mapInArrow(
        _count_trigrams, "label string, bucket long, n long"
    )
    return aggregate_by(
        partial_counts.withColumnRenamed("label", "language"),
        ["language", "bucket"],
        n="sum(n)",
    )


def _train_rare_language_model(
    sample: DataFrame, common_model: LanguageModel
) -> LanguageModel:
    broadcast_counts = sample.sparkSession.sparkContext.broadcast(common_model.counts)

    def matches_common_language(texts: pa.Array) -> pa.Array:
        return pa.array(
            LanguageScorer(LanguageModel(broadcast_counts.value)).explains(texts)
        )

    flagged = sample.select(
        "label",
        F.arrow_udf(matches_common_language, "boolean")("text").alias("is_explained"),
    )
    new_languages = aggregate_by(
        flagged, ["label"], share="avg(int(is_explained))"
    ).filter("share < 0.5")
    counts = _bucket_counts(
        sample.join(F.broadcast(new_languages), "label", "left_semi")
    )
    ranked = with_sql_columns(
        counts,
        place="row_number() OVER (PARTITION BY language ORDER BY n DESC, bucket)",
    )
    return LanguageModel.from_table(
        ranked.filter(f"place <= {RARE_LANGUAGE_BUCKETS}").drop("place")
    )


def primary_language_subtag(tag: Column) -> Column:
    """Extract the lower-cased primary subtag from a language tag such as ``en-GB``, or null if there is none."""
    return F.nullif(
        F.lower(
            F.regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]{2,8})(?![A-Za-z])", 1)
        ),
        F.lit(""),
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for _, _, buckets in _iter_trigrams(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                counts += np.bincount(buckets, minlength=len(counts))
            observed = counts.nonzero()[0]
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(observed)),
                    "bucket": observed,
                    "n": counts[observed],
                }
            )


def _iter_trigrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, per byte slice, the indices of rows with trigrams, each row's start offset, and the trigram buckets.

    Texts are lower-cased and non-letter ASCII bytes are mapped to zero. Trigrams with a zero middle byte are skipped.
    """
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    )
    byte_map = np.array(
        [byte if byte > 127 or chr(byte).isalpha() else 0 for byte in range(256)],
        np.uint32,
    )
    for start in range(0, len(data) - 2, SLICE_BYTES):
        codes = byte_map.take(data[start : start + SLICE_BYTES + 2])
        positions = (codes[1:-1] != 0).nonzero()[0]
        trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]).take(positions)
        low, high = offsets.searchsorted([start, start + SLICE_BYTES], side="right")
        bounds = positions.searchsorted(offsets[low - 1 : high + 1] - start)
        rows = np.diff(bounds).nonzero()[0]
        # Fibonacci hashing: the multiplier is 2^32 divided by the golden ratio.
        yield low - 1 + rows, bounds[rows], (
            trigrams * np.uint32(0x9E3779B1) >> 32 - BUCKET_BITS
        ).astype(np.intp)
