"""Mix sources to target weights by upsampling and downsampling their documents, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import (
    column,
    unique_column_name,
    uniform_hash,
    with_struct_fields,
    word_count,
)
from tillcast.llm.keyed import digest_key, lookup_join, add_row_numbers
from tillcast.sources.scratch import materialise

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
SourceWeightFn = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> SourceWeightFn:
    """Return a weight function that looks up each source in ``weights``, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> SourceWeightFn:
    """Return a weight function that assigns ``cycle`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = add_row_numbers(sources, [F.asc_nulls_last("source")], "place")
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn("weight", weights[F.col("place") % len(cycle)]).drop(
            "place"
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's ``size`` and number of ``copies``, and its source's ``source_size``, ``target`` and ``rate``.

    A token budget of ``share`` times the corpus size is allocated to the sources by weight. Each source is capped at
    ``max_repeats`` times its own size, and any excess is redistributed to the others. A document gets ``floor(rate)``
    copies, plus one more with probability equal to the fractional part of ``rate``. Sampling uses a hash of the id
    and ``seed``, so it is deterministic across reruns and retries.

    ``size`` is a document's token count and defaults to the word count of ``text``; null counts as 0. A null source
    is treated as its own source. A source with no tokens, or with a null or negative weight, gets a target, rate and
    copies of 0. Duplicate rows each count, and rows with equal ids, including null, get the same sampling hash.
    """
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    source = column(source_column).cast("string")
    totals = docs.groupBy(source.alias("source")).agg(
        F.sum(size).alias("source_size"), F.count("*").alias("n_rows")
    )
    sources = weight_fn(materialise(totals)).withColumn(
        "cap", F.col("source_size") * float(max_repeats)
    )

    target = F.when(
        F.col("weight") > 0,
        F.least("cap", F.col("weight") * _tokens_per_weight(sources, share)),
    )
    sources = sources.withColumn("target", target.otherwise(0.0))
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    source_plan = F.struct("source_size", "target", rate.alias("rate"))
    rates = sources.select(
        digest_key(F.col("source")).alias("key"), "n_rows", source_plan.alias("value")
    )

    plan_column = unique_column_name(docs, "terms")
    source_rate = F.col(plan_column)["rate"]
    id_hash = uniform_hash(F.lit(seed).cast("long"), column(id_column))
    copies = F.floor(source_rate) + (id_hash < source_rate % 1).cast("long")
    doc_plan = F.struct(size.alias("size"), f"{plan_column}.*", copies.alias("copies"))
    return with_struct_fields(
        lookup_join(docs, digest_key(source), rates, plan_column), doc_plan
    ).drop(plan_column)


def replicate_rows(planned: DataFrame, keep_skipped: bool = False) -> DataFrame:
    """Explode each row from :func:`plan_mix` into ``copies`` rows, adding a zero-based ``copy`` index.

    With ``keep_skipped``, rows with zero copies are kept once, with a null ``copy``.
    """
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return planned.withColumn(
        "copy",
        F.explode_outer(copy_indices) if keep_skipped else F.explode(copy_indices),
    )


def mix_sources(
    docs: DataFrame,
    weight_fn: SourceWeightFn,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    **plan_options: float,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, each repeated or dropped according to :func:`plan_mix`."""
    nested = docs.select(
        F.struct("*").alias("row"),
        column(id_column).alias("doc_id"),
        column(source_column).alias("source"),
        (word_count("text") if size is None else size).alias("size"),
    )
    return replicate_rows(
        plan_mix(nested, weight_fn, size=F.col("size"), **plan_options)
    ).select("row.*")


def _tokens_per_weight(sources: DataFrame, share: float) -> float:
    """Find the tokens per unit of weight at which the capped targets sum to the budget, or every source is capped.

    Uses water-filling: each iteration redistributes the budget left by capped sources, at the cost of one aggregation.
    """
    level = 0.0
    while True:
        has_weight = F.col("weight") > 0
        is_capped = F.col("weight") * level >= F.col("cap")
        corpus_size, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(has_weight & is_capped, F.col("cap")).otherwise(0.0)),
            F.sum(F.when(has_weight & ~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (share * corpus_size - capped_tokens) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level * (1 + 1e-12):
            return level
        level = next_level
