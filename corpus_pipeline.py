"""Corpus preprocessing pipeline: language filtering, deduplication, PII pseudonymisation, mixing and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the input directory. All but the last preserve the
input columns. Every stage accepts an empty DataFrame, processes texts of any length without truncation, and is
unaffected by extra columns, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jobs, language, mixing, pseudonyms, simhash
from tillcast.session import build_session
from tillcast.sources.scratch import resolve_output_dir
from tillcast.sources.storage import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language is unknown or uncertain, including null and empty texts.

    Remaining rows are unchanged, including duplicates, very long texts and extra columns. A corpus with no ``lang``
    labels is classified by a saved model or by marker words. Raises an error if neither covers any language.
    """
    return language.filter_by_language(docs, *jobs.get_language_id_inputs(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster, duplicate rows collapse to one, and rows with a null id are dropped. Very
    long texts are hashed in full, and extra columns are preserved.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts remain null.

    If the ``n_chars`` column exists, it is recomputed for modified texts. Very long texts are scanned in full, and
    extra columns are preserved.
    """
    pseudonymised_df = pseudonyms.pseudonymise(
        docs.select(F.struct("*").alias("row"), "text"), jobs.get_pseudonym_key(spark)
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.size("pii_spans") > 0, text_length).otherwise(
                F.col("row.n_chars")
            ),
        )
    return pseudonymised_df.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Upsampled copies keep their ``doc_id``.

    A null source is treated as a separate source, and null or empty texts count as zero words. Documents are sampled
    whole, regardless of length, and extra columns are preserved.
    """
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(jobs.SOURCE_WEIGHTS), max_repeats=jobs.MAX_REPEATS
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, into token ids and round-trip digests. Null texts yield no tokens.

    Very long texts are encoded in full. Extra columns are dropped.
    """
    token_columns = ("token_ids", "n_tokens", "ids_sha256", "decoded_sha256")
    return jobs.with_tokens(docs).select("doc_id", "lang", "source", *token_columns)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", hide_personal_data),
    ("mix_sources", mix_to_weights),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, write each result to ``<stage>.parquet`` and return the last.

    Fails rather than overwriting an existing stage output. Without ``output_dir``, each run writes to a new directory.
    """
    run_dir = resolve_output_dir(spark, output_dir)
    docs = jobs.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(table_path(run_dir, name))
        docs = spark.read.parquet(table_path(run_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' tables"
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
