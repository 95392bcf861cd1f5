"""Jobs that run each operator with its production settings over a full table in a dataset directory.

A job returns one row per document, chunk, word or neighbour. Most jobs reduce large outputs such as token ids to
digests, which makes it cheap to compare two runs or two versions.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    bpe,
    infilling,
    language,
    mixing,
    neighbours,
    packing,
    pseudonyms,
    quality,
    repeats,
    secret_scan,
    sharding,
    simhash,
    spelling,
    tokenizing,
)
from tillcast.llm.columns import valid_utf8_text
from tillcast.llm.language_model import LanguageModel, train_language_model
from tillcast.sources.storage import table_path

logger = logging.getLogger("tillcast")

SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
NEIGHBOURS = 20
QUERY_ID_STEP = 20
PRUNING_FACTOR = 1.5
REPEAT_BYTES = 100
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 0
SEQUENCE_TOKENS = 2048
MIN_WORD_LENGTH = 6
MIN_WORD_COUNT = 5
FORM_DOMINANCE = 5
INFILLING_SEED = 7
INFILLING_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50

# Spark redacts config keys that contain "secret" from its logs.
PSEUDONYM_KEY_SETTING = "spark.tillcast.pseudonym.secret"
PSEUDONYM_KEY_VARIABLE = "TILLCAST_PSEUDONYM_SECRET"
_GENERATED_KEY_SETTING = "spark.tillcast.pseudonym.drawn.secret"
LANGUAGE_MODEL_SETTING = "spark.tillcast.language.model"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and any other columns."""
    return spark.read.parquet(table_path(sf_dir, "documents"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for the known kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.KNOWN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.KNOWN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the prose quality rules. ``base_failed`` flags documents that are too short or too repetitive."""
    evaluated = quality.apply_quality_rules(read_documents(spark, sf_dir))
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(["n_words", "repeat_word_ratio"])
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        base_failed.alias("base_failed"),
        "kept",
        "failed_rules",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights and return the word count taken from each row, repeats included."""
    weight_fn = mixing.cyclic_weights(SOURCE_WEIGHTS)
    mix_plan = mixing.plan_mix(
        read_documents(spark, sf_dir), weight_fn, max_repeats=MAX_REPEATS
    )
    n_emitted = F.coalesce(F.col("copy") + 1, F.lit(0))
    last_copies = mixing.replicate_rows(mix_plan, keep_skipped=True).filter(
        n_emitted == F.col("copies")
    )
    return last_copies.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (n_emitted * F.col("size")).alias("taken"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, sf_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with the PII spans."""
    pseudonymised = pseudonyms.pseudonymise(
        read_documents(spark, sf_dir), get_pseudonym_key(spark)
    )
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key from the Spark config or the environment, falling back to a random session-scoped key."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or os.environ.get(
        PSEUDONYM_KEY_VARIABLE
    )
    if not key:
        logger.warning(
            "Without %s, pseudonyms cannot be restored or linked across runs.",
            PSEUDONYM_KEY_SETTING,
        )
        key = spark.conf.get(_GENERATED_KEY_SETTING, None) or secrets.token_hex(32)
        spark.conf.set(_GENERATED_KEY_SETTING, key)
    return key.encode()


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and list each document's position, size and checksum.

    ``grown_shard`` is always null, because adding a shard would reassign nearly every row.
    """
    text = valid_utf8_text("text").cast("binary")
    size = F.length(text).cast("long") + RECORD_OVERHEAD_BYTES
    records = read_documents(spark, sf_dir).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(records, SHARDS).selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "row_number",
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding id, excluding the query itself."""
    vectors = spark.read.parquet(table_path(sf_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return neighbours.nearest_neighbours(vectors, queries, NEIGHBOURS, PRUNING_FACTOR)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove substrings seen earlier in the corpus; return per-document removal counts and a digest of what remains."""
    return repeats.remove_duplicate_substrings(
        read_documents(spark, sf_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each document's language and flag whether the confidence is high enough to keep the document."""
    docs = read_documents(spark, sf_dir)
    predictions = language.identify_language(
        docs, *get_language_id_inputs(docs), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", "language", "confidence", "kept", "text_language"
    )


def language_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language ID model on the documents and return it as a table to save and configure for later runs."""
    return _train_default_model(read_documents(spark, sf_dir)).to_table(spark)


def get_language_id_inputs(docs: DataFrame) -> tuple[LanguageModel, Column, Column]:
    """Return the language ID model, the declared language column, and ``source`` as a proxy for the host.

    Loads the saved model if one is configured, otherwise trains one on ``docs``. The declared language comes from
    the document's markup and falls back to ``lang``, unless the model was just trained on that column.
    """
    spark = docs.sparkSession
    declared = language.extract_html_language(F.col("text"))
    if model_path := spark.conf.get(LANGUAGE_MODEL_SETTING, None):
        return (
            LanguageModel.from_table(spark.read.parquet(model_path)),
            F.coalesce(declared, "lang"),
            F.col("source"),
        )
    return _train_default_model(docs), declared, F.col("source")


def _train_default_model(docs: DataFrame) -> LanguageModel:
    if (model := train_language_model(docs)).languages:
        return model
    logger.warning(
        "No document has a language, so only %s are learnt.",
        ", ".join(language.MARKER_WORDS),
    )
    return train_language_model(
        docs.withColumn(
            "lang", language.detect_marker_language(valid_utf8_text("text"))
        )
    )


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify each web page's language from its visible text, markup and URL, using the model for ``documents``."""
    model, *_ = get_language_id_inputs(read_documents(spark, sf_dir))
    pages = spark.read.parquet(table_path(sf_dir, "pages")).select(
        "page_id",
        language.extract_visible_text(F.col("html")).alias("text"),
        language.extract_html_language(F.col("html")).alias("declared"),
        language.extract_url_host(F.col("url")).alias("host"),
    )
    keep_columns = ["page_id", "declared", "host"]
    return language.identify_language(
        pages, model, F.col("declared"), F.col("host"), keep=keep_columns
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded bytes."""
    return with_tokens(read_documents(spark, sf_dir)).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def with_tokens(docs: DataFrame) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, the ``decoded`` bytes, and the digests ``ids_sha256`` and ``decoded_sha256``."""
    return bpe.encode(
        docs, bpe.read_ranks(VOCABULARY_FILE), round_trip=True
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": F.sha2(
                F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256
            ),
            "decoded_sha256": F.sha2("decoded", 256),
        }
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences and list each chunk's position, length and checksum."""
    chunks = _token_pieces(read_documents(spark, sf_dir)).withColumn(
        "ids_crc32", F.crc32("tokens")
    )
    return packing.pack(chunks.drop("tokens"), SEQUENCE_TOKENS)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the packed sequences with their tokens and the start offset of each document chunk."""
    return packing.assemble_sequences(
        packing.pack(_token_pieces(read_documents(spark, sf_dir)), SEQUENCE_TOKENS)
    )


def _token_pieces(docs: DataFrame) -> DataFrame:
    encoded = tokenizing.with_token_bytes(
        docs, PACKING_TOKENIZER_FILE, END_OF_DOCUMENT_ID
    )
    return packing.split_into_pieces(encoded, SEQUENCE_TOKENS)


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each word to its canonical spelling when a much more frequent word is at edit distance 1."""
    words = spelling.extract_words(read_documents(spark, sf_dir), MIN_WORD_LENGTH)
    return spelling.group_variants(
        words, MIN_WORD_LENGTH, MIN_WORD_COUNT, FORM_DOMINANCE
    )


def infilling_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply and reverse the fill-in-the-middle transformation, returning each document's split sizes and digests."""
    return infilling.compute_round_trip_digests(
        _infilling_chunks(read_documents(spark, sf_dir))
    ).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle text and its format."""
    return infilling.concat_chunks(_infilling_chunks(read_documents(spark, sf_dir)))


def _infilling_chunks(docs: DataFrame) -> DataFrame:
    return infilling.build_infilling_chunks(
        docs, INFILLING_SEED, INFILLING_PERCENT, SUFFIX_FIRST_PERCENT
    )
