"""Apply the fill-in-the-middle (FIM) transformation (Bavarian et al. 2022) and verify that it is reversible.

No task materialises a full transformed text. Each text is split into line-aligned chunks, keyed by document and
output position. A single shuffle with a secondary sort streams the chunks in output order into a digest. The same
pass parses the sentinel tokens and assigns each chunk its position in the restored text, so a second sort, with no
additional shuffle, streams the restored text into a second digest.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.llm.columns import column, valid_utf8_text

# Sentinel tokens for the prefix, middle and suffix sections.
SENTINEL_TOKENS = (b"<P>", b"<M>", b"<S>")
# Output order of those three sections for each FIM format.
SECTION_ORDER = {"psm": (0, 2, 1), "spm": (2, 0, 1)}

_SENTINEL_PATTERN = re.compile(b"(" + b"|".join(SENTINEL_TOKENS) + b")")
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 10_000
# Position of a document's metadata row, which sorts after all of its chunks.
_METADATA_POSITION = 1 << 62

_METADATA_FIELDS = {
    "n": pa.int64(),
    "prefix_chars": pa.int64(),
    "middle_chars": pa.int64(),
    "output_sha256": pa.string(),
}
_KEY_FIELDS = {"row": pa.int64(), "doc_id": pa.int64(), "form": pa.string()}
_CHUNK_SCHEMA = pa.struct(
    {
        **_KEY_FIELDS,
        "position": pa.int64(),
        "piece": pa.binary(),
        "about": pa.struct(_METADATA_FIELDS),
    }
)
_DIGEST_SCHEMA = pa.struct(
    {
        **_KEY_FIELDS,
        "about": pa.struct(_METADATA_FIELDS),
        "restored_sha256": pa.string(),
    }
)


def build_infilling_chunks(
    docs: DataFrame,
    seed: int = 0,
    percent: int = 50,
    spm_percent: int = 50,
    piece_bytes: int = 1 << 15,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the FIM-transformed texts as chunks, sorted within partitions by ``row`` and ``position``.

    The SHA-256 of ``<seed>:<id>`` determines two split points at line boundaries, whether the text is among the
    ``percent`` that are transformed, and whether it is among the ``spm_percent`` of those that start with the suffix.
    ``form`` is ``psm``, ``spm`` or, for an unchanged text, ``plain``. Null and empty texts, texts that contain a
    sentinel token and rows with a null id stay plain. Each document's chunks are followed by one metadata row, whose
    ``about`` struct holds the line count ``n``, and ``prefix_chars`` and ``middle_chars`` in code points (null for
    plain texts).

    Each input row is a separate document, so duplicate rows produce duplicate results. A chunk holds at most
    ``piece_bytes`` bytes plus a sentinel token; longer lines are split at arbitrary byte offsets. Other columns are
    ignored.
    """
    if piece_bytes < 1:
        raise ValueError("A piece must hold at least one byte.")
    chunk_fn = partial(
        _chunk_texts,
        seed=seed,
        percent=percent,
        spm_percent=spm_percent,
        piece_bytes=piece_bytes,
    )
    rows = docs.select(
        F.monotonically_increasing_id(),
        column(id_column).cast("long"),
        valid_utf8_text(text_column).cast("binary"),
    )
    chunks = rows.toDF("row", "doc_id", "text").mapInArrow(
        chunk_fn, from_arrow_type(_CHUNK_SCHEMA)
    )
    # Row ids can change on retry, so they can't be a partition key. Salt hot doc ids with the source partition id.
    repartitioned = (
        chunks.withColumn("origin", F.spark_partition_id())
        .repartition("doc_id", "origin")
        .drop("origin")
    )
    return repartitioned.sortWithinPartitions("row", "position")


def restore_chunks(fim_chunks: DataFrame) -> DataFrame:
    """Restore the original texts, as ordered chunks, from the output of :func:`build_infilling_chunks`.

    Restoration uses only the output bytes and ``form``. Adds ``output_sha256`` to each document's ``about`` struct.
    """
    return fim_chunks.mapInArrow(
        _parse_output, from_arrow_type(_CHUNK_SCHEMA)
    ).sortWithinPartitions("row", "position")


def compute_round_trip_digests(fim_chunks: DataFrame) -> DataFrame:
    """Compute ``output_sha256`` and ``restored_sha256`` per document from :func:`build_infilling_chunks` output."""
    digests = restore_chunks(fim_chunks).mapInArrow(
        _hash_restored_texts, from_arrow_type(_DIGEST_SCHEMA)
    )
    return digests.select("doc_id", "form", "about.*", "restored_sha256")


def concat_chunks(chunks: DataFrame) -> DataFrame:
    """Concatenate transformed or restored chunks into one row per document: ``doc_id``, ``form`` and ``text``."""
    output_schema = pa.struct({**_KEY_FIELDS, "text": pa.string()})

    def concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            (*key, b"".join(chunk for *_, chunk, _ in rows))
            for key, rows in _group_by_document(batches)
        )
        return _to_record_batches(texts, output_schema)

    return chunks.mapInArrow(concat_batches, from_arrow_type(output_schema)).drop("row")


def _chunk_texts(
    batches: Iterator[pa.RecordBatch], piece_bytes: int, **settings: int
) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for row_id, doc_id, text in _iter_records(batches):
            form, boundaries, metadata = _sample_split(doc_id, text, **settings)
            position = 0
            for section in SECTION_ORDER.get(form, [0]):
                sentinel = b"" if form == "plain" else SENTINEL_TOKENS[section]
                for chunk in _line_chunks(
                    text, *boundaries[section : section + 2], piece_bytes
                ):
                    yield row_id, doc_id, form, position, sentinel + chunk, None
                    position = position + len(sentinel) + len(chunk)
                    sentinel = b""
            yield row_id, doc_id, form, _METADATA_POSITION, b"", metadata

    return _to_record_batches(generate_rows(), _CHUNK_SCHEMA)


def _sample_split(
    doc_id: int | None, text: bytes, seed: int, percent: int, spm_percent: int
) -> tuple[str, list[int], dict]:
    """Return a text's FIM format, its section boundaries as byte offsets, and its size metadata."""
    data = np.frombuffer(text, np.uint8)
    line_ends = np.append((data[:-1] == ord("\n")).nonzero()[0] + 1, len(text))
    n_lines = len(line_ends) if text else 0
    *split_hashes, fim_hash, spm_hash = struct.unpack_from(
        ">4I", sha256(f"{seed}:{doc_id}".encode()).digest()
    )
    if (
        doc_id is None
        or not text
        or fim_hash % 100 >= percent
        or _SENTINEL_PATTERN.search(text)
    ):
        return "plain", [0, len(text)], {"n": n_lines}
    low, high = (
        int(line_ends[line - 1]) if line else 0
        for line in sorted(h % (n_lines + 1) for h in split_hashes)
    )
    # Count code points by excluding UTF-8 continuation bytes.
    prefix_chars, middle_chars = (
        np.count_nonzero(part & 0xC0 != 0x80) for part in (data[:low], data[low:high])
    )
    metadata = {
        "n": n_lines,
        "prefix_chars": prefix_chars,
        "middle_chars": middle_chars,
    }
    return (
        "spm" if spm_hash % 100 < spm_percent else "psm",
        [0, low, high, len(text)],
        metadata,
    )


def _line_chunks(text: bytes, start: int, end: int, max_bytes: int) -> Iterator[bytes]:
    while end - start > max_bytes:
        chunk_end = text.rfind(b"\n", start, start + max_bytes) + 1 or start + max_bytes
        yield text[start:chunk_end]
        start = chunk_end
    yield text[start:end]


def _parse_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for key, chunks in _group_by_document(batches):
            digest, section, part_index = sha256(), 0, 0
            for *_, form, _, chunk, metadata in chunks:
                digest.update(chunk)
                for part in filter(
                    None, [chunk] if form == "plain" else _SENTINEL_PATTERN.split(chunk)
                ):
                    if form != "plain" and part in SENTINEL_TOKENS:
                        section = SENTINEL_TOKENS.index(part)
                    else:
                        part_index += 1
                        yield *key, section << 40 | part_index, part, None
            yield *key, _METADATA_POSITION, b"", metadata | {
                "output_sha256": digest.hexdigest()
            }

    return _to_record_batches(generate_rows(), _CHUNK_SCHEMA)


def _hash_restored_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_rows() -> Iterator[tuple]:
        for key, chunks in _group_by_document(batches):
            digest = sha256()
            for *_, chunk, metadata in chunks:
                digest.update(chunk)
            yield *key, metadata, digest.hexdigest()

    return _to_record_batches(generate_rows(), _DIGEST_SCHEMA)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield each row as a list of Python values."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield [value.as_py() for value in values]


def _group_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[list]]]:
    return groupby(_iter_records(batches), itemgetter(*range(len(_KEY_FIELDS))))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.StructType
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += sum(len(value) for value in row if isinstance(value, bytes))
        if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, schema))
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, schema))
