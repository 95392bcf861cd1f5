"""Byte-level BPE: encode text to token ids using a table of merge ranks, and decode ids back to bytes."""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.errors import InputError
from tillcast.llm.buffers import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    giving_memory_back,
    run_starts,
    iter_text_slices,
)
from tillcast.llm.columns import column, valid_utf8_text, with_struct_fields
from tillcast.llm.rank_queue import NO_RANK, merge_pieces, build_merge_table

# Pre-tokenization pattern of the public 50k vocabularies. Each match (a "piece") is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or numbers after Unicode 16. tiktoken still treats them as unassigned.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()

# The vocabulary is broadcast, so its size is capped.
MAX_VOCABULARY_BYTES = 8 << 20

# Batch sizes in bytes for deduplicating words, merging distinct pieces, and emitting results.
POOL_BYTES = 8 << 20
_MERGE_BYTES = 1 << 19
_RESULT_BYTES = 1 << 20
_ID_BYTES = 4
# Maximum size in bytes of the per-task cache of words and their token ids.
_CACHE_BYTES = 24 << 20

_NEWER_RANGES = (
    "-".join(chr(int(code, 16)) for code in span.split("-"))
    for span in NEWER_CODE_POINTS
)
_NEWER_CHARACTER = f"[{''.join(_NEWER_RANGES)}]"
_NEVER_ASSIGNED = "\uffff"


def vocabulary_path(file_name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return Path(folder, file_name)


def read_ranks(file_name: str, folder: str | None = None) -> dict[bytes, int]:
    """Read a rank file (one base64-encoded token and its rank per line) from ``folder`` or ``$TOKENIZER_DIR``."""
    lines = map(
        bytes.split, vocabulary_path(file_name, folder).read_bytes().splitlines()
    )
    return {b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add a ``token_ids`` column by encoding each match of ``pattern`` separately, without special tokens.

    Within a match, the adjacent pair with the lowest rank is merged first, with ties broken left to right. Runtime is
    roughly linear in the match length, so even a megabyte without spaces is handled efficiently. ``round_trip`` also
    adds the ``decoded`` column of :func:`decode`, without needing a second Python worker per task.

    Null or empty text produces no ids. Every row, including duplicates, is encoded independently, without a shuffle.
    """
    if regex.compile(pattern).groups:
        raise ValueError("The split pattern must not have capturing groups.")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (build_token_array(ranks), build_merge_table(ranks))
    )
    result_type = pa.struct(
        {"token_ids": pa.list_(pa.int32())}
        | ({"decoded": pa.binary()} if round_trip else {})
    )

    @giving_memory_back
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (vocabulary, merge_table), cache = tokenizer_broadcast.value, WordCache()
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch, POOL_BYTES)
        ):
            for ids in encode_texts(texts, vocabulary, merge_table, pattern, cache):
                fields = [ids, _decode_batch(ids, vocabulary)] if round_trip else [ids]
                yield pa.StructArray.from_arrays(fields, result_type.names)

    return with_struct_fields(
        docs,
        F.arrow_udf(encode_batches, from_arrow_type(result_type))(
            valid_utf8_text(text_column)
        ),
    )


def decode(
    docs: DataFrame, ranks: Mapping[bytes, int], ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes for each row's token ids.

    The bytes are valid UTF-8 if the ids encode complete characters. An empty array decodes to empty bytes. A null
    array, or one that contains a null or an out-of-vocabulary id, decodes to null.
    """
    vocabulary_broadcast = docs.sparkSession.sparkContext.broadcast(
        build_token_array(ranks)
    )

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            step = max(1, len(batch) * _RESULT_BYTES // max(batch.nbytes, 1))
            yield from (
                _decode_batch(batch[start : start + step], vocabulary_broadcast.value)
                for start in range(0, len(batch), step)
            )

    return docs.withColumn(
        "decoded", F.arrow_udf(decode_batches, "binary")(column(ids_column))
    )


def build_token_array(ranks: Mapping[bytes, int]) -> pa.Array:
    """Validate a vocabulary and return its tokens indexed by id, with nulls for unused ids and a trailing sentinel."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError("A byte-level vocabulary needs a token for every single byte.")
    if (
        not all(0 <= rank < NO_RANK for rank in ranks.values())
        or sum(map(len, ranks)) > MAX_VOCABULARY_BYTES
    ):
        raise InputError(
            f"A vocabulary may have ranks below {NO_RANK} and {MAX_VOCABULARY_BYTES} bytes of tokens."
        )
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(token_by_rank.get, range(max(token_by_rank) + 2)), pa.large_binary()
    )


def _decode_batch(batch: pa.Array, vocabulary: pa.Array) -> pa.Array:
    unknown_id = len(vocabulary) - 1
    ids = batch.flatten().fill_null(unknown_id).to_numpy()
    tokens = vocabulary.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = np.concatenate(
        [[0], batch.value_lengths().fill_null(0).to_numpy().cumsum()]
    )
    tokens_per_row = pa.LargeListArray.from_arrays(
        offsets, tokens, mask=batch.is_null()
    )
    return pc.binary_join(tokens_per_row, pa.scalar(b"", tokens.type)).cast(pa.binary())


class WordCache:
    """Bounded per-task cache of token ids by word. Frequent words appear early, so entries are never evicted."""

    def __init__(self, capacity: int = _CACHE_BYTES):
        self._words = self._ids = pa.array([], pa.large_binary())
        self._room = capacity

    def ids_of(
        self, words: pa.Array, encode_words: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of distinct ``words``, calling ``encode_words`` only on the cache misses."""
        cache_indices = pc.index_in(words, self._words)
        new_words = words.filter(cache_indices.is_null())
        new_ids = encode_words(new_words)
        if (required_bytes := new_words.nbytes + new_ids.nbytes) <= self._room:
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, new_ids])
            self._room -= required_bytes
        return pc.replace_with_mask(
            self._ids.take(cache_indices), cache_indices.is_null(), new_ids
        )


def encode_texts(
    texts: pa.Array,
    vocabulary: pa.Array,
    merge_table: tuple,
    pattern: str,
    cache: WordCache,
) -> Iterator[pa.Array]:
    """Yield the token ids of each text, in batches."""
    data, offsets = flatten_bytes(texts)
    split_points = (
        find_safe_split_points(data, offsets) if pattern == SPLIT_PATTERN else offsets
    )
    return encode_by_words(
        texts,
        split_points,
        lambda words: _encode_words(words, vocabulary, merge_table, pattern),
        cache,
    )


def encode_by_words(
    texts: pa.Array,
    split_points: np.ndarray,
    encode_words: Callable[[pa.Array], pa.Array],
    cache: WordCache,
) -> Iterator[pa.Array]:
    """Split texts into words and yield their token ids. Each distinct word is encoded once or read from ``cache``."""
    data, offsets = flatten_bytes(texts)
    words = binary_array(data, split_points).dictionary_encode()
    first_word_indices = split_points.searchsorted(offsets)
    ids_per_word = cache.ids_of(words.dictionary, encode_words)
    for start, end in pairwise(
        [*run_starts(offsets[:-1] // _RESULT_BYTES), len(texts)]
    ):
        bounds = first_word_indices[start : end + 1]
        ids, word_offsets = flatten_bytes(
            ids_per_word.take(words.indices[bounds[0] : bounds[-1]])
        )
        yield pa.ListArray.from_arrays(
            word_offsets[bounds - bounds[0]] // _ID_BYTES, ids.view(np.int32)
        )


def _encode_words(
    words: pa.Array, vocabulary: pa.Array, merge_table: tuple, pattern: str
) -> pa.Array:
    """Return each word's token ids packed as bytes. Words are pre-tokenized and each distinct piece is merged once."""
    match_chunks = (
        _pretokenize(chunk, regex.compile(pattern))
        for chunk in iter_text_slices(words.cast(pa.large_string()), SLICE_BYTES)
    )
    matches = pa.chunked_array(
        match_chunks, pa.list_(pa.large_binary())
    ).combine_chunks()
    pieces = matches.flatten().dictionary_encode()
    id_chunks = (
        _encode_pieces(chunk, vocabulary, merge_table)
        for chunk in iter_text_slices(pieces.dictionary, _MERGE_BYTES)
    )
    ids, offsets = flatten_bytes(
        pa.chunked_array(id_chunks, pa.large_binary())
        .combine_chunks()
        .take(pieces.indices)
    )
    return binary_array(ids, offsets[matches.offsets.to_numpy()])


def _pretokenize(words: pa.Array, pattern: regex.Pattern) -> list[list[str]]:
    """Return the pattern's matches in each word, using the Unicode 16 definitions of letters and numbers."""
    strings = words.to_numpy(zero_copy_only=False)
    matches = list(map(pattern.findall, strings))
    for row in pc.indices_nonzero(
        pc.match_substring_regex(words, _NEWER_CHARACTER)
    ).to_pylist():
        masked = regex.sub(_NEWER_CHARACTER, _NEVER_ASSIGNED, strings[row])
        matches[row] = [
            strings[row][match.start() : match.end()]
            for match in pattern.finditer(masked)
        ]
    return matches


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets at which a match of :data:`SPLIT_PATTERN` is guaranteed to begin.

    These are the start of a text, a space followed by non-whitespace, and an ASCII non-letter after an ASCII letter.
    """
    is_split_point = np.append(data == ord(" "), True)
    # These are the possible leading bytes of a whitespace character in UTF-8.
    is_split_point[:-2] &= np.isin(
        np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"), invert=True
    )[data[1:]]
    is_split_point[offsets - 1] = False
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_split_point[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_split_point[offsets] = True
    return is_split_point.nonzero()[0]


def _encode_pieces(
    pieces: pa.Array, vocabulary: pa.Array, merge_table: tuple
) -> pa.Array:
    """Return each piece's token ids packed as bytes.

    A piece that is itself in the vocabulary maps directly to that token, even if no sequence of merges produces it.
    """
    ids, offsets = merge_pieces(*flatten_bytes(pieces), merge_table)
    exact_match_ids = (
        pc.index_in(pieces, vocabulary)
        .view(pa.binary(_ID_BYTES))
        .cast(pa.large_binary())
    )
    return pc.coalesce(exact_match_ids, binary_array(ids, offsets * _ID_BYTES))
