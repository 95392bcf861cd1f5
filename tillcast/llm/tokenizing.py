"""Tokenize texts with a Hugging Face ``tokenizers`` file, producing the binary format used by training shards."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillcast.errors import InputError
from tillcast.llm.bpe import (
    POOL_BYTES,
    WordCache,
    encode_by_words,
    find_safe_split_points,
    vocabulary_path,
)
from tillcast.llm.buffers import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    iter_text_slices,
)
from tillcast.llm.columns import valid_utf8_text

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
# The tokenizer file is broadcast, so its size is capped.
MAX_FILE_BYTES = 64 << 20
# The library's per-input overhead is comparable to encoding a word, so up to this many words are joined per input.
_WORDS_PER_INPUT = 32


def with_token_bytes(
    docs: DataFrame,
    file_name: str,
    end_id: int,
    folder: str | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``tokens`` column with the text's token ids followed by ``end_id``. Template tokens are not added.

    The tokenizer file is read from ``folder`` or ``$TOKENIZER_DIR``. Its truncation and padding settings are ignored,
    so texts of any length are encoded in full. A special token that appears literally in a text is encoded as that
    token. Null and empty texts produce only ``end_id``. Each row, including duplicates, is encoded independently,
    without a shuffle.
    """
    path = vocabulary_path(file_name, folder)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise InputError(f"A tokenizer file may have {MAX_FILE_BYTES} bytes.")
    config = json.loads(path.read_bytes()) | {"truncation": None, "padding": None}
    broadcast_config = docs.sparkSession.sparkContext.broadcast(json.dumps(config))
    added_tokens = [token["content"] for token in config["added_tokens"]]
    can_split_words = _uses_byte_level_split(config)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(broadcast_config.value)
        cache = WordCache()
        encode_words = partial(_encode_individually, tokenizer)
        if can_split_words:
            encode_words = partial(
                _encode_concatenated,
                tokenizer,
                _token_byte_lengths(tokenizer),
                added_tokens,
            )
        for texts in (
            chunk for batch in batches for chunk in iter_text_slices(batch, POOL_BYTES)
        ):
            split_points = (
                _find_word_boundaries(texts, added_tokens)
                if can_split_words
                else flatten_bytes(texts)[1]
            )
            for token_ids in encode_by_words(texts, split_points, encode_words, cache):
                yield binary_array(
                    token_ids.values.to_numpy(),
                    token_ids.offsets.to_numpy() * np.int64(TOKEN_DTYPE.itemsize),
                )
            pa.default_memory_pool().release_unused()

    token_bytes = F.arrow_udf(encode_batches, "binary")(valid_utf8_text(text_column))
    return docs.withColumn(
        "tokens", F.concat(token_bytes, F.lit(np.array(end_id, TOKEN_DTYPE).tobytes()))
    )


def _uses_byte_level_split(config: dict) -> bool:
    """Return whether the standard byte-level regex split is the tokenizer's only preprocessing before merges."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    incompatible_options = [
        config["normalizer"],
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
    ]
    return (
        is_byte_level
        and not any(incompatible_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.ones(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    return sizes


def _find_word_boundaries(texts: pa.Array, added_tokens: list[str]) -> np.ndarray:
    """Return the offsets that split texts into independently encodable words. Texts with added tokens are not split."""
    data, offsets = flatten_bytes(texts)
    split_points = find_safe_split_points(data, offsets)
    has_added_token = np.zeros(len(texts) + 1, bool)
    for token in added_tokens:
        has_added_token[pc.indices_nonzero(pc.match_substring(texts, token))] = True
    if not has_added_token.any():
        return split_points
    text_indices = offsets.searchsorted(split_points, side="right") - 1
    return split_points[
        ~has_added_token[text_indices] | (split_points == offsets[text_indices])
    ]


def _encode_concatenated(
    tokenizer: Tokenizer, sizes: np.ndarray, added_tokens: list[str], words: pa.Array
) -> pa.Array:
    """Like :func:`_encode_individually`, but concatenate words at safe split points and split the ids by token size."""
    data, offsets = flatten_bytes(words)
    is_input_start = np.append(np.arange(len(words)) % _WORDS_PER_INPUT == 0, True)
    is_input_start |= ~np.isin(
        offsets,
        _find_word_boundaries(
            binary_array(data, offsets[is_input_start]), added_tokens
        ),
    )
    # The split point before a single space depends on the word that follows it.
    is_input_start[:-1] |= np.diff(offsets) == 1
    id_bytes, id_offsets = flatten_bytes(
        _encode_individually(tokenizer, binary_array(data, offsets[is_input_start]))
    )
    token_starts = np.append(0, sizes[id_bytes.view(TOKEN_DTYPE)].cumsum())
    # An added token can consume whitespace beyond its own length, so realign the offsets for each input.
    offset_shifts = (
        token_starts[id_offsets // TOKEN_DTYPE.itemsize] - offsets[is_input_start]
    )
    return binary_array(
        id_bytes,
        token_starts.searchsorted(offsets + offset_shifts[is_input_start.cumsum() - 1])
        * TOKEN_DTYPE.itemsize,
    )


def _encode_individually(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode each word separately and return its token ids as bytes."""
    encoded_chunks = []
    for chunk in iter_text_slices(words.cast(pa.large_string()), SLICE_BYTES):
        token_ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunk.to_pylist(), add_special_tokens=False
            )
        ]
        offsets = np.cumsum([0, *map(len, token_ids)]) * TOKEN_DTYPE.itemsize
        encoded_chunks.append(
            binary_array(
                np.fromiter(chain.from_iterable(token_ids), TOKEN_DTYPE), offsets
            )
        )
    return pa.chunked_array(encoded_chunks, pa.large_binary()).combine_chunks()
