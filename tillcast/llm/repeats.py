"""Exact substring deduplication of a corpus (Lee et al. 2022), using distributed suffix arrays.

A single suffix array over the corpus would not fit on one machine, and most of it would sort suffixes that contain no
duplicates. Windows are therefore grouped by anchor, and suffix arrays are built only for shared anchors:

1. Deduplicate identical texts, keeping the first. List the segments of each text as metadata, without their bytes.
2. Drop segments whose anchor occurs only once in the corpus, as they cannot contain a duplicate. Partition the rest
   into bounded-size buckets ("pieces") by their anchor's first occurrence, so that adjacent segments of a passage
   remain one contiguous span.
3. Build one suffix array per piece. Adjacent suffixes whose common prefix covers a full window are duplicate windows.
4. A frequent anchor is split across many pieces. Repeat steps 2 and 3 with longer anchors on the windows that occur
   first in their piece, until no anchor needs to be split.

No step misses a duplicate, and every removal other than a whole-document duplicate comes from a suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillcast.frames import with_sql_columns, aggregate_by, union_all
from tillcast.llm.anchors import MAX_WINDOW, AnchorConfig
from tillcast.llm.buffers import (
    binary_array,
    flatten_bytes,
    concat_ranges,
    run_lengths,
    run_starts,
    rebatch_by_group,
)
from tillcast.llm.columns import column, valid_utf8_text, with_struct_fields
from tillcast.llm.keyed import lookup_join
from tillcast.llm.suffix_array import build_suffix_arrays
from tillcast.sources.scratch import materialise

# Approximate limits on the segments of one anchor per suffix array, and per counting task.
PIECE_SEGMENTS, COUNTED_SEGMENTS = 32, 1 << 15
# Hot anchors are detected by sampling one in this many texts. The sample does not affect the result.
SAMPLE_STRIDE = 64
# Anchors share a piece if their first occurrences fall in the same block. This is the block size, in window lengths.
_WINDOWS_PER_BLOCK = 4
# Approximate limits on the number of pieces and bytes per sort batch.
_SORT_PIECES, _SORT_BYTES = 1024, 1 << 19

# A segment's ``place`` packs its start offset above this many bits. The low bits hold its window count and a flag for
# whether its anchor recurs.
_START_BITS = MAX_WINDOW.bit_length() + 1
# A duplicate range is packed with its start offset above this many bits and its length in the low bits.
_LENGTH_BITS = 31

_SEGMENT_SCHEMA = "anchor long, doc_id long, base long, place long"
# A span is a contiguous byte range of a document, starting at offset ``base``.
_SPAN_SCHEMA = "piece long, is_split boolean, doc_id long, base long, text binary"
# A row is a duplicate range of ``length`` bytes or, if ``text`` is not null, a span whose windows are unresolved.
_MATCH_SCHEMA = "doc_id long, base long, length long, text binary"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept": pa.binary(),
    }
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed_spans`` and the ``kept`` bytes of each document.

    A byte of the UTF-8 text is removed if it is covered by a substring of ``window`` bytes that also starts earlier,
    either in a document with a smaller id or at a lower offset in the same document. Substrings may overlap, never
    cross document boundaries, and are matched against the original input. Spans are maximal and end-exclusive. A span
    boundary can fall inside a multi-byte character.

    Null text is treated as empty, and texts shorter than the window are unchanged. Rows with the same id are
    deduplicated, keeping the text with the smallest SHA-256. Rows with a null id are excluded from matching and
    returned unchanged. Other columns are ignored.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have between 1 and {MAX_WINDOW} bytes.")
    text = valid_utf8_text(text_column).cast("binary")
    input_df = docs.select(
        column(id_column).cast("long").alias("doc_id"), text.alias("text")
    )
    texts = _flag_first_occurrences(input_df.where("doc_id IS NOT NULL"))

    spans = with_sql_columns(texts.where("is_original").drop("is_original"), base="0L")
    sample_source = with_sql_columns(input_df, base="0L")
    anchor_config = AnchorConfig.coarsest(window)
    duplicate_dfs = []
    while not (duplicate_dfs and spans.isEmpty()):
        matches = materialise(
            _run_match_pass(
                spans, _find_hot_anchors(sample_source, anchor_config), anchor_config
            )
        )
        duplicate_dfs.append(matches.where("text IS NULL"))
        spans = sample_source = matches.where("text IS NOT NULL").select(
            "doc_id", "text", "base"
        )
        anchor_config = anchor_config.finer()
    duplicate_ranges = aggregate_by(
        union_all(duplicate_dfs),
        ["doc_id"],
        places=f"collect_list(base << {_LENGTH_BITS} | length)",
    )

    n_bytes = F.length("text").cast("long")
    places = F.when(
        ~F.col("is_original") & (n_bytes >= window), F.array(n_bytes)
    ).otherwise(F.col("places"))
    annotated = texts.join(duplicate_ranges.hint("merge"), "doc_id", "left")
    annotated = annotated.select("doc_id", "text", places.alias("places"))
    annotated = annotated.unionByName(
        input_df.where("doc_id IS NULL"), allowMissingColumns=True
    ).withColumn("n_bytes", n_bytes)
    return with_struct_fields(
        annotated,
        F.arrow_udf(_remove_spans_batch, from_arrow_type(_REMOVAL_RESULT_TYPE))(
            "text", "places"
        ),
    ).drop("text", "places")


def _flag_first_occurrences(docs: DataFrame) -> DataFrame:
    """Return one row per id, with ``is_original`` true for the smallest id of each distinct text."""
    digest = F.sha2("text", 256)
    digests = docs.groupBy("doc_id").agg(F.min(digest).alias("digest"))
    first_ids = materialise(
        digests.groupBy("digest").agg(F.min("doc_id").alias("first_id")).drop("digest")
    )
    texts = docs.groupBy("doc_id").agg(F.min_by("text", digest).alias("text"))
    flagged = texts.join(
        first_ids.hint("merge"), F.col("doc_id") == F.col("first_id"), "left"
    )
    return flagged.select(
        "doc_id", "text", F.isnotnull("first_id").alias("is_original")
    )


def _run_match_pass(
    spans: DataFrame, hot_anchors: DataFrame, anchor_config: AnchorConfig
) -> DataFrame:
    """Run one pass, returning the duplicates found within each piece and the unresolved spans for the next pass."""
    candidates = _assign_pieces(
        _list_segments(spans, anchor_config), hot_anchors, anchor_config.window
    ).repartition("doc_id")
    candidates_by_span = aggregate_by(
        candidates,
        ["doc_id", "base"],
        wanted="sort_array(collect_list(struct(place, piece, is_split)))",
    )
    pieces = spans.join(candidates_by_span.hint("merge"), ["doc_id", "base"])
    pieces = pieces.mapInArrow(
        partial(_extract_segment_bytes, window=anchor_config.window), _SPAN_SCHEMA
    )
    sorted_pieces = pieces.repartition("piece").sortWithinPartitions(
        "piece", "doc_id", "base"
    )
    return sorted_pieces.mapInArrow(
        partial(_match_pieces, window=anchor_config.window), _MATCH_SCHEMA
    )


def _list_segments(spans: DataFrame, anchor_config: AnchorConfig) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            bases = batch["base"].to_numpy()
            for rows, starts, window_counts, anchors, recurs in anchor_config.segments(
                *flatten_bytes(batch["text"])
            ):
                places = starts << _START_BITS | window_counts << 1 | recurs
                yield pa.record_batch(
                    {
                        "anchor": anchors,
                        "doc_id": doc_ids[rows],
                        "base": bases[rows],
                        "place": places,
                    }
                )

    return spans.mapInArrow(segment_batches, _SEGMENT_SCHEMA)


def _find_hot_anchors(spans: DataFrame, anchor_config: AnchorConfig) -> DataFrame:
    """Return the anchors that are too frequent to count in one task, each with its number of salt buckets."""
    sample = _list_segments(
        spans.where(f"pmod(xxhash64(doc_id, base), {SAMPLE_STRIDE}) = 0"), anchor_config
    )
    counts = aggregate_by(
        sample.selectExpr("anchor AS key"),
        ["key"],
        n_rows=f"count(1) * {SAMPLE_STRIDE}",
    )
    return materialise(
        with_sql_columns(
            counts.where(f"n_rows > {COUNTED_SEGMENTS}"),
            value=_split_count_expr("n_rows", COUNTED_SEGMENTS),
        )
    )


def _split_count_expr(count_column: str, max_size: int) -> str:
    """Build a SQL expression for the number of splits of at most ``max_size`` rows.

    The number is rounded up to a power of two, so that similar counts give the same result.
    """
    return f"shiftleft(1L, int(greatest(ceil(log2({count_column} / {max_size})), 0)))"


def _assign_pieces(
    segments: DataFrame, hot_anchors: DataFrame, window: int
) -> DataFrame:
    """Drop segments with a unique anchor and assign a ``piece`` id to the rest. Small pieces sort first."""
    salted = with_sql_columns(
        lookup_join(segments, F.col("anchor"), hot_anchors, "salt"),
        salt="pmod(hash(doc_id, base), salt)",
    )
    over_clause = "OVER (PARTITION BY anchor, salt ORDER BY doc_id, base, place"
    over_clause += " ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    start_expr = f"(base + (place >> {_START_BITS}))"
    candidates = with_sql_columns(
        salted,
        n=f"count(1) {over_clause}",
        first_id=f"first(doc_id) {over_clause}",
        first_start=f"first({start_expr}) {over_clause}",
    ).where("n > 1 OR salt IS NOT NULL OR place % 2 = 1")
    candidates = with_sql_columns(
        candidates,
        parts=_split_count_expr("n", PIECE_SEGMENTS),
        is_split=f"n > {PIECE_SEGMENTS} OR salt IS NOT NULL",
    )
    part_expr = f"pmod(xxhash64(doc_id, {start_expr} - first_start), parts)"
    hash_expr = f"xxhash64(first_id, first_start div {_WINDOWS_PER_BLOCK * window}, parts, {part_expr})"
    piece_expr = (
        f"shiftleft(ceil(log2(n / parts) / 2), 56) | shiftrightunsigned({hash_expr}, 8)"
    )
    return candidates.selectExpr(
        "doc_id", "base", "place", f"{piece_expr} AS piece", "is_split"
    )


def _extract_segment_bytes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of the ``wanted`` segments, merging adjacent segments of the same piece into one span."""
    for batch in batches:
        (data, offsets), rows = (
            flatten_bytes(batch["text"]),
            batch["wanted"].value_parent_indices().to_numpy(),
        )
        places, pieces, is_split = map(np.asarray, batch["wanted"].flatten().flatten())
        starts = places >> _START_BITS
        window_counts = places % (1 << _START_BITS) >> 1
        span_heads = run_starts(
            rows, pieces, is_split, starts + window_counts - window_counts.cumsum()
        )
        lengths = np.add.reduceat(window_counts, span_heads) + window - 1
        for chunk_start, chunk_end in pairwise(
            [*run_starts(lengths.cumsum() // _SORT_BYTES), len(span_heads)]
        ):
            chunk_heads = span_heads[chunk_start:chunk_end]
            chunk_rows = rows[span_heads[chunk_start:chunk_end]]
            location = {
                "doc_id": batch["doc_id"].take(chunk_rows),
                "base": batch["base"].to_numpy()[chunk_rows] + starts[chunk_heads],
            }
            text = _slice_bytes(
                data,
                offsets[chunk_rows] + starts[chunk_heads],
                lengths[chunk_start:chunk_end],
            )
            yield pa.record_batch(
                {
                    "piece": pieces[chunk_heads],
                    "is_split": is_split[chunk_heads],
                    **location,
                    "text": text,
                }
            )


def _match_pieces(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "piece"):
        piece_starts = run_starts(batch["piece"].to_numpy())
        chunk_starts = run_starts(
            np.arange(len(piece_starts)) // _SORT_PIECES,
            flatten_bytes(batch["text"])[1][piece_starts] // _SORT_BYTES,
        )
        for start, end in pairwise([*piece_starts[chunk_starts], len(batch)]):
            yield from _match_windows(batch[start:end], window)


def _match_windows(spans: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows in a batch of complete pieces, then the other runs whose anchor is split."""
    data, offsets = flatten_bytes(spans["text"])
    is_window = np.zeros(len(data), bool)
    lengths = np.diff(offsets)
    is_window[concat_ranges(offsets[:-1], lengths - window + 1)] = True
    piece_ends = np.append(
        offsets[run_starts(spans["piece"].to_numpy())[1:]], len(data)
    )
    is_duplicate = find_repeated_windows(data, piece_ends, is_window, window)
    is_unresolved = (
        is_window
        & ~is_duplicate
        & spans["is_split"].to_numpy(zero_copy_only=False).repeat(lengths)
    )
    byte_to_row = np.arange(len(spans)).repeat(lengths)
    for mask in (is_duplicate, is_unresolved):
        positions = mask.nonzero()[0]
        run_heads = run_starts(
            positions - np.arange(len(positions)), byte_to_row[positions]
        )
        starts = positions[run_heads]
        sizes = run_lengths(run_heads, len(positions)) + window - 1
        rows = byte_to_row[positions[run_heads]]
        base = spans["base"].to_numpy()[rows] + starts - offsets[rows]
        text = (
            _slice_bytes(data, starts, sizes)
            if mask is is_unresolved
            else pa.nulls(len(rows), pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": spans["doc_id"].take(rows),
                "base": base,
                "length": sizes,
                "text": text,
            }
        )


def find_repeated_windows(
    data: np.ndarray, piece_ends: np.ndarray, is_window: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window in the same piece.

    Each piece's suffix array is scanned for runs of suffixes whose common prefix covers a full window.
    """
    positions = np.insert(np.where(is_window, np.arange(len(data)), -1), piece_ends, -1)
    suffixes = positions[
        build_suffix_arrays(np.insert(data + np.int16(1), piece_ends, 0))
    ]
    suffixes = suffixes[suffixes >= 0]
    prefixes = np.lib.stride_tricks.sliding_window_view(data, window)
    is_run_start = np.ones(len(suffixes), bool)
    chunk_size = _SORT_BYTES // window
    for start in range(0, len(suffixes), chunk_size):
        chunk = prefixes[suffixes[start : start + chunk_size + 1]]
        is_run_start[start + 1 : start + len(chunk)] = (chunk[1:] != chunk[:-1]).any(
            axis=1
        )
    is_run_start[is_window.cumsum()[piece_ends[:-1] - 1]] = True
    is_duplicate = is_window.copy()
    is_duplicate[np.minimum.reduceat(suffixes, is_run_start.nonzero()[0])] = False
    return is_duplicate


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return binary_array(
        data[concat_ranges(starts, lengths)], np.append(0, lengths.cumsum())
    ).cast(pa.binary())


def _remove_spans_batch(texts: pa.Array, places: pa.Array) -> pa.Array:
    return pa.array(
        [
            _remove_spans(text.as_py(), packed_ranges.as_py() or [])
            for text, packed_ranges in zip(texts, places)
        ],
        _REMOVAL_RESULT_TYPE,
    )


def _remove_spans(
    text: bytes, places: list[int]
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge the packed ranges in ``places`` into maximal spans, and return the spans and the text without them."""
    boundaries = []
    for start, length in (divmod(place, 1 << _LENGTH_BITS) for place in sorted(places)):
        if not boundaries or start > boundaries[-1]:
            boundaries += start, start + length
        elif start + length > boundaries[-1]:
            boundaries[-1] = start + length
    starts, ends = boundaries[::2], boundaries[1::2]
    return list(zip(starts, ends)), b"".join(
        text[low:high] for low, high in zip([0, *ends], [*starts, len(text)])
    )
