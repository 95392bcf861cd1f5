"""Best-fit packing of documents into training sequences (Ding et al. 2024), splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size, and each partition is packed with best-fit decreasing. Nearly
full bins become sequences. Underfull bins are promoted up a tree of partitions and repacked as single items until one
partition remains. Only lengths are shuffled through the tree; tokens are joined to their placements once, at the end.
Pieces that fill a whole sequence bypass packing.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.columns import column, let, unique_column_name, with_struct_fields
from tillcast.llm.tokenizing import TOKEN_DTYPE
from tillcast.sources.scratch import materialise

# A bin's id is the id of its first item. If the bin is promoted, ``residual`` on that item's row is the bin's length.
_PLACEMENT_SCHEMA = "part long, item long, bin long, offset long, residual long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    tokens_column: str = "tokens",
) -> DataFrame:
    """Split documents into pieces, returning ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``tokens``.

    A document within ``capacity`` yields one piece. For longer documents, every piece after the first has exactly
    ``capacity`` tokens. Rows with null or empty tokens yield no pieces. Duplicate rows and rows with a null id are
    split like any other.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")

    def split_tokens(tokens: Column) -> Column:
        n_tokens = F.call_function("div", F.length(tokens), F.lit(TOKEN_DTYPE.itemsize))
        shortfall = F.pmod(-n_tokens, F.lit(capacity))

        def build_piece(index: Column) -> Column:
            start = F.greatest(index * capacity - shortfall, F.lit(0))
            end = (index + 1) * capacity - shortfall
            piece_tokens = F.substring(
                tokens, *(arg.cast("int") for arg in _byte_range(start, end))
            )
            fields = {
                "piece": index.cast("int"),
                "start": start,
                "length": end - start,
                "tokens": piece_tokens,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        last_index = F.call_function("div", n_tokens - 1, F.lit(capacity))
        return F.when(
            n_tokens > 0, F.transform(F.sequence(F.lit(0), last_index), build_piece)
        )

    return docs.select(
        column(id_column).alias("doc_id"),
        F.inline(let(column(tokens_column), split_tokens)),
    )


def _byte_range(start: Column, end: Column) -> tuple[Column, Column]:
    return start * TOKEN_DTYPE.itemsize + 1, (end - start) * TOKEN_DTYPE.itemsize


def pack(
    pieces: DataFrame,
    capacity: int,
    full_share: float = 0.995,
    partition_items: int = 1 << 16,
    fan_in: int = 4,
    length_column: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it. Sequences are filled contiguously from 0.

    Each partition holds about ``partition_items`` items, and ``fan_in`` partitions share a parent. A bin is closed
    once it reaches ``full_share`` of the capacity. If there are more underfull bins than the parent can accept, the
    emptiest are promoted and the rest are closed, which keeps partition sizes bounded. No two bins from the same
    partition fit together, so only its emptiest bins can merge with another partition's, and the emptiest of those
    have the most free space.

    Every row is placed exactly once, regardless of its other columns, which are all preserved. Pieces of equal length
    are packed in input order. Raises ``InputError`` if a length is null, below 1 or above ``capacity``.
    """
    if not 2 <= fan_in <= partition_items:
        raise ValueError(
            "At least two partitions must share a parent, and each must be able to pass on a bin."
        )
    item_column = unique_column_name(pieces, "item")
    placement_column = unique_column_name(pieces, "place")
    length = column(length_column).cast("long")
    # Materialise the generated ids so that a retry cannot partition the pieces differently.
    indexed = materialise(
        pieces.withColumn(item_column, F.monotonically_increasing_id())
    )
    count_exprs = (
        F.count("*"),
        F.count_if(length == capacity),
        F.count_if(length.between(1, capacity - 1)),
    )
    n_pieces, n_full, n_items = indexed.agg(*count_exprs).first()
    if n_invalid := n_pieces - n_full - n_items:
        raise InputError(
            f"{n_invalid} pieces do not have between 1 and {capacity} tokens."
        )

    n_partitions = n_items // partition_items + 1
    levels = []
    short_pieces = indexed.filter(length < capacity)
    partition_id = F.pmod(F.xxhash64(item_column), F.lit(n_partitions))
    items = short_pieces.select(
        partition_id.alias("part"),
        F.col(item_column).alias("item"),
        length.alias("length"),
    )
    while n_partitions > 1:
        levels.append(
            materialise(
                _pack_partitions(
                    items, capacity, full_share * capacity, partition_items // fan_in
                )
            )
        )
        residuals = levels[-1].filter("residual IS NOT NULL")
        items = residuals.selectExpr(
            f"part div {fan_in} AS part", "item", "residual AS length"
        )
        n_partitions = math.ceil(n_partitions / fan_in)

    placements = _pack_partitions(items, capacity, full=0, room=0)
    for level in reversed(levels):
        bin_mapping = placements.selectExpr(
            "item AS bin", "bin AS new_bin", "offset AS shift"
        )
        placements = level.join(bin_mapping, "bin", "left").selectExpr(
            "item",
            "coalesce(new_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    placements = placements.selectExpr(
        f"item AS {item_column}",
        f"struct(bin AS sequence_id, offset) AS {placement_column}",
    )
    full_pieces = indexed.filter(length == capacity).withColumn(
        placement_column, F.expr(f"struct({item_column} AS sequence_id, 0L AS offset)")
    )
    return with_struct_fields(
        short_pieces.join(placements.hint("merge"), item_column).unionByName(
            full_pieces
        ),
        F.col(placement_column),
    ).drop(item_column, placement_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "tokens")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _pack_partitions(
    items: DataFrame, capacity: int, full: float, room: int
) -> DataFrame:
    """Pack each partition, marking up to ``room`` of its emptiest bins with fewer than ``full`` tokens as residuals."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = partition["length"].to_numpy()
        bin_ids, offsets = pack_best_fit(lengths.tolist(), capacity)
        bin_lengths = np.bincount(bin_ids, lengths, len(lengths)).astype(np.int64)
        underfull = ((bin_lengths > 0) & (bin_lengths < full)).nonzero()[0]
        is_closed = np.ones(len(bin_lengths), bool)
        is_closed[underfull[bin_lengths[underfull].argsort(kind="stable")[:room]]] = (
            False
        )
        placements = {
            "bin": partition["item"].take(bin_ids),
            "offset": offsets,
            "residual": pa.array(bin_lengths, mask=is_closed),
        }
        return pa.table(
            {"part": partition["part"], "item": partition["item"], **placements}
        )

    return items.groupBy("part").applyInArrow(pack_partition, _PLACEMENT_SCHEMA)


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in order, in the fullest bin that fits it, and return each item's bin id and offset.

    A bin's id is the index of its first item. Bins are grouped by free space, and a bitmask tracks the non-empty
    groups, so finding the best fit takes a single shift.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bin_ids = []
    offsets = []
    for item, length in enumerate(lengths):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id, free_space = item, capacity
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
    return bin_ids, offsets
