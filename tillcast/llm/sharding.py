"""Deterministic global shuffle into shards, using a Feistel permutation of the row numbers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.columns import column, unique_column_name, with_struct_fields
from tillcast.llm.keyed import add_row_numbers

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """An invertible permutation of ``0, ..., rows - 1`` that needs no lookup table.

    The Feistel network permutes a domain rounded up to the next power of four. Out-of-range results are fed back
    through the network (cycle walking), which takes fewer than four passes on average.
    """

    rows: int
    seed: int = 0

    def position_of(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions. With n shards, position p is slot ``p // n`` of shard ``p % n``."""
        return self._walk(row_numbers, self._network(self._keys()))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers, so that a reader can resume mid-shard."""
        return self._walk(positions, self._network(self._keys()[::-1]))

    def _keys(self) -> np.ndarray:
        return np.frombuffer(
            shake_128(str(self.seed).encode()).digest(8 * FEISTEL_ROUNDS), "<u8"
        )

    def _network(self, keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        half_bits = max(1, ((self.rows - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1

        def apply_rounds(values: np.ndarray) -> np.ndarray:
            left, right = values >> half_bits, values & mask
            for key in keys:
                left, right = right, left ^ _splitmix64_mix(right + key) & mask
            return right << half_bits | left

        return apply_rounds

    def _walk(
        self, values: np.ndarray, network: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.rows).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.rows - 1} are shuffled."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = network(values[pending])
            pending = pending[values[pending] >= self.rows]
        return values.astype(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def assign_shards(
    docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add zero-based ``row_number`` (ordered by id), ``shard`` and ``slot`` (contiguous within each shard) columns.

    Shard row counts differ by at most one. The result depends on the rows and the seed, not on input partitioning.
    Every row gets a unique position: null ids sort first, ties on id are broken by a hash of all columns, and
    duplicate rows are interchangeable. Null texts and text length have no special effect.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    hash_column = unique_column_name(docs, "content")
    row_number_column = unique_column_name(docs, "number")
    hashed = docs.withColumn(hash_column, F.xxhash64(F.struct("*").cast("string")))
    numbered, n_rows = add_row_numbers(
        hashed, [column(id_column), F.col(hash_column)], row_number_column
    )
    permutation = FeistelPermutation(n_rows, seed)

    def assign_batch(row_numbers: pa.Array) -> pa.Array:
        slot, shard = np.divmod(permutation.position_of(row_numbers.to_numpy()), shards)
        return pa.StructArray.from_arrays(
            [row_numbers, shard.astype(np.int32), slot], ["row_number", "shard", "slot"]
        )

    assignments = F.arrow_udf(assign_batch, "row_number long, shard int, slot long")(
        row_number_column
    )
    return with_struct_fields(numbered, assignments).drop(
        hash_column, row_number_column
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard. Files hold ascending slot ranges.

    A large shard is written by several tasks. The write fails if the path already exists, so nothing is overwritten.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(path, partitionBy="shard")
