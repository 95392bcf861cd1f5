"""Skew-resistant lookup joins, anti joins and row numbering."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.frames import broadcast_lookup_table
from tillcast.llm.columns import unique_column_name
from tillcast.sources.scratch import materialise

MAX_BROADCAST_KEYS = 20_000
# Maximum number of keys, or of 64-bit Bloom filter words, that an anti join broadcasts to avoid shuffling rows.
MAX_BROADCAST_REMOVALS = 1 << 21

# monotonically_increasing_id() stores the row index in this many low bits and the partition id in the bits above.
_ROW_INDEX_BITS = 33


def digest_key(value: Column) -> Column:
    """Hash a value of any length to a fixed-width join key. Null maps to its own distinct key."""
    return F.coalesce(F.sha2(value.cast("string"), 256), F.lit(""))


def lookup_join(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str, width: int = 1
) -> DataFrame:
    """Add column ``name`` with the lookup table's ``value`` for each row's key, or null if there is no match.

    ``lookup`` must be materialised and have one fixed-width row per ``key``, with ``n_rows`` giving the number of
    input rows that have that key. At most :data:`MAX_BROADCAST_KEYS` lookup rows are broadcast: all of them if they
    fit, otherwise only the hot keys. The rest use a sort-merge join, in which hot-key rows are keyed by their source
    partition id to avoid skew. ``width`` is the maximum size of a value relative to a few numeric fields, and the
    broadcast limit is divided by it.
    """
    left_key, right_key, cold_value = (
        unique_column_name(rows, prefix)
        for prefix in ("key", "table_key", "cold_value")
    )

    def left_join(
        left: DataFrame, right: DataFrame, value_name: str, strategy: str
    ) -> DataFrame:
        right = right.select(
            F.col("key").alias(right_key), F.col("value").alias(value_name)
        ).hint(strategy)
        return left.join(right, F.col(left_key) == F.col(right_key), "left").drop(
            right_key
        )

    rows, max_keys = rows.withColumn(left_key, key), max(MAX_BROADCAST_KEYS // width, 1)
    n_keys, n_rows = lookup.agg(F.count("*"), F.sum("n_rows")).first()
    if n_keys <= max_keys:
        return left_join(rows, lookup, name, "broadcast").drop(left_key)
    rows = left_join(
        rows, lookup.filter(F.col("n_rows") > n_rows / max_keys), name, "broadcast"
    )
    salt = F.spark_partition_id().cast(lookup.schema["key"].dataType)
    rows = rows.withColumn(
        left_key, F.when(F.isnull(name), F.col(left_key)).otherwise(salt)
    )
    return (
        left_join(rows, lookup, cold_value, "merge")
        .withColumn(name, F.coalesce(name, cold_value))
        .drop(left_key, cold_value)
    )


def anti_join(rows: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in ``excluded_keys``, a materialised table with one fixed-width column.

    No rows are shuffled if the keys can be broadcast. A larger key set is first hashed into a bounded, single-hash
    Bloom filter, and only the rows that match the filter are shuffled for an exact anti join.
    """
    right_key = unique_column_name(rows, "unwanted")
    word_col = unique_column_name(rows, "word")
    exclusions = excluded_keys.toDF(right_key)
    if exclusions.count() <= MAX_BROADCAST_REMOVALS:
        return rows.join(F.broadcast(exclusions), key == F.col(right_key), "left_anti")

    def word_index(value: Column) -> Column:
        return F.pmod(F.shiftright(F.xxhash64(value), 6), F.lit(MAX_BROADCAST_REMOVALS))

    def bit_mask(value: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.xxhash64(value).bitwiseAND(63).cast("int"),
        )

    bitmap = (
        exclusions.groupBy(word_index(F.col(right_key)))
        .agg(F.bit_or(bit_mask(F.col(right_key))))
        .toDF(right_key, word_col)
    )
    probed = rows.join(F.broadcast(bitmap), word_index(key) == F.col(right_key), "left")
    might_match = F.coalesce(word_col, F.lit(0)).bitwiseAND(bit_mask(key)) != 0
    unmatched, candidates = (
        probed.filter(condition).drop(right_key, word_col)
        for condition in (~might_match, might_match)
    )
    return unmatched.union(
        candidates.join(exclusions.hint("merge"), key == F.col(right_key), "left_anti")
    )


def add_row_numbers(
    rows: DataFrame, order_by: Sequence[Column], name: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row number as column ``name``, in ``order_by`` order, and also return the row count.

    The rows are range-partitioned, sorted and materialised, so a retry cannot renumber them. Only one count per
    partition is collected to the driver. Large groups of tied rows are spread across several partitions.
    """
    salt_col, partition_col, offset_col = (
        unique_column_name(rows, prefix) for prefix in ("origin", "part", "offset")
    )
    partitioned = (
        rows.withColumn(salt_col, F.spark_partition_id())
        .repartitionByRange(*order_by, salt_col)
        .drop(salt_col)
    )
    indexed = materialise(
        partitioned.sortWithinPartitions(*order_by).withColumn(
            name, F.monotonically_increasing_id()
        )
    )
    indexed = indexed.withColumn(partition_col, F.shiftright(name, _ROW_INDEX_BITS))
    counts = dict(sorted(indexed.groupBy(partition_col).count().collect()))
    starts = accumulate(counts.values(), initial=0)
    offsets = broadcast_lookup_table(
        rows.sparkSession,
        zip(counts, starts),
        f"{partition_col} long, {offset_col} long",
    )
    row_number = F.col(offset_col) + F.col(name) % (1 << _ROW_INDEX_BITS)
    return indexed.join(offsets, partition_col).withColumn(name, row_number).drop(
        partition_col, offset_col
    ), sum(counts.values())
