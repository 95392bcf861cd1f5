"""Helpers for common DataFrame transformations used throughout the library."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Number of salt buckets that a skewed key is spread across.
NUM_SALT_BUCKETS = 128


def with_sql_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns given as Spark SQL expressions."""
    return frame.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate_by(
    frame: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by ``keys`` and compute aggregates given as Spark SQL expressions."""
    return frame.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in aggregates.items())
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def columns_except(frame: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names in order, omitting ``excluded``."""
    return [name for name in frame.columns if name not in excluded]


def newest(frame: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``; nulls sort first.

    Implemented as an aggregation, so skewed keys are partially aggregated before the shuffle.
    """
    struct_fields = ", ".join([*order_by, *columns_except(frame, *keys, *order_by)])
    latest_df = aggregate_by(frame, keys, winner=f"max(struct({struct_fields}))")
    return latest_df.selectExpr(
        *(name if name in keys else f"winner.{name}" for name in frame.columns)
    )


def with_group_sums(
    frame: DataFrame, keys: Sequence[str], salt_by: Sequence[str], /, **values: str
) -> DataFrame:
    """Add the per-group sums of ``values`` to each row, grouping by ``keys``.

    If ``salt_by`` is empty, this uses a window function and each group must fit in one task. Otherwise groups are
    salted on those columns, and the window only combines the partial sums of the salt buckets.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    if not salt_by:
        return with_sql_columns(
            frame,
            **{name: f"sum({expr}) {over_clause}" for name, expr in values.items()},
        )
    salted_df = with_sql_columns(frame, salt=salt_bucket(salt_by))
    partial_df = aggregate_by(
        salted_df,
        [*keys, "salt"],
        **{name: f"sum({expr})" for name, expr in values.items()},
    )
    totals_df = with_sql_columns(
        partial_df, **{name: f"sum({name}) {over_clause}" for name in values}
    )
    return salted_df.drop(*values).join(totals_df, [*keys, "salt"]).drop("salt")


def join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], salt_by: Sequence[str]
) -> DataFrame:
    """Inner-join a fact table to ``dimensions``, a mapping of join key to dimension table, salting skewed keys.

    A single pass finds at most :data:`NUM_SALT_BUCKETS` hot values per join key, including every value that occurs
    in more than ``1 / NUM_SALT_BUCKETS`` of the fact rows. Fact rows with a hot value are salted on ``salt_by``, and
    only the matching dimension rows are replicated.
    """
    for (join_key, dim_df), hot_values in zip(
        dimensions.items(),
        facts.freqItems(list(dimensions), 1 / NUM_SALT_BUCKETS).first(),
    ):
        is_hot = F.col(join_key).isin(hot_values)
        dim_salt = F.explode(
            F.sequence(F.lit(0), F.when(is_hot, NUM_SALT_BUCKETS - 1).otherwise(0))
        )
        salted_df = facts.withColumn(
            "salt", F.when(is_hot, F.expr(salt_bucket(salt_by))).otherwise(0)
        )
        facts = salted_df.join(
            dim_df.withColumn("salt", dim_salt), [join_key, "salt"]
        ).drop("salt")
    return facts


def key_hash(columns: Sequence[str]) -> str:
    """Return a SQL expression for a 64-bit hash of ``columns``, or a constant if there are no columns."""
    return f"xxhash64({', '.join(columns)})" if columns else "1L"


def salt_bucket(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes ``columns`` into :data:`NUM_SALT_BUCKETS` buckets, stable across retries."""
    return f"pmod(xxhash64({', '.join(columns)}), {NUM_SALT_BUCKETS})"


def broadcast_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a broadcast lookup table from in-memory rows. The caller must bound the row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
    )
