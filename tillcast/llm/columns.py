"""Column helpers that are safe to use with arbitrary input schemas."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.functions.text import quote_identifier

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col(quote_identifier(name))


def valid_utf8_text(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def word_count(name: str) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(valid_utf8_text(name), F.lit(WORD_PATTERN)).cast("long")


def uniform_hash(*values: Column) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for name in (f"_{prefix}_{suffix}" for suffix in count())
        if name not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as top-level columns."""
    name = unique_column_name(df, "record")
    struct_df = df.withColumn(name, struct_col)
    return struct_df.withColumns(
        {field: F.col(name)[field] for field in struct_df.schema[name].dataType.names}
    ).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
