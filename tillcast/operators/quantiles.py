"""Exact medians for groups too large to process in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, aggregate_by

SKETCH_ACCURACY = 10_000


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Compute the ``median`` of each group's non-null values, averaging the middle two for an even count.

    A quantile sketch finds lower and upper bounds guaranteed to contain the median. Clamping values to those bounds
    preserves the median and leaves only a small fraction of them, on the order of ``1 / accuracy``, to rank exactly.
    """
    values = df.filter(f"{column} IS NOT NULL").selectExpr(*keys, f"{column} AS value")
    margin = 4 / accuracy
    bounds = aggregate_by(
        values,
        keys,
        size="count(1)",
        bracket=f"percentile_approx(value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})",
    )
    clamped = with_sql_columns(
        values.join(bounds, list(keys)),
        value=f"IF(size <= {accuracy}, value, least(greatest(value, bracket[0]), bracket[1]))",
    )
    ranked = with_sql_columns(
        aggregate_by(clamped, [*keys, "size", "value"], copies="count(1)"),
        last_rank=f"sum(copies) OVER (PARTITION BY {', '.join(keys)} ORDER BY value)",
    )
    middle_values = ranked.filter(
        "last_rank >= (size + 1) div 2 AND last_rank - copies <= size div 2"
    )
    return aggregate_by(middle_values, keys, median="(min(value) + max(value)) / 2")
