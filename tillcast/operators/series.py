"""Series tables: one row per series, with its keys, ``last_month`` and a ``values`` array in month order.

Series length is bounded by the calendar, regardless of how many input rows were aggregated. Once packed,
per-series computations need no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillcast.frames import with_sql_columns, columns_except
from tillcast.functions.arrays import drop_last
from tillcast.functions.dates import date_literal, month_sequence, month_diff
from tillcast.functions.numbers import lenient_sum
from tillcast.operators.hierarchy import Hierarchy, rollup
from tillcast.operators.packing import block_sum, pack_blocks, concat_blocks
from tillcast.operators.panel import MonthSpan

# SQL expression for the array of months aligned with a series row's values.
SERIES_MONTHS_EXPR = month_sequence(
    "add_months(last_month, 1 - size(values))", "last_month"
)


def get_series_keys(series: DataFrame) -> list[str]:
    """Return the key columns that identify a series."""
    return columns_except(series, "last_month", "values")


def to_series(
    facts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    span: MonthSpan,
    aggregate: Callable[[str], str] = lenient_sum,
    absent: str = "0",
) -> DataFrame:
    """Build one series per key and ``measure`` by applying ``aggregate`` to the facts in each month of ``span``.

    ``absent`` fills months with no facts and must equal the aggregate's result on empty input.
    """
    arrays = concat_blocks(
        _pack_year_blocks(facts, keys, measures, span, aggregate),
        measures,
        span.length,
        absent,
    )
    return stack_measures(arrays, measures, date_literal(span.last))


def build_node_arrays(
    facts: DataFrame,
    hierarchy: Hierarchy,
    measures: Sequence[str],
    span: MonthSpan,
    by: Sequence[str] = (),
    levels: Sequence[int] | None = None,
) -> DataFrame:
    """Roll up leaf facts to one row per node and ``by`` group, with an array over ``span`` for each measure."""
    leaf_blocks = _pack_year_blocks(
        facts, [*hierarchy.keys, *by], measures, span, lenient_sum
    )
    node_blocks = rollup(
        leaf_blocks,
        hierarchy,
        [*by, "block"],
        {name: block_sum(name) for name in measures},
        levels,
    )
    return concat_blocks(node_blocks, measures, span.length, "0")


def build_node_series(
    facts: DataFrame,
    hierarchy: Hierarchy,
    measures: Sequence[str],
    span: MonthSpan,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build one series per hierarchy node, ``by`` group and measure."""
    return stack_measures(
        build_node_arrays(facts, hierarchy, measures, span, by),
        measures,
        date_literal(span.last),
    )


def stack_measures(
    arrays: DataFrame, measures: Sequence[str], last_month: str
) -> DataFrame:
    """Unpivot per-measure array columns, all ending at the SQL expression ``last_month``, into a series table."""
    stack_args = ", ".join(
        f"'{name}', CAST({name} AS array<double>)" for name in measures
    )
    return arrays.selectExpr(
        *columns_except(arrays, *measures, "last_month"),
        f"{last_month} AS last_month",
        f"stack({len(measures)}, {stack_args}) AS (measure, values)",
    )


def _pack_year_blocks(
    facts: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    span: MonthSpan,
    aggregate: Callable[[str], str],
) -> DataFrame:
    return pack_blocks(
        facts.filter(span.holds("month")),
        keys,
        span.position("month"),
        measures,
        aggregate,
    )


def truncate_series(series: DataFrame, end_month: str) -> DataFrame:
    """Drop each series' values after the month given by the SQL expression ``end_month``."""
    return with_sql_columns(
        series,
        values=drop_last(
            "values", f"greatest({month_diff(end_month, 'last_month')}, 0)"
        ),
        last_month=f"least(last_month, {end_month})",
    )
