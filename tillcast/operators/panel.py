"""Monthly panels: long-format tables with one row per series and ``month`` (the first day of the month)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillcast.errors import PanelError
from tillcast.frames import with_sql_columns, columns_except, aggregate_by
from tillcast.functions.arrays import pad_missing_keys
from tillcast.functions.dates import (
    MONTHS_PER_YEAR,
    date_literal,
    month_sequence,
    month_diff,
)
from tillcast.functions.numbers import from_cents, strict_sum, to_cents


@dataclass(frozen=True)
class MonthSpan:
    """An inclusive range of months from ``first`` to ``last``. Both are None for a table with no months."""

    first: date | None
    last: date | None

    @classmethod
    def of(cls, panel: DataFrame) -> MonthSpan:
        """Return the span of a table's non-null months."""
        return cls(*panel.selectExpr("min(month)", "max(month)").first())

    @property
    def length(self) -> int:
        """The number of months in the span."""
        if self.first is None:
            return 0
        return (
            (self.last.year - self.first.year) * MONTHS_PER_YEAR
            + self.last.month
            - self.first.month
            + 1
        )

    @property
    def months(self) -> str:
        """A SQL expression for the array of months in the span."""
        return month_sequence(date_literal(self.first), date_literal(self.last))

    def holds(self, month: str) -> str:
        """Return a SQL predicate that checks whether ``month`` is within the span."""
        return f"({month} BETWEEN {date_literal(self.first)} AND {date_literal(self.last)})"

    def position(self, month: str) -> str:
        """Return a SQL expression for the zero-based index of ``month`` in the span."""
        return month_diff(date_literal(self.first), month)


def drop_null_months(facts: DataFrame) -> DataFrame:
    """Drop rows with a null ``month``."""
    return facts.filter("month IS NOT NULL")


def monthly_totals(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum units and revenue per key and month. A measure's total is null if any of its inputs is null."""
    with_cents = with_sql_columns(facts, cents=to_cents("sales_amount"))
    agg_exprs = {
        "qty_sold": strict_sum("qty_sold"),
        "sales_amount": from_cents(strict_sum("cents")),
    }
    return aggregate_by(with_cents, [*keys, "month"], **agg_exprs)


def describe_index(panel: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' month range and its counts of null, duplicate and missing months."""
    counts = aggregate_by(
        aggregate_by(panel, [*keys, "month"], copies="count(1)"),
        keys,
        first_month="min(month)",
        last_month="max(month)",
        n_rows="sum(copies)",
        null_months="sum(IF(month IS NULL, copies, 0))",
        repeated_rows="sum(IF(month IS NULL, 0, copies - 1))",
        missing_months=f"coalesce({month_diff('min(month)', 'max(month)')} + 1 - count(month), 0)",
    )
    return with_sql_columns(counts, is_valid="null_months = 0 AND repeated_rows = 0")


def require_unique_index(panel: DataFrame, keys: Sequence[str]) -> MonthSpan:
    """Raise on a null month or a duplicate (series, month) key. Return the span, computed in the same pass."""
    key_counts = aggregate_by(panel, [*keys, "month"], copies="count(1)")
    is_invalid = "month IS NULL OR copies > 1"
    first, last, invalid_count = key_counts.selectExpr(
        "min(month)", "max(month)", f"count_if({is_invalid})"
    ).first()
    if invalid_count:
        example = key_counts.filter(is_invalid).first().asDict()
        raise PanelError(
            f"The panel has {invalid_count} null or repeated months, for example {example}."
        )
    return MonthSpan(first, last)


def fill_gaps(
    panel: DataFrame,
    keys: Sequence[str],
    zero_fill_cols: Sequence[str],
    span: MonthSpan | None = None,
) -> DataFrame:
    """Insert each series' missing months, within ``span`` if given, otherwise within the series' own range.

    Inserted rows have ``is_filled`` set to true, 0 in ``zero_fill_cols`` and null in the other value columns.
    """
    value_cols = columns_except(panel, *keys, "month")
    field_types = {
        "month": "date",
        **dict(panel.select(*value_cols).dtypes),
        "is_filled": "boolean",
    }
    packed = aggregate_by(
        with_sql_columns(panel, is_filled="false"),
        keys,
        present=f"collect_list(struct({', '.join(field_types)}))",
    )
    fill_values = [
        *("0" if name in zero_fill_cols else "NULL" for name in value_cols),
        "true",
    ]
    return packed.selectExpr(
        *keys, f"inline({fill_months_expr(field_types, fill_values, span)})"
    )


def fill_months_expr(
    field_types: Mapping[str, str],
    fill_values: Sequence[str],
    span: MonthSpan | None = None,
) -> str:
    """Return a SQL expression that adds missing months to ``present``, an array of structs whose first field is the month."""
    expected_months = (
        span.months
        if span
        else month_sequence("array_min(present.month)", "array_max(present.month)")
    )
    return pad_missing_keys("present", expected_months, field_types, fill_values)
