"""Join the wide-format sheet of daily units to the calendar and weekly prices.

Unpivoting first would shuffle one row per item, store and day. Instead, daily units and weekly prices are each
packed into arrays and joined at one row per item and store. Days are exploded only after the join.
Every broadcast table here has at most one row per day column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Container, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillcast.columns import ITEM_KEYS
from tillcast.errors import InputError
from tillcast.frames import (
    with_sql_columns,
    broadcast_lookup_table,
    columns_except,
    aggregate_by,
)
from tillcast.functions.numbers import from_cents, lenient_sum, to_cents
from tillcast.functions.text import quote_identifier
from tillcast.operators.packing import pack_blocks, concat_blocks
from tillcast.sources.tables import SHEET_ID_COLUMN_COUNT

LISTING_KEYS = ["store_id", "item_id"]
DAYS_PER_WEEK = 7


class DayColumn(NamedTuple):
    """Metadata for one day column.

    ``week`` is a zero-based index into the sheet's price weeks. The date and week fields are None if the label
    is not in the calendar.
    """

    position: int
    d: str
    date: date | None = None
    month: date | None = None
    wm_yr_wk: int | None = None
    week: int | None = None


_DAY_SCHEMA = "position int, d string, date date, month date, wm_yr_wk bigint, week int"


@dataclass(frozen=True)
class UnitSheet:
    """A packed sheet of daily units. ``rows`` holds the item keys and ``cells``, an array of units aligned with ``days``."""

    rows: DataFrame
    days: tuple[DayColumn, ...]

    @classmethod
    def pack(
        cls,
        wide_df: DataFrame,
        calendar: DataFrame,
        keys: Sequence[str] = ITEM_KEYS,
        months: Container | None = None,
    ) -> UnitSheet:
        """Pack the day columns of a wide sheet into one array and look up their labels in the calendar.

        If ``months`` is given, the columns of all other months are pruned and never read.
        """
        days = _build_day_columns(wide_df.columns[SHEET_ID_COLUMN_COUNT:], calendar)
        if months is not None:
            days = _build_day_columns(
                [day.d for day in days if day.month in months], calendar
            )
        cells_expr = f"CAST(array({', '.join(quote_identifier(day.d) for day in days)}) AS array<int>) AS cells"
        return cls(wide_df.selectExpr(*keys, cells_expr), days)

    def number_weeks(self, prices: DataFrame) -> DataFrame:
        """Filter prices to the sheet's weeks, returning store, item, ``week`` index and price in ``cents``."""
        week_lookup = self._lookup(self._weeks.items(), "wm_yr_wk bigint, week int")
        return prices.join(week_lookup, "wm_yr_wk").selectExpr(
            *LISTING_KEYS, "week", f"{to_cents('sell_price')} AS cents"
        )

    def attach(self, listings: DataFrame) -> UnitSheet:
        """Left join a table that has at most one row per store and item."""
        # Force a sort-merge join: size estimates ignore array lengths, so Spark could wrongly broadcast this side.
        return replace(
            self, rows=self.rows.join(listings.hint("merge"), LISTING_KEYS, "left")
        )

    def with_prices(self, prices: DataFrame) -> UnitSheet:
        """Add ``prices``, an array of cents indexed by week, null for unpriced weeks. Price rows are deduplicated."""
        conflict_error = "raise_error(format_string('Item %s has two prices in one week in store %s', item_id, store_id))"

        def unique_price_expr(cents: str) -> str:
            return f"IF(min({cents}) < max({cents}), {conflict_error}, max({cents}))"

        blocks = pack_blocks(
            self.number_weeks(prices),
            LISTING_KEYS,
            "week",
            ["cents"],
            unique_price_expr,
        )
        return self.attach(
            concat_blocks(blocks, ["cents"], len(self._weeks), "NULL").toDF(
                *LISTING_KEYS, "prices"
            )
        )

    def by_day(self) -> DataFrame:
        """Explode to one row per sheet row and day, with ``qty_sold`` and the fields of :class:`DayColumn`."""
        exploded = self.rows.selectExpr(
            "*", "posexplode_outer(cells) AS (position, qty_sold)"
        )
        return exploded.join(self._lookup(self.days, _DAY_SCHEMA), "position")

    def by_week(self) -> DataFrame:
        """Explode to one row per sheet row and chunk of up to seven days in the same ``month`` and price ``week``.

        ``units`` is the sum of the chunk's cells, and ``selling_cells`` counts those that are neither null nor zero.
        """
        positions_by_period = defaultdict(list)
        for day in self.days:
            positions_by_period[day.month, day.week].append(day.position)
        chunks = [
            (month, week, positions[start : start + DAYS_PER_WEEK])
            for (month, week), positions in positions_by_period.items()
            for start in range(0, len(positions), DAYS_PER_WEEK)
        ]
        cell_exprs = [
            f"coalesce(get(cells, get(positions, {index})), 0)"
            for index in range(DAYS_PER_WEEK)
        ]
        return with_sql_columns(
            self._unfold(chunks, "month date, week int, positions array<int>"),
            units=" + ".join(f"bigint({cell})" for cell in cell_exprs),
            selling_cells=" + ".join(f"int({cell} != 0)" for cell in cell_exprs),
        )

    def by_month(self) -> DataFrame:
        """Explode to one row per sheet row and ``month``, with the month's ``days`` as in :meth:`month_table`."""
        return self._unfold(
            list(self._months.items()), f"month date, days array<struct<{_DAY_SCHEMA}>>"
        )

    def month_table(self) -> DataFrame:
        """Return a lookup table with one row per ``month`` in the sheet and its day columns in the ``days`` array."""
        return self._lookup(
            self._months.items(), f"month date, days array<struct<{_DAY_SCHEMA}>>"
        )

    @property
    def _weeks(self) -> dict[int, int]:
        return {day.wm_yr_wk: day.week for day in self.days if day.week is not None}

    @property
    def _months(self) -> dict[date | None, list[DayColumn]]:
        days_by_month = defaultdict(list)
        for day in self.days:
            days_by_month[day.month].append(day)
        return days_by_month

    def _unfold(self, periods: list[tuple], schema: str) -> DataFrame:
        period_lookup = self._lookup(
            [(index, *period) for index, period in enumerate(periods)],
            f"part int, {schema}",
        )
        return (
            with_sql_columns(
                self.rows, part=f"explode(sequence(0, {len(periods) - 1}))"
            )
            .join(period_lookup, "part")
            .drop("part")
        )

    def _lookup(self, rows, schema: str) -> DataFrame:
        return broadcast_lookup_table(self.rows.sparkSession, rows, schema)


def _build_day_columns(labels: list[str], calendar: DataFrame) -> tuple[DayColumn, ...]:
    labels_df = broadcast_lookup_table(calendar.sparkSession, zip(labels), "d string")
    calendar_rows = (
        calendar.join(labels_df, "d", "left_semi").limit(len(labels) + 1).collect()
    )
    rows_by_label = {row.d: row for row in calendar_rows}
    if len(rows_by_label) < len(calendar_rows):
        raise InputError("The calendar lists a day label more than once.")
    week_ids = sorted({row.wm_yr_wk for row in calendar_rows} - {None})
    week_index_by_id = {week_id: index for index, week_id in enumerate(week_ids)}

    def to_day_column(position: int, label: str) -> DayColumn:
        row = rows_by_label.get(label)
        if row is None:
            return DayColumn(position, label)
        month = row.date and row.date.replace(day=1)
        return DayColumn(
            position,
            label,
            row.date,
            month,
            row.wm_yr_wk,
            week_index_by_id.get(row.wm_yr_wk),
        )

    return tuple(
        to_day_column(position, label) for position, label in enumerate(labels)
    )


def monthly_facts(sheet: UnitSheet, prices: DataFrame) -> DataFrame:
    """Aggregate units and revenue per item, store and month. Unpriced days contribute units but no revenue."""
    return aggregate_by(
        sheet.with_prices(prices).by_week(),
        [*ITEM_KEYS, "month"],
        qty_sold=lenient_sum("units"),
        sales_amount=from_cents(lenient_sum("units * get(prices, week)")),
    )


def daily_facts(sheet: UnitSheet, prices: DataFrame) -> DataFrame:
    """Return units, price and revenue per item, store and day, rebalanced by ``month`` for writing.

    Only one row per item, store and month is shuffled; days are exploded after the shuffle.
    """
    keys = columns_except(sheet.rows, "cells")
    monthly_slices = sheet.with_prices(prices).by_month()
    monthly_slices = monthly_slices.selectExpr(
        *keys,
        "month AS slice_month",
        "transform(days.position, position -> cells[position]) AS units",
        "transform(days.week, week -> get(prices, week)) AS cents",
    ).hint("rebalance", "slice_month")
    month_lookup = sheet.month_table()
    joined = monthly_slices.join(
        month_lookup, monthly_slices.slice_month.eqNullSafe(month_lookup.month)
    )
    return joined.selectExpr("*", "posexplode(days) AS (place, day)").selectExpr(
        *keys,
        "day.d",
        "day.date",
        "units[place] AS qty_sold",
        f"{from_cents('cents[place]')} AS sell_price",
        f"{from_cents('units[place] * cents[place]')} AS sales_amount",
        "month",
    )
