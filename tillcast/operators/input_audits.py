"""Data quality checks on the raw inputs, for defects that monthly aggregation would hide."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tillcast.columns import LEAF_KEYS
from tillcast.frames import with_sql_columns, aggregate_by, union_all
from tillcast.functions.numbers import from_cents, lenient_sum
from tillcast.operators.anomalies import fence_columns
from tillcast.operators.sheet import LISTING_KEYS, UnitSheet

# Accuracy for percentile_approx. The relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

# Checks that do not require matching the sheet against the prices.
_ROW_CHECKS = (
    "null_cell",
    "negative_cell",
    "repeated_price",
    "null_price",
    "nonpositive_price",
    "unknown_week",
)


def count_defects(
    sheet: UnitSheet, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the number of ``violations`` per ``check_name``, including checks with none."""
    per_listing = aggregate_by(
        union_all(
            [_count_sheet_defects(sheet), _count_price_defects(prices, calendar)]
        ),
        LISTING_KEYS,
        **{
            name: lenient_sum(name)
            for name in (*_ROW_CHECKS, "sheet_rows", "price_rows")
        },
    )
    totals = aggregate_by(
        per_listing,
        [],
        **{name: lenient_sum(name) for name in _ROW_CHECKS},
        unlisted_item=lenient_sum("IF(sheet_rows = 0, price_rows, 0)"),
        never_priced=lenient_sum("IF(price_rows = null_price, sheet_rows, 0)"),
    )
    calendar_totals = aggregate_by(
        calendar,
        [],
        calendar_gap="coalesce(datediff(max(date), min(date)) + 1 - count(DISTINCT date), 0)",
        unknown_label=f"{sum(day.date is None for day in sheet.days)}L",
    )
    return union_all(
        df.unpivot([], None, "check_name", "violations")
        for df in (totals, calendar_totals)
    )


def _count_sheet_defects(sheet: UnitSheet) -> DataFrame:
    with_invalid_cells = with_sql_columns(
        sheet.rows, suspect="filter(cells, cell -> coalesce(cell, -1) < 0)"
    )
    return with_sql_columns(
        with_invalid_cells, negative_cell="size(array_compact(suspect))"
    ).selectExpr(
        *LISTING_KEYS,
        "1 AS sheet_rows",
        "size(suspect) - negative_cell AS null_cell",
        "negative_cell",
    )


def _count_price_defects(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count price defects, tracking distinct weeks in bitmaps so that up to 64 rows become one before the shuffle."""
    known_weeks = calendar.selectExpr("wm_yr_wk", "true AS is_known").distinct()
    with_week_bits = with_sql_columns(
        prices.join(known_weeks, "wm_yr_wk", "left"),
        word="shiftright(wm_yr_wk, 6)",
        bit="shiftleft(1L, int(wm_yr_wk & 63))",
    )

    def count_weeks_if(condition: str) -> str:
        return f"bit_count(bit_or(IF({condition}, bit, 0L)))"

    return aggregate_by(
        with_week_bits,
        [*LISTING_KEYS, "word"],
        price_rows=count_weeks_if("true"),
        repeated_price=f"count(1) - {count_weeks_if('true')}",
        null_price=count_weeks_if("sell_price IS NULL"),
        nonpositive_price=count_weeks_if("sell_price <= 0"),
        unknown_week=count_weeks_if("is_known IS NULL"),
    )


def find_unpriced_units(sheet: UnitSheet, prices: DataFrame) -> DataFrame:
    """Return the leaves and months with unpriced sales, with counts of the affected cells, units and items."""
    weekly_sales = sheet.with_prices(prices).by_week().filter("month IS NOT NULL")
    per_item = aggregate_by(
        with_sql_columns(weekly_sales, is_unpriced="get(prices, week) IS NULL"),
        [*LEAF_KEYS, "item_id", "month"],
        selling_cells="sum(selling_cells)",
        unpriced_cells="sum(IF(is_unpriced, selling_cells, 0))",
        units="sum(units)",
        unpriced_units="sum(IF(is_unpriced, units, 0))",
    )
    per_leaf = aggregate_by(
        per_item,
        [*LEAF_KEYS, "month"],
        **{
            name: f"sum({name})"
            for name in ("selling_cells", "unpriced_cells", "units", "unpriced_units")
        },
        unpriced_items="count_if(unpriced_cells > 0)",
    )
    return per_leaf.filter("unpriced_cells > 0")


def count_reported_days(sheet: UnitSheet) -> DataFrame:
    """Count the days in the sheet, the reported days and the days with sales, per store and month."""
    store_days = aggregate_by(
        sheet.by_day(), ["store_id", "month", "position"], peak="max(qty_sold)"
    )
    store_months = aggregate_by(
        store_days.filter("month IS NOT NULL"),
        ["store_id", "month"],
        days_in_month="day(last_day(month))",
        days_in_sheet="int(count(1))",
        days_reported="int(count(peak))",
        days_selling="int(count_if(peak > 0))",
    )
    return with_sql_columns(store_months, is_complete="days_reported = days_in_month")


def compute_revenue_fences(
    sheet: UnitSheet, prices: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Compute approximate quartiles and IQR fences of daily revenue, over days that have both sales and a price."""
    priced_sheet = sheet.with_prices(prices)
    # A task with many groups falls back to sort-based aggregation, so rebalance by key before exploding the rows.
    priced_sheet = replace(
        priced_sheet, rows=priced_sheet.rows.hint("rebalance", *keys)
    )
    daily_sales = priced_sheet.by_day().filter(
        "qty_sold > 0 AND get(prices, week) IS NOT NULL"
    )
    percentiles = aggregate_by(
        daily_sales,
        keys,
        n_values="count(1)",
        cents=f"percentile_approx(qty_sold * prices[week], array(0.25, 0.5, 0.75), {SKETCH_ACCURACY})",
    )
    quartiles = with_sql_columns(
        percentiles,
        q1=from_cents("cents[0]"),
        median=from_cents("cents[1]"),
        q3=from_cents("cents[2]"),
    )
    return with_sql_columns(quartiles.drop("cents"), **fence_columns("q1", "q3"))
