"""Input loaders shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import RATES
from tillcast.operators.hierarchy import DEPARTMENT_HIERARCHY
from tillcast.operators.panel import MonthSpan, drop_null_months
from tillcast.operators.series import build_node_series
from tillcast.operators.sheet import UnitSheet
from tillcast.operators.workdays import WorkCalendar
from tillcast.sources.tables import read_optional_table, read_table, read_unit_sheet


def load_calendar(spark: SparkSession, data_dir: str) -> WorkCalendar:
    """Load the working-day calendar shared by all jobs, using the ``holidays`` or ``working_days`` table if present."""
    return WorkCalendar(
        *(
            read_optional_table(spark, data_dir, name)
            for name in ("holidays", "working_days")
        )
    )


def load_sheet(spark: SparkSession, data_dir: str) -> UnitSheet:
    """Load the unit sheet, mapping its day columns to dates with ``day_calendar``."""
    return UnitSheet.pack(
        read_unit_sheet(spark, data_dir), read_table(spark, data_dir, "day_calendar")
    )


def load_node_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both daily rate series for every hierarchy node, over the full month range of ``dept_rates``."""
    rates = read_table(spark, data_dir, "dept_rates")
    return build_node_series(rates, DEPARTMENT_HIERARCHY, RATES, MonthSpan.of(rates))


def load_known_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item facts with non-null ``month`` and ``qty_sold``."""
    return drop_null_months(read_table(spark, data_dir, "item_months")).filter(
        "qty_sold IS NOT NULL"
    )
