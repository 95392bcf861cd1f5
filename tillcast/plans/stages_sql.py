"""DuckDB reference query for the report of a run that skips cleaning and uses the naive models."""

from tillcast.plans.forecast_sql import baseline_report_sql
from tillcast.plans.ingest_sql import MONTHLY_FACTS
from tillcast.plans.prepare_sql import DAILY_RATE_COLUMNS, NULL_PROPAGATING_TOTALS
from tillcast.plans.shared_sql import LEAF_KEYS, calendar_ctes

BASELINE_REPORT_FROM_RAW_UNITS = f"""
WITH totals AS (SELECT {LEAF_KEYS}, month, {NULL_PROPAGATING_TOTALS} FROM ({MONTHLY_FACTS}) GROUP BY {LEAF_KEYS}, month),
{calendar_ctes("totals")},
panel AS (SELECT {LEAF_KEYS}, month, {DAILY_RATE_COLUMNS} FROM totals JOIN working_days USING (month)),
{baseline_report_sql("panel")}"""
