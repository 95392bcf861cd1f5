"""DuckDB reference query for the baseline (naive and seasonal naive) forecast report."""

from tillcast.plans.shared_sql import (
    DEFAULT_CUTOFF,
    LEAF_KEYS,
    build_best_baseline_cte,
    calendar_ctes,
    series_ctes,
    build_forecast_comparison_query,
)


def baseline_report_sql(rates_table: str, cutoff: str = DEFAULT_CUTOFF) -> str:
    """Return the CTEs and final SELECT of the baseline report for a rate panel. Requires ``working_days`` in scope."""
    return f"""{series_ctes(rates_table)}, {build_best_baseline_cte("leaf_series", f"{LEAF_KEYS}, measure", 9, cutoff)}
{build_forecast_comparison_query("chosen", "store_id, state_id, dept_id, cat_id")}"""


BASELINE_REPORT = (
    f"WITH {calendar_ctes('dept_rates')}, {baseline_report_sql('dept_rates')}"
)
