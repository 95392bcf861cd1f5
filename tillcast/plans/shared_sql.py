"""DuckDB SQL fragments shared by the queries of several jobs."""

LEAF_KEYS = "state_id, store_id, cat_id, dept_id"
ITEM_KEYS = "item_id, dept_id, cat_id, store_id, state_id"
NODE_KEYS = f"level, {LEAF_KEYS}, measure"

# The standard normal quantiles at 0.5 + level / 200.
Z_SCORES = {
    50: 0.6744897501960817,
    60: 0.8416212335729144,
    70: 1.0364333894937894,
    80: 1.2815515655446008,
    90: 1.6448536269514715,
}

DEFAULT_CUTOFF = "DATE '2015-11-01'"

MAPE_EXPR = "100 * avg(CASE WHEN actual <> 0 THEN abs(error / actual) WHEN error <> 0 THEN 'inf'::DOUBLE END)"


def round_half_even(expr: str) -> str:
    """Return SQL that rounds ``expr`` half to even and casts it to BIGINT."""
    return f"if(({expr}) - floor({expr}) = 0.5, 2 * round(({expr}) / 2), round({expr}))::BIGINT"


def label_aggregated_keys(keys: str) -> str:
    """Return a select list that replaces null rollup keys with the ``<aggregated>`` marker."""
    return ", ".join(
        f"coalesce({key}, '<aggregated>') AS {key}" for key in keys.split(", ")
    )


def generate_months(start: str, end: str) -> str:
    """Return SQL that generates one row per month from ``start`` to ``end``, inclusive."""
    return f"unnest(generate_series({start}, {end}, INTERVAL 1 MONTH))::DATE"


def add_months(month: str, num_months: str) -> str:
    """Return SQL that adds ``num_months`` months to ``month``."""
    return f"({month} + to_months(({num_months})::INT))::DATE"


def bounds(prefix: str = "") -> dict[str, str]:
    """Return SQL for the ten confidence interval bounds of a mean and variance, keyed by column name."""
    return {
        f"{prefix}conf_int_{level}_{side}": f"({prefix}mean {sign} '{z}'::DOUBLE * sqrt({prefix}variance))"
        for level, z in Z_SCORES.items()
        for side, sign in (("lower", "-"), ("upper", "+"))
    }


def amount_columns_sql(prefix: str = "") -> str:
    """Return a select list for the monthly amount and its ten non-negative bounds, rounded to integers."""
    columns = {f"{prefix}amount": f"{prefix}mean * days"}
    columns |= {
        name: f"if({bound} < 0, 0, {bound} * days)"
        for name, bound in bounds(prefix).items()
    }
    return ", ".join(
        f"{round_half_even(expr)} AS {name}" for name, expr in columns.items()
    )


def calendar_ctes(months_table: str) -> str:
    """Build the ``spine`` and ``working_days`` CTEs, from the table's first month to the end of its last year."""
    return f"""
spine AS (
    SELECT date, date_trunc('month', date)::DATE AS month, dayname(date) AS weekday,
           strftime(date, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25')
           OR concat_ws(' ', (day(date) + 6) // 7, dayname(date), monthname(date)) IN (
               '3 Monday January', '3 Monday February', '1 Monday September', '2 Monday October', '4 Thursday November')
           OR (dayname(date) = 'Monday' AND month(date) = 5 AND month(date + 7) = 6) AS is_holiday,
           isodow(date) <= 5 AND NOT is_holiday AS is_working_day
    FROM (SELECT unnest(generate_series(min(month), make_date(year(max(month)), 12, 31), INTERVAL 1 DAY))::DATE AS date
          FROM {months_table})),
working_days AS (SELECT month, count(*) FILTER (is_working_day) AS days FROM spine GROUP BY month)"""


def series_ctes(panel_table: str) -> str:
    """Build the ``span``, ``leaf_series``, ``nodes`` and ``series`` CTEs of a rate panel, zero-filling missing months."""
    return f"""
span AS (SELECT {generate_months("min(month)", "max(month)")} AS month FROM {panel_table}),
dense AS (
    SELECT {LEAF_KEYS}, month, coalesce(daily_sales, 0) AS daily_sales, coalesce(daily_qty, 0) AS daily_qty
    FROM (SELECT *, unnest((SELECT list(month) FROM span)) AS month FROM (SELECT DISTINCT {LEAF_KEYS} FROM {panel_table}))
    LEFT JOIN {panel_table} USING ({LEAF_KEYS}, month)),
leaf_series AS (FROM dense UNPIVOT (y FOR measure IN (daily_sales, daily_qty))),
nodes AS (
    SELECT level::INT AS level, {label_aggregated_keys(LEAF_KEYS)}, month, daily_sales, daily_qty
    FROM (SELECT grouping(cat_id, dept_id, state_id, store_id) AS level, {LEAF_KEYS}, month,
                 sum(daily_sales)::BIGINT AS daily_sales, sum(daily_qty)::BIGINT AS daily_qty
          FROM dense GROUP BY month, ROLLUP (cat_id, dept_id), ROLLUP (state_id, store_id))),
series AS (FROM nodes UNPIVOT (y FOR measure IN (daily_sales, daily_qty)))"""


def build_naive_forecast_query(
    lag: int,
    series_table: str = "series",
    keys: str = NODE_KEYS,
    steps: str = "12 - month(origin)",
) -> str:
    """Build a query that forecasts each series by repeating its last ``lag`` values."""
    return f"""
    SELECT {keys}, {add_months("origin", "h")} AS month, h::INT AS h,
           ys[(h - 1) % {lag} - {lag}]::DOUBLE AS mean, ((h - 1) // {lag} + 1) * resid_var AS variance, resid_var
    FROM (SELECT *, unnest(generate_series(1, {steps})) AS h
          FROM (SELECT {keys}, max(month) AS origin, list(y ORDER BY month) AS ys, avg(change ** 2) AS resid_var
                FROM (SELECT *, y - lag(y, {lag}) OVER (PARTITION BY {keys} ORDER BY month) AS change FROM {series_table})
                GROUP BY ALL))"""


def build_best_baseline_cte(
    series_table: str, keys: str, decimals: int, cutoff: str = DEFAULT_CUTOFF
) -> str:
    """Build the ``chosen`` CTE: each series' forecast to year end from the naive model with the lowest holdout MAPE."""

    def build_candidates_query(source_table: str, steps: str) -> str:
        return " UNION ALL ".join(
            f"SELECT *, '{model}' AS model FROM ({build_naive_forecast_query(lag, source_table, keys, steps)})"
            for model, lag in (("Naive_base", 1), ("Seasonal_naive_base", 12))
        )

    return f"""
training AS (FROM {series_table} WHERE month <= {cutoff}),
holdout AS (
    SELECT {keys}, model, y AS actual, y - mean AS error
    FROM ({build_candidates_query("training", "6")}) LEFT JOIN {series_table} USING ({keys}, month)),
winners AS (
    SELECT {keys}, model FROM holdout GROUP BY {keys}, model
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY round({MAPE_EXPR}, {decimals}) NULLS LAST, model) = 1),
chosen AS (FROM ({build_candidates_query(series_table, "12 - month(origin)")}) SEMI JOIN winners USING ({keys}, model))"""


def build_forecast_comparison_query(forecasts_table: str, keys: str) -> str:
    """Build a report query with sales and quantity forecasts side by side. Requires the ``working_days`` CTE."""
    sales_query, qty_query = (
        f"""(SELECT {keys}, month, mean AS {measure}_mean, variance AS {measure}_variance
             FROM {forecasts_table} WHERE measure = 'daily_{measure}')"""
        for measure in ("sales", "qty")
    )
    return f"""
SELECT {keys}, month AS key_date, {amount_columns_sql("sales_")}, {amount_columns_sql("qty_")}
FROM {sales_query} LEFT JOIN {qty_query} USING ({keys}, month) JOIN working_days USING (month)"""


DAYS = """
days AS (SELECT d, date::DATE AS date, date_trunc('month', date::DATE)::DATE AS month, wm_yr_wk FROM day_calendar)"""

PRICES = """
prices AS (SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices)"""

UNPIVOTED_UNITS = f"""{DAYS}, {PRICES},
cells AS (FROM unit_sheet UNPIVOT INCLUDE NULLS (qty_sold FOR d IN (COLUMNS(* EXCLUDE (id, {ITEM_KEYS}))))),
priced AS (FROM cells LEFT JOIN days USING (d) LEFT JOIN prices USING (store_id, item_id, wm_yr_wk))"""

DEDUPLICATED_REPORTS = f"""
winning_reports AS (
    SELECT {ITEM_KEYS}, d, date, month, wm_yr_wk, qty_sold, report_id
    FROM unit_reports JOIN days USING (d) WHERE qty_sold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {ITEM_KEYS}, d ORDER BY received_at DESC, report_id DESC) = 1)"""

REVISED_PRICES = """
winning_revisions AS (
    SELECT store_id, item_id, wm_yr_wk, sell_price, revision_id FROM price_revisions
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY received_at DESC, revision_id DESC) = 1),
revised_prices AS (
    FROM winning_revisions WHERE sell_price IS NOT NULL
    UNION ALL BY NAME
    FROM prices ANTI JOIN winning_revisions USING (store_id, item_id, wm_yr_wk))"""

REVENUE = "coalesce(sum(qty_sold * sell_price::DECIMAL(28, 2)), 0)::DECIMAL(18, 2)"
