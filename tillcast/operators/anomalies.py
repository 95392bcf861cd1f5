"""Detect anomalous months with IQR fences on each series' remainders, and replace them with in-range values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillcast.columns import TOTALS
from tillcast.frames import with_sql_columns, columns_except, aggregate_by
from tillcast.functions.arrays import let, median, sorted_quantile
from tillcast.functions.dates import MONTHS_PER_YEAR
from tillcast.functions.numbers import as_money, lenient_sum, to_cents, round_to_bigint
from tillcast.operators.decomposition import MIN_LENGTH, TREND_WINDOW, decompose
from tillcast.operators.packing import pack_blocks
from tillcast.operators.panel import MonthSpan
from tillcast.operators.series import to_series

IQR_MULTIPLIER = 1.5

# Remainders within this tolerance of a fence count as inside it, so floating-point error never flags a month.
FENCE_TOLERANCE = 5e-7

_ARRAY_COLUMNS = ("month", "observed", "remainder")


@dataclass(frozen=True)
class CleaningRule:
    """Parameters for anomaly detection and replacement.

    Attributes:
        fence_width: distance of each fence from its quartile, as a multiple of the IQR.
        max_share: maximum fraction of a series' months that may be flagged.
        pull: position of the replacement value, from the centre of the normal band (0) to its edge (1).
        trend_window: loess window for the trend, in months.
    """

    fence_width: float = IQR_MULTIPLIER
    max_share: float = 0.2
    pull: float = 0.75
    trend_window: int = TREND_WINDOW


DEFAULT_RULE = CleaningRule()


def fence_columns(
    q1: str, q3: str, iqr_multiplier: float = IQR_MULTIPLIER
) -> dict[str, str]:
    """Return SQL expressions for ``lower_fence`` and ``upper_fence``, given the quartiles."""
    margin = f"{iqr_multiplier} * ({q3} - {q1})"
    return {
        "lower_fence": f"double({q1} - {margin})",
        "upper_fence": f"double({q3} + {margin})",
    }


def flag_and_clean(
    remainders: DataFrame, rule: CleaningRule = DEFAULT_RULE
) -> DataFrame:
    """Explode the ``month``, ``observed`` and ``remainder`` arrays to one row per month, and clean the anomalies.

    Adds the normal band, a ``direction`` of -1, 0 or 1, and the integer ``cleaned`` value. If more months fall
    outside the fences than the rule allows, the most extreme are flagged, with ties broken by earliest month.
    """
    keys = columns_except(remainders, *_ARRAY_COLUMNS)
    with_sorted = with_sql_columns(remainders, ordered="sort_array(remainder)")
    quartiles = with_sql_columns(
        with_sorted,
        q1=sorted_quantile("ordered", 0.25),
        q3=sorted_quantile("ordered", 0.75),
    )

    def sort_key(value: str) -> str:
        return f"struct(-abs({value} - (lower_fence + upper_fence) / 2) AS closeness, place AS place)"

    with_fences = with_sql_columns(
        with_sql_columns(quartiles, **fence_columns("q1", "q3", rule.fence_width)),
        last_allowed=f"""get(sort_array(transform(remainder, (value, place) -> {sort_key("value")})),
                             int(size(remainder) * {rule.max_share}) - 1)""",
    )
    flagged = with_fences.selectExpr(
        "*", "posexplode(arrays_zip(month, observed, remainder)) AS (place, point)"
    ).selectExpr(
        *keys,
        "point.*",
        "point.observed - point.remainder + lower_fence AS lower_band",
        "point.observed - point.remainder + upper_fence AS upper_band",
        f"""CASE
            WHEN NOT coalesce({sort_key("point.remainder")} <= last_allowed, false) THEN 0
            WHEN point.remainder < lower_fence - {FENCE_TOLERANCE} THEN -1
            WHEN point.remainder > upper_fence + {FENCE_TOLERANCE} THEN 1
            ELSE 0
        END AS direction""",
    )
    replacement = f"(lower_band + upper_band) / 2 + direction * {rule.pull}D * (upper_band - lower_band) / 2"
    return with_sql_columns(
        flagged, cleaned=round_to_bigint(f"IF(direction = 0, observed, {replacement})")
    )


def build_monthly_series(
    facts: DataFrame,
    keys: Sequence[str],
    span: MonthSpan,
    measures: Sequence[str] = TOTALS,
) -> DataFrame:
    """Build the series of monthly totals per key for cleaning. A month with no facts or any null value totals 0."""
    # Integer hundredths sum exactly as doubles, and NaN propagates a null through the sum.
    scaled_facts = with_sql_columns(
        facts,
        **{
            name: f"coalesce(double({to_cents(name)}), double('NaN'))"
            for name in measures
        },
    )
    return to_series(
        scaled_facts,
        keys,
        measures,
        span,
        lambda value: f"nanvl({lenient_sum(value)}, 0D) / 100",
    )


def clean_series(series: DataFrame, rule: CleaningRule = DEFAULT_RULE) -> DataFrame:
    """Apply :func:`flag_and_clean` to the remainders of each series' seasonal-trend decomposition."""
    return flag_and_clean(
        decompose(series, rule.trend_window).drop("season", "trend", "status"), rule
    )


def clean_monthly_totals(
    facts: DataFrame,
    keys: Sequence[str],
    span: MonthSpan,
    rule: CleaningRule = DEFAULT_RULE,
) -> DataFrame:
    """Return a dense panel of integer monthly totals, with each measure cleaned independently."""
    cleaned = clean_series(build_monthly_series(facts, keys, span), rule)
    pivot_exprs = {
        name: f"max(IF(measure = '{name}', cleaned, NULL))" for name in TOTALS
    }
    return aggregate_by(cleaned, [*keys, "month"], **pivot_exprs)


def summarise_monthly_impact(cleaned: DataFrame) -> DataFrame:
    """Return the flagged series counts and the totals before and after cleaning, per measure and month."""
    return aggregate_by(
        cleaned,
        ["measure", "month"],
        n_series="count(1)",
        flagged_high="count_if(direction = 1)",
        flagged_low="count_if(direction = -1)",
        observed_total=f"double(sum({as_money('observed')}))",
        cleaned_total="sum(cleaned)",
    )


def seasonal_median_remainders(
    facts: DataFrame, keys: Sequence[str], measure: str
) -> DataFrame:
    """Compute remainders for :func:`flag_and_clean` by subtracting each series' median for the calendar month.

    This is much cheaper than a decomposition and tolerates gaps. Series that are too short get empty arrays.
    """
    month_index = f"(year(month) * {MONTHS_PER_YEAR} + month(month) - 1)"
    year_blocks = pack_blocks(
        facts, keys, month_index, [measure], lambda value: f"double(sum({value}))"
    )
    series = aggregate_by(
        year_blocks,
        keys,
        years=f"sort_array(collect_list(struct(block AS year, {measure} AS totals)))",
    )
    same_month_totals = "array_compact(transform(years, each -> each.totals[phase]))"
    all_points = """flatten(transform(years, each -> transform(each.totals, (total, phase) -> struct(
        make_date(each.year, phase + 1, 1) AS month, total AS observed, total - medians[phase] AS remainder))))"""
    observed_points = let(
        f"filter({all_points}, point -> point.observed IS NOT NULL)",
        medians=f"transform(sequence(0, {MONTHS_PER_YEAR - 1}), phase -> {median(same_month_totals)})",
    )
    with_points = with_sql_columns(series, points=observed_points)
    array_exprs = (
        f"IF(size(points) >= {MIN_LENGTH}, points.{name}, array()) AS {name}"
        for name in _ARRAY_COLUMNS
    )
    return with_points.selectExpr(*keys, *array_exprs)
