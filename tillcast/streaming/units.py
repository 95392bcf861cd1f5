"""Streaming jobs over the unit report and price revision feeds.

Each micro-batch writes only its changes: its deduplicated entries go to a ledger, and the resulting deltas go to a
totals table. To compute the deltas, it reads the ledger entries that match its keys and dates. Each job processes
all available data and returns its output table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillcast.columns import LEAF_KEYS, PRICE_KEYS
from tillcast.frames import (
    with_sql_columns,
    newest,
    empty_dataframe,
    columns_except,
    aggregate_by,
    union_all,
)
from tillcast.functions.numbers import lenient_sum
from tillcast.operators.corrections import (
    CELL_KEYS,
    REPORT_ORDER,
    REVENUE,
    date_reports,
    invalid_reports,
    matching,
    reported_totals,
    valid_reports,
    winning_reports,
    with_price,
)
from tillcast.sources.scratch import cached, materialise
from tillcast.sources.storage import replace_output, table_path
from tillcast.streaming.feeds import process_available_batches
from tillcast.streaming.logs import open_change_log

LATE_AFTER_DAYS = 7

Transform = Callable[[DataFrame], DataFrame]


def update_latest_units(
    reports_df: DataFrame, calendar_df: DataFrame, output_dir: str
) -> DataFrame:
    """Update ``latest_units`` with the latest report per item, store and day, and quarantine invalid reports."""
    dated_df = date_reports(reports_df, calendar_df)
    units_log = open_change_log(
        valid_reports(dated_df), f"{output_dir}/latest_units", winning_reports, "date"
    )
    quarantine_path = table_path(output_dir, "rejected_reports")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_output(invalid_reports(batch_df), f"{quarantine_path}/batch={batch_id}")
        units_log.append(winning_reports(valid_reports(batch_df)), batch_id)

    return process_available_batches(dated_df, process_batch, units_log)


def update_monthly_totals(
    reports_df: DataFrame, calendar_df: DataFrame, prices: DataFrame, output_dir: str
) -> DataFrame:
    """Update ``monthly_totals`` per leaf and reported month. Each report is priced once, on arrival."""
    return _update_totals(
        valid_reports(date_reports(reports_df, calendar_df)),
        f"{output_dir}/monthly_totals",
        merge=winning_reports,
        scope=["date", *CELL_KEYS],
        total=reported_totals,
        total_keys=[*LEAF_KEYS, "month"],
        prices=prices,
    )


def update_weekly_revenue(
    reports_df: DataFrame,
    revisions_df: DataFrame,
    calendar_df: DataFrame,
    prices: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Update ``weekly_revenue`` per leaf from the report and price revision streams.

    Both streams share one ledger, so a revision also reprices reports that arrived before it.
    """
    valid_df = valid_reports(date_reports(reports_df, calendar_df)).drop(
        "date", "month"
    )
    return _update_totals(
        union_all(
            [
                valid_df,
                with_sql_columns(revisions_df, revision="struct(sell_price)").drop(
                    "sell_price"
                ),
            ]
        ),
        f"{output_dir}/weekly_revenue",
        merge=partial(
            newest,
            keys=[*CELL_KEYS, "wm_yr_wk"],
            order_by=[*REPORT_ORDER, "revision_id"],
        ),
        scope=["wm_yr_wk", "store_id", "item_id"],
        total=_aggregate_weekly_revenue,
        total_keys=[*LEAF_KEYS, "wm_yr_wk"],
        prices=prices,
    )


def _aggregate_weekly_revenue(ledger: DataFrame) -> DataFrame:
    with_revision_df = with_sql_columns(
        ledger, revision=f"max(revision) OVER (PARTITION BY {', '.join(PRICE_KEYS)})"
    )
    repriced_df = with_sql_columns(
        with_revision_df,
        sell_price="IF(revision IS NULL, sell_price, revision.sell_price)",
    )
    return aggregate_by(
        repriced_df.filter("report_id IS NOT NULL"),
        [*LEAF_KEYS, "wm_yr_wk"],
        qty_sold="sum(qty_sold)",
        unpriced_units=lenient_sum("IF(sell_price IS NULL, qty_sold, 0)"),
        sales_amount=REVENUE,
    )


def update_intake_counts(
    reports_df: DataFrame, calendar_df: DataFrame, output_dir: str
) -> DataFrame:
    """Update ``report_intake`` with counts of redelivered, invalid, late and timely reports per store and arrival day."""
    arrivals_df = date_reports(reports_df, calendar_df).selectExpr(
        "report_id",
        "store_id",
        "date(received_at) AS received_on",
        f"""CASE WHEN defect IS NOT NULL THEN 'invalid'
                 WHEN datediff(date(received_at), date) > {LATE_AFTER_DAYS} THEN 'late'
                 ELSE 'timely' END AS verdict""",
    )
    group_keys, count_exprs = ["store_id", "received_on"], {
        "n_rows": "sum(deliveries)",
        "n_redelivered": "sum(deliveries - 1)",
    }
    count_exprs |= {
        f"n_{status}": f"count_if(verdict = '{status}')"
        for status in ("invalid", "late", "timely")
    }
    return _update_totals(
        with_sql_columns(arrivals_df, deliveries="1L"),
        f"{output_dir}/report_intake",
        merge=lambda df: aggregate_by(
            df, arrivals_df.columns, deliveries="sum(deliveries)"
        ),
        scope=["received_on", "report_id"],
        total=lambda ledger: aggregate_by(ledger, group_keys, **count_exprs),
        total_keys=group_keys,
    )


def _update_totals(
    stream_df: DataFrame,
    path: str,
    merge: Transform,
    scope: Sequence[str],
    total: Transform,
    total_keys: Sequence[str],
    prices: DataFrame | None = None,
) -> DataFrame:
    """Incrementally maintain the ``total`` aggregate at ``path`` over a ledger of merged entries.

    Entries are joined to ``prices`` if given. They may affect each other only when their ``scope`` columns match,
    so totals are additive across scopes. The first column of ``scope`` and the last of ``total_keys`` must be
    calendar periods.
    """
    add_price = (
        (lambda df: df) if prices is None else partial(with_price, prices=prices)
    )
    template_df = add_price(empty_dataframe(stream_df.sparkSession, stream_df.schema))
    ledger = open_change_log(template_df, f"{path}.ledger", merge, scope[0])
    dtypes = dict(total(template_df).dtypes)
    sum_exprs = {
        name: f"CAST(sum({name}) AS {dtypes[name]})"
        for name in columns_except(total(template_df), *total_keys)
    }
    totals_log = open_change_log(
        total(template_df),
        path,
        lambda df: aggregate_by(df, total_keys, **sum_exprs),
        total_keys[-1],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(merge(batch_df)) as merged_df:
            updates_df = materialise(add_price(merged_df))
        existing_df = materialise(
            merge(matching(ledger.before(batch_id), updates_df, scope))
        )
        retractions_df = with_sql_columns(
            total(existing_df), **{name: f"-{name}" for name in sum_exprs}
        )
        totals_log.append(
            totals_log.merge(
                total(merge(existing_df.unionByName(updates_df))).unionByName(
                    retractions_df
                )
            ),
            batch_id,
        )
        ledger.append(updates_df, batch_id)

    return process_available_batches(stream_df, process_batch, totals_log)
