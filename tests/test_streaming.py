import itertools
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tests import odd_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    make_arrow_table,
    collect_sorted_tuples,
    write_tables,
)
from tillcast.errors import InputError
from tillcast.frames import aggregate_by
from tillcast.plans import feeds, feeds_sql
from tillcast.streaming import logs, units
from tillcast.streaming.feeds import read_table_as_stream

JOBS = {
    feeds.stream_latest_units: (["unit_reports"], feeds_sql.LATEST_UNITS),
    feeds.stream_monthly_totals: (["unit_reports"], feeds_sql.MONTHLY_TOTALS),
    feeds.stream_report_intake: (["unit_reports"], feeds_sql.REPORT_INTAKE),
    feeds.stream_revenue_with_revisions: (
        ["unit_reports", "price_revisions"],
        feeds_sql.WEEKLY_REVENUE,
    ),
    feeds.stream_naive_forecast: (["dept_rates"], feeds_sql.NEXT_MONTH_FORECASTS),
    feeds.stream_interval_breaches: (["dept_rates"], feeds_sql.INTERVAL_BREACHES),
}


class IncrementalFeedFolder:
    """An input directory that adds one file per feed on each delivery, with the newest rows arriving first."""

    def __init__(self, folder, feed_names):
        self._folder = folder
        self._numbers = itertools.count()
        tables = odd_tables.build_input_tables()
        self._feeds = {
            name: make_arrow_table(name, tables.pop(name)) for name in feed_names
        }
        self.path = write_tables(folder, **tables)

    def deliver_half(self):
        index = next(self._numbers)
        for name, table in self._feeds.items():
            table = table.sort_by(
                [("month" if name == "dept_rates" else "received_at", "descending")]
            )
            split = 60 if name == "dept_rates" else len(table) // 2
            (self._folder / f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                table[split:] if index else table[:split],
                self._folder / f"{name}.parquet/{index}.parquet",
            )


def fail_after_writing_a_batch(patch):
    """Patch ``foreachBatch`` so the stream fails after a micro-batch is written but before it is committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("stopped for the test")

        return original_foreach_batch(writer, process_and_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_output_matches_reference_after_each_delivery_and_recovers_from_failure(
    spark, tmp_path, monkeypatch, job
):
    feed_names, reference_sql = JOBS[job]
    source = IncrementalFeedFolder(tmp_path / "in", feed_names)
    output_dir = f"{tmp_path}/out"
    source.deliver_half()
    expected_initial = run_sql(reference_sql, source.path)
    assert_same_rows(job(spark, source.path, output_dir, batches=1), expected_initial)

    source.deliver_half()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        fail_after_writing_a_batch(patch)
        job(spark, source.path, output_dir, batches=1)
    expected_final = run_sql(reference_sql, source.path)
    assert len(expected_initial) and expected_initial != expected_final
    assert_same_rows(job(spark, source.path, output_dir, batches=1), expected_final)


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    rates = odd_tables.build_input_tables()["dept_rates"]
    read_table_as_stream(
        spark,
        write_tables(tmp_path, dept_rates=rates[:9]),
        "dept_rates",
        f"{tmp_path}/out",
        2,
    )
    with pytest.raises(InputError, match="has changed"):
        read_table_as_stream(
            spark,
            write_tables(tmp_path, dept_rates=rates),
            "dept_rates",
            f"{tmp_path}/out",
            2,
        )


def test_single_file_source_is_processed_once_in_batches_and_invalid_reports_are_quarantined(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        feeds.stream_latest_units(spark, odd_dir, str(tmp_path), batches=2)
    invalid_sql = """SELECT report_id FROM unit_reports LEFT JOIN day_calendar USING (d)
                 WHERE date IS NULL OR qty_sold IS NULL"""
    rejected = spark.read.parquet(f"{tmp_path}/rejected_reports.parquet")
    assert_same_rows(rejected.select("report_id"), run_sql(invalid_sql, odd_dir))
    assert len(list(tmp_path.glob("rejected_reports.parquet/batch=*"))) == 2
    first, second = (
        pq.read_table(path)["received_at"].to_pylist()
        for path in sorted(tmp_path.glob("latest_units/l*"))
    )
    assert max(first) <= min(second)


def row_counts_by_file(folder):
    files = (
        path for path in folder.rglob("part-*.parquet") if "rejected" not in str(path)
    )
    return {path: pq.read_metadata(path).num_rows for path in files}


@pytest.mark.parametrize(
    "job",
    [feeds.stream_latest_units, feeds.stream_monthly_totals],
    ids=lambda job: job.__name__,
)
def test_late_report_appends_one_row_per_table_without_rewriting_files(
    spark, tmp_path, job
):
    source = IncrementalFeedFolder(tmp_path / "in", ["unit_reports"])
    output_dir = tmp_path / "out"
    source.deliver_half()
    source.deliver_half()
    job(spark, source.path, str(output_dir), batches=1)
    before = row_counts_by_file(output_dir)

    correction = """SELECT r.* REPLACE (report_id + 9000 AS report_id, (qty_sold + 1)::INT AS qty_sold,
                                        received_at + INTERVAL 99 DAY AS received_at)
                    FROM unit_reports r SEMI JOIN day_calendar USING (d) WHERE qty_sold > 0 ORDER BY ALL LIMIT 1"""
    pq.write_table(
        run_sql(correction, source.path),
        tmp_path / "in/unit_reports.parquet/late.parquet",
    )
    assert_same_rows(
        job(spark, source.path, str(output_dir), batches=1),
        run_sql(JOBS[job][1], source.path),
    )
    after = row_counts_by_file(output_dir)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) == (
        1 if job is feeds.stream_latest_units else 2
    )


@pytest.mark.parametrize(
    ("job", "table_name", "period"),
    [
        (feeds.stream_monthly_totals, "sell_prices", "wm_yr_wk"),
        (feeds.stream_monthly_totals, "ledger", "date"),
        (feeds.stream_interval_breaches, "filed_forecasts", "month"),
    ],
)
def test_micro_batch_pushes_down_period_filters_to_table_scans(
    spark, odd_dir, monkeypatch, job, table_name, period
):
    plans = []

    def capture_plan(write_fn):
        return lambda df, *args: plans.append(get_physical_plan(df)) or write_fn(
            df, *args
        )

    monkeypatch.setattr(units, "materialise", capture_plan(units.materialise))
    monkeypatch.setattr(logs, "replace_output", capture_plan(logs.replace_output))
    job(spark, odd_dir, batches=2)
    filters = re.findall(
        rf"Location: .*{table_name}.*\n(PushedFilters: .*)?", "\n".join(plans)
    )
    assert filters and all(
        re.search(rf"(In|EqualTo)\({period},", pushed) for pushed in filters
    )


def test_change_log_is_compacted_and_append_is_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(logs, "RUNS_PER_LEVEL", 2)
    changes = spark.range(3).selectExpr("id AS day", "1L AS n")
    log = logs.open_change_log(
        changes,
        f"{tmp_path}/log",
        lambda df: aggregate_by(df, ["day"], n="sum(n)"),
        "day",
    )
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        log.append(changes, batch_id)
        assert collect_sorted_tuples(log.read()) == [
            (day, batch_id + 1) for day in range(3)
        ]
        assert log.before(batch_id + 1).count() == 3 * (batch_id + 1).bit_count()
