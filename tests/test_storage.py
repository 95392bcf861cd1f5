from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_sorted_tuples
from tillcast.errors import InputError, OutputError, TillcastError
from tillcast.sources import files
from tillcast.sources.csv_files import write_report
from tillcast.sources.scratch import get_scratch_dir
from tillcast.sources.storage import (
    ARCHIVE_DIR,
    PartitionedTable,
    has_incomplete_write,
    write_table,
)
from tillcast.sources.tables import read_table

SCHEMA = "key string, version int, value int, period int"


@pytest.fixture
def stored(spark, tmp_path):
    df = spark.createDataFrame(
        [("a", 1, 10, 1), ("b", 5, 20, 1), ("c", 1, 30, 2), ("d", 1, 40, None)], SCHEMA
    )
    table = PartitionedTable.like(df, f"{tmp_path}/table", "period")
    table.initialise(df)
    return table


def test_upsert_keeps_latest_row_per_key(spark, stored):
    changes = spark.createDataFrame(
        [("a", 2, 11, 1), ("b", 4, 21, 1), ("e", 1, 50, None), ("f", 1, 60, 3)], SCHEMA
    )
    assert stored.upsert(changes, ["key"], ["version"]) == {1, None, 3}
    assert collect_sorted_tuples(stored.read(), "key", "value") == [
        ("a", 11),
        ("b", 20),
        ("c", 30),
        ("d", 40),
        ("e", 50),
        ("f", 60),
    ]


def test_initialise_and_upsert_size_write_tasks_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillcast.sources.storage.ROWS_PER_TASK", 100)
    df = spark.range(1600).selectExpr("id AS key", "1 AS period")
    table = PartitionedTable.like(df, f"{tmp_path}/table", "period")

    def assert_rows_split_across_files(expected_total):
        row_counts = [
            pq.read_metadata(path).num_rows for path in tmp_path.glob("table/*/part-*")
        ]
        assert sum(row_counts) == expected_total and max(row_counts) < 200

    table.initialise(df.union(df), keys=["key"])
    assert_rows_split_across_files(1600)
    table.upsert(spark.createDataFrame([(-1, 1)], df.schema), ["key"])
    assert_rows_split_across_files(1601)


def test_upsert_without_ordering_columns_overwrites_existing_row(spark, stored):
    stored.upsert(spark.createDataFrame([("b", 0, -1, 1)], SCHEMA), ["key"])
    assert collect_sorted_tuples(stored.read({1}), "key", "value") == [
        ("a", 10),
        ("b", -1),
    ]


@pytest.mark.parametrize("moves_done", range(4))
def test_upsert_interrupted_during_commit_is_recovered_by_next_upsert(
    spark, stored, monkeypatch, moves_done
):
    original_move, call_counter = files.move, count()

    def move_or_raise(*args):
        if next(call_counter) == moves_done:
            raise InterruptedError
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_or_raise)
        stored.upsert(
            spark.createDataFrame([("a", 2, 11, 1), ("d", 2, 41, None)], SCHEMA),
            ["key"],
            ["version"],
        )
    assert has_incomplete_write(spark, stored.path)

    stored.upsert(
        spark.createDataFrame([("c", 2, 31, 2)], SCHEMA), ["key"], ["version"]
    )
    assert collect_sorted_tuples(stored.read(), "key", "value") == [
        ("a", 11),
        ("b", 20),
        ("c", 31),
        ("d", 41),
    ]
    assert not has_incomplete_write(spark, stored.path)


def test_move_resumes_after_interruption(spark, tmp_path):
    for name in ("target/moved", "source/copied", "target/copied", "source/waiting"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).touch()
    files.move(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    assert files.list_folder(spark, f"{tmp_path}/target") == [
        "copied",
        "moved",
        "waiting",
    ]


def test_upsert_writes_rows_once_and_archives_replaced_partition(
    spark, stored, tmp_path
):
    stored.upsert(
        spark.createDataFrame([("a", 2, 11, 1)], SCHEMA), ["key"], ["version"]
    )
    (archive_path,) = tmp_path.glob(f"{ARCHIVE_DIR}/*/table")
    assert collect_sorted_tuples(spark.read.parquet(str(archive_path))) == [
        ("a", 1, 10, 1),
        ("b", 5, 20, 1),
    ]
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*"))
        == 4 + 2
    )


def test_write_table_overwrites_and_archives_previous_versions(spark, tmp_path):
    for n_rows in (1, 2, 3):
        assert write_table(spark.range(n_rows), f"{tmp_path}/table").count() == n_rows
    assert [
        len(pq.read_table(path))
        for path in sorted(tmp_path.glob(f"{ARCHIVE_DIR}/*/table"))
    ] == [1, 2]


def test_write_table_does_not_overwrite_unmanaged_files(spark, tmp_path):
    unmanaged_file = tmp_path / "item_months.parquet"
    unmanaged_file.write_text("someone else's")
    with pytest.raises(OutputError, match="not the output of an earlier run"):
        write_table(spark.range(1), str(unmanaged_file))
    assert unmanaged_file.read_text() == "someone else's"


def test_read_table_rejects_partially_written_table(spark, tmp_path):
    working_days = spark.range(1).selectExpr("current_date() AS month", "id AS days")
    with pytest.raises(Exception, match="stopped"):
        write_table(
            working_days.filter("raise_error('stopped') IS NULL"),
            f"{tmp_path}/working_days.parquet",
        )
    with pytest.raises(InputError, match="half written"):
        read_table(spark, str(tmp_path), "working_days")
    write_table(working_days, f"{tmp_path}/working_days.parquet")
    assert read_table(spark, str(tmp_path), "working_days").count() == 1


def test_csv_report_round_trips_with_header_na_nulls_and_no_scientific_notation(
    spark, tmp_path
):
    store_ids = ["NA", " padded ", 'a,"b"', "two\nlines", "", "back\\slash", "#1"]
    rows = [(store_id, date(2016, 6, 1), 10**15, None) for store_id in store_ids]
    report = spark.createDataFrame(
        rows, "store_id string, key_date date, amount bigint, bound bigint"
    ).coalesce(1)
    assert_same_rows(write_report(report, f"{tmp_path}/report.csv"), report)
    (text,) = (path.read_text() for path in Path(tmp_path, "report.csv").glob("*.csv"))
    assert text.startswith(
        "store_id,key_date,amount,bound\nNA,2016-06-01,1000000000000000,NA\n"
    )


def mock_cluster_session(conf):
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dir_on_cluster_uses_shared_checkpoint_dir():
    assert (
        get_scratch_dir(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )


def test_scratch_dir_on_cluster_raises_without_checkpoint_dir():
    with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_cluster_session({}))
