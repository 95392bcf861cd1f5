"""Table storage: overwrite a table, overwrite selected partitions, or upsert rows.

Data is never deleted. Previous output from this library is moved to an :data:`ARCHIVE_DIR` directory next to its
table, so a bad run can be rolled back. A job fails if its target path holds data the library did not write.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.errors import OutputError
from tillcast.frames import with_sql_columns, newest, empty_dataframe
from tillcast.sources import files
from tillcast.sources.scratch import cached

ARCHIVE_DIR = ".superseded"

# Approximate row limit per merge task. The data compresses so well that sizing by bytes would give a task many millions.
ROWS_PER_TASK = 1_000_000

# Always write the _SUCCESS marker, regardless of session defaults.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def table_path(directory: str, name: str) -> str:
    """Return a table's Parquet path. The shared layout lets one job's output directory be the next job's input."""
    return f"{directory}/{name}.parquet"


def replace_output(
    frame: DataFrame, path: str, file_format: str = "parquet", **options: str | None
) -> None:
    """Archive any previous output at ``path`` and write the DataFrame in its place."""
    claim_output_path(frame.sparkSession, path)
    _archive(frame.sparkSession, path)
    write_new(frame, path, file_format, **options)


def write_new(
    frame: DataFrame, path: str, file_format: str = "parquet", **options: str | None
) -> None:
    """Write a DataFrame and its success marker, failing if the path already exists."""
    frame.write.save(
        path, file_format, "errorifexists", **_SUCCESS_MARKER_OPTIONS, **options
    )


def _archive(spark: SparkSession, *paths: str) -> None:
    """Move tables or partitions into a new timestamped archive directory, skipping paths that do not exist."""
    archive_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}-{uuid.uuid4().hex[:8]}"
    for path in paths:
        if files.exists(spark, path):
            parent_dir, name = posixpath.split(path.rstrip("/"))
            # Archive partitions outside the table directory so that readers of the table never pick them up.
            parent_dir, table_name = (
                posixpath.split(parent_dir)
                if _is_partition_dir(name)
                else (parent_dir, "")
            )
            files.move(
                spark,
                path,
                posixpath.join(parent_dir, ARCHIVE_DIR, archive_id, table_name, name),
            )


def _is_partition_dir(name: str) -> bool:
    return "=" in name


def write_table(
    frame: DataFrame, path: str, partition_col: str | None = None
) -> DataFrame:
    """Overwrite a Parquet table and return it read back from storage."""
    replace_output(frame, path, partitionBy=partition_col)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .selectExpr(*frame.columns)
    )


@contextmanager
def unsorted_writes(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily allow each task one concurrent file writer per output partition, avoiding the pre-write sort."""
    previous_limit = spark.conf.get(_MAX_WRITERS_SETTING)
    # Add one because Spark falls back to sorting as soon as the limit is reached.
    spark.conf.set(_MAX_WRITERS_SETTING, max(partitions + 1, int(previous_limit)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_SETTING, previous_limit)


def has_incomplete_write(spark: SparkSession, path: str) -> bool:
    """Return whether an overwrite of the table at ``path``, or the publishing of a staged merge, is unfinished."""
    if not files.exists(spark, _ownership_marker_path(path)):
        return False
    return not files.is_complete(spark, path) or _has_unpublished_merge(spark, path)


def _staging_path(path: str) -> str:
    return f"{path}.staged"


def _has_unpublished_merge(spark: SparkSession, path: str) -> bool:
    return files.is_complete(spark, _staging_path(path)) and not files.exists(
        spark, f"{_staging_path(path)}/_PUBLISHED"
    )


def _ownership_marker_path(path: str) -> str:
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent_dir}{separator}.{name}.tillcast"


def claim_output_path(spark: SparkSession, path: str) -> None:
    """Mark a path as owned by this library, raising ``OutputError`` if it exists without an ownership marker."""
    if files.exists(spark, _ownership_marker_path(path)):
        return
    if files.exists(spark, path):
        raise OutputError(
            f"{path} exists and is not the output of an earlier run. Choose another output folder."
        )
    files.write_marker(spark, _ownership_marker_path(path))


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer, plain Parquet table partitioned by a calendar period such as month.

    The partition count is bounded by the date range, not by data volume.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    @classmethod
    def like(cls, frame: DataFrame, path: str, partition_col: str) -> PartitionedTable:
        """Return a handle to the table at ``path``, using the schema of ``frame``."""
        return cls(frame.sparkSession, path, frame.schema, partition_col)

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def is_built_from(self, version: str) -> bool:
        """Return whether :meth:`initialise` completed for this input version, with no overwrite since."""
        return files.read_marker(self.spark, f"{self.path}/_INITIALISED") == version

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Return an empty DataFrame if it does not exist."""
        if not self.exists():
            return empty_dataframe(self.spark, self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )
        if partitions is None:
            return df
        partition_filter = F.col(self.partition).isin(
            [value for value in partitions if value is not None]
        )
        return df.filter(
            partition_filter | F.isnull(self.partition)
            if None in partitions
            else partition_filter
        )

    def initialise(
        self, df: DataFrame, version: str = "", keys: Sequence[str] = ()
    ) -> None:
        """Write the initial load, replacing any previous output, and record the input version.

        If ``keys`` are given, rows are clustered by them and exact duplicates are dropped. This evaluates ``df``
        more than once.
        """
        self._publish_staged()
        if keys:
            df = _repartition_by_range(df, [self.partition, *keys]).distinct()
        else:
            df = df.hint("rebalance", self.partition)
        replace_output(df, self.path, partitionBy=self.partition)
        files.write_marker(self.spark, f"{self.path}/_INITIALISED", version)

    def retire(self) -> None:
        """Archive the whole table so that it reads as empty."""
        self._publish_staged()
        claim_output_path(self.spark, self.path)
        _archive(self.spark, self.path)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> set:
        """Merge ``updates_df`` into the table and return the affected partition values.

        Keeps the latest row per key by ``order_by``, preferring the update on ties. Each key must map to a single
        partition. ``updates_df`` should have few rows per key.

        Merged rows are written once to a staging directory, whose partitions are then moved into the table.
        If publishing is interrupted, the next upsert completes it before reading the table.
        """
        self._publish_staged()
        with cached(updates_df):
            affected_partitions = {
                row[0] for row in updates_df.select(self.partition).distinct().collect()
            }
            if affected_partitions:
                merged_df = self._merged(
                    self.read(affected_partitions), updates_df, keys, order_by
                )
                replace_output(
                    merged_df, _staging_path(self.path), partitionBy=self.partition
                )
        self._publish_staged()
        return affected_partitions

    def _merged(
        self,
        target_df: DataFrame,
        updates_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
    ) -> DataFrame:
        """Merge with a single range shuffle that co-locates keys, clusters by partition and splits large partitions."""
        union_df = with_sql_columns(target_df, is_change="false").unionByName(
            with_sql_columns(updates_df, is_change="true")
        )
        merge_keys = list(dict.fromkeys([self.partition, *keys]))
        return newest(
            _repartition_by_range(union_df, merge_keys),
            merge_keys,
            [*order_by, "is_change"],
        ).drop("is_change")

    def _publish_staged(self) -> None:
        spark = self.spark
        staging_dir = _staging_path(self.path)
        if not _has_unpublished_merge(spark, self.path):
            return
        claim_output_path(spark, self.path)
        partitions = list(
            filter(_is_partition_dir, files.list_folder(spark, staging_dir))
        )
        # Once this marker exists, any of these partitions in the table came from staging, so a retry skips archiving.
        if not files.exists(spark, f"{staging_dir}/_ARCHIVED"):
            _archive(spark, *(f"{self.path}/{name}" for name in partitions))
            files.write_marker(spark, f"{staging_dir}/_ARCHIVED")
        for name in partitions:
            files.move(spark, f"{staging_dir}/{name}", f"{self.path}/{name}")
        files.write_marker(spark, f"{staging_dir}/_PUBLISHED")
        spark.catalog.refreshByPath(self.path)


def _repartition_by_range(df: DataFrame, range_cols: Sequence[str]) -> DataFrame:
    """Range-partition ``df``. Above ``ROWS_PER_TASK``, size tasks by row count, in multiples of the core count."""
    num_tasks = df.count() / ROWS_PER_TASK
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if num_tasks <= 1:
        return df.repartitionByRange(*range_cols)
    return df.repartitionByRange(num_cores * ceil(num_tasks / num_cores), *range_cols)
