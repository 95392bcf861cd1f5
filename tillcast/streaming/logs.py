"""Merge-on-read tables that a stream updates by appending only the changes from each micro-batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.errors import InputError
from tillcast.frames import empty_dataframe
from tillcast.sources import files
from tillcast.sources.storage import claim_output_path, replace_output

# Compaction fan-in: the number of runs at one level that are merged into a single run at the next.
RUNS_PER_LEVEL = 16


@dataclass(frozen=True)
class ChangeLog:
    """A single-writer, merge-on-read table stored as sorted runs of changes in Parquet.

    Runs use tiered compaction, as in an LSM tree. After n batches, each row has been rewritten O(log n) times and
    a read opens O(log n) runs. A run that has been compacted is archived when a later run reuses its path.

    Attributes:
        merge: Reduces rows to one per key, e.g. the latest record or the sum. Merging incrementally must give
            the same result as merging all at once.
        period: The column that files are sorted by, so that filters on it can skip most files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    merge: Callable[[DataFrame], DataFrame]
    period: str

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        batch_count = files.read_marker(self.spark, f"{self.path}/_BATCHES")
        if batch_count == "":
            raise InputError(
                f"{self.path} is half written. Run the stream that keeps it again."
            )
        return self.merge(self.before(int(batch_count or 0)))

    def before(self, batch_id: int) -> DataFrame:
        """Return the unmerged changes from all batches before ``batch_id``, the batch currently being written."""
        return self._rows(_get_run_names(batch_id))

    def append(self, changes: DataFrame, batch_id: int) -> None:
        """Append a batch's changes. Idempotent, so the same batch can be retried after a failure."""
        old_runs = _get_run_names(batch_id)
        new_runs = _get_run_names(batch_id + 1)
        if old_runs - new_runs:
            changes = self.merge(
                self._rows(old_runs - new_runs).unionByName(changes)
            ).hint("rebalance", self.period)
        claim_output_path(self.spark, self.path)
        files.write_marker(self.spark, f"{self.path}/_BATCHES", str(batch_id))
        replace_output(
            changes.to(self.schema).sortWithinPartitions(self.period),
            f"{self.path}/{min(new_runs - old_runs)}",
        )
        files.write_marker(self.spark, f"{self.path}/_BATCHES", str(batch_id + 1))

    def _rows(self, runs: set[str]) -> DataFrame:
        paths = [f"{self.path}/{run}" for run in sorted(runs)]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )


def open_change_log(
    df: DataFrame, path: str, merge: Callable[[DataFrame], DataFrame], period_col: str
) -> ChangeLog:
    """Return a handle to the change log at ``path``, using a nullable version of the schema of ``df``."""
    return ChangeLog(df.sparkSession, path, df.schema.toNullable(), merge, period_col)


def _get_run_names(batches: int) -> set[str]:
    runs, level = set(), 0
    while batches:
        batches, num_runs = divmod(batches, RUNS_PER_LEVEL)
        runs |= {f"level-{level}-run-{index}" for index in range(num_runs)}
        level += 1
    return runs
