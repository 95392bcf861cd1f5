"""Fault-tolerant storage for intermediate results, so that they can be recovered after executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillcast.errors import TillcastError
from tillcast.sources.files import UniqueFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A Parquet reader holds a whole row group in memory, and the rows of an intermediate table can be large.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise TillcastError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillcast-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, or else a unique path under the scratch directory."""
    return output_dir or f"{get_scratch_dir(spark)}/output-{uuid.uuid4().hex}"


def materialise(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_scratch_dir(frame.sparkSession)
    return frame.checkpoint()


class IntermediateTables:
    """Store the intermediate results of a long computation, freeing disk space as soon as they are superseded.

    Checkpoints and shuffle files are only cleaned up on driver garbage collection, so they accumulate in a loop.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._folders = spark, []

    def store(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to a new scratch directory with shuffle file cleanup enabled, and read it back."""
        self._folders.append(UniqueFolder(self._spark, get_scratch_dir(self._spark)))
        path = f"{self._folders[-1].path}/rows"
        with _shuffle_cleanup_enabled(self._spark):
            frame.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path)
        return self._spark.read.schema(frame.schema).parquet(path)

    def replace(self, frame: DataFrame) -> DataFrame:
        """Store a DataFrame, then delete all previously stored ones, which can no longer be read."""
        stored_df = self.store(frame)
        while len(self._folders) > 1:
            self._folders.pop(0).remove()
        return stored_df


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "true"
    if not was_enabled:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame, preserving its partitioning, for the duration of a ``with`` block."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
