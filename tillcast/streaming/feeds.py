"""Helpers for reading feeds as streams and processing all available micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.sources import files
from tillcast.sources.storage import replace_output, table_path
from tillcast.sources.tables import get_schema_ddl, read_table, get_table_version
from tillcast.streaming.logs import ChangeLog

DEFAULT_BATCHES = 3

# Split a large backlog into more micro-batches to bound the amount of reprocessing after a restart.
MAX_FILES_PER_BATCH = 10_000


def read_table_as_stream(
    spark: SparkSession, data_dir: str, name: str, output_dir: str, num_batches: int
) -> DataFrame:
    """Read a table as a file stream with its declared schema, in about ``num_batches`` micro-batches of whole files.

    A Parquet directory is read in place and may receive new files between runs. A single file or CSV source is
    first split into Parquet files under ``output_dir``, in arrival order.
    """
    df = read_table(spark, data_dir, name)
    source_dir = table_path(data_dir, name)
    if not files.is_folder(spark, source_dir):
        source_dir = f"{output_dir}/landing/{name}"
        df = _ensure_batch_files(
            df, get_table_version(spark, data_dir, name), source_dir, num_batches
        )
    files_per_batch = min(
        max(ceil(len(df.inputFiles()) / num_batches), 1), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(get_schema_ddl(name))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _ensure_batch_files(
    df: DataFrame, version: str, landing_dir: str, num_batches: int
) -> DataFrame:
    """Split a table into landing files on the first run only, because the checkpoint tracks files by name."""
    spark = df.sparkSession
    marker_path = f"{landing_dir}/_SOURCE"
    landed_version = files.read_marker(spark, marker_path)
    if not landed_version:
        num_files = num_batches * max(ceil(df.rdd.getNumPartitions() / num_batches), 1)
        arrival_col = "received_at" if "received_at" in df.columns else "month"
        replace_output(
            df.repartitionByRange(num_files, arrival_col, F.xxhash64(*df.columns)),
            landing_dir,
        )
        files.set_ascending_mtimes(
            spark,
            sorted(spark.read.schema(df.schema).parquet(landing_dir).inputFiles()),
        )
        files.write_marker(spark, marker_path, version)
    elif landed_version != version:
        raise InputError(
            f"The feed behind {landing_dir} has changed. Deliver a feed that grows as a folder of files."
        )
    return spark.read.schema(df.schema).parquet(landing_dir)


def process_available_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    sink: ChangeLog,
) -> DataFrame:
    """Process all data that has arrived since the last checkpoint, then stop and return the contents of ``sink``."""
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    writer.option(
        "checkpointLocation", f"{sink.path}.checkpoint"
    ).start().awaitTermination()
    return sink.read()
