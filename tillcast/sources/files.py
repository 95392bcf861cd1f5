"""Directory and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from tillcast.errors import OutputError


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class UniqueFolder:
    """A new, randomly named directory under ``parent``. This is the only kind of path that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/working-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise OutputError(f"Cannot make the folder {self.path}.")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._location, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, resuming the move if it was interrupted, as can happen on an object store."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if not fs.exists(target_path):
        if not (
            fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
        ):
            raise OutputError(f"Cannot move {source} to {target}.")
    elif is_folder(spark, source):
        for name in list_folder(spark, source):
            move(spark, f"{source}/{name}", f"{target}/{name}")


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of a file or directory: its full path, size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    size = fs.getContentSummary(hadoop_path).getLength()
    return f"{status.getPath().toString()} {size} {status.getModificationTime()}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the Spark job that wrote this directory has committed."""
    return exists(spark, f"{path}/_SUCCESS")


def set_ascending_mtimes(spark: SparkSession, paths: list[str]) -> None:
    """Set ascending modification times, one second apart, so that a file stream reads the files in the given order."""
    for offset_seconds, path in enumerate(reversed(paths)):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        if not offset_seconds:
            latest_mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        fs.setTimes(hadoop_path, latest_mtime - 1000 * offset_seconds, -1)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
