"""Hadoop FileSystem helpers to list, create and delete paths on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of existing paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def create_file(spark: SparkSession, path: str, chunks: Iterable[bytes]) -> None:
    """Write ``chunks`` to a new file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        for chunk in chunks:
            stream.write(chunk)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    create_file(spark, path, ())


def remove_at_exit(spark: SparkSession, scratch_path: str) -> None:
    """Register a scratch directory that this process just wrote for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, scratch_path: str) -> None:
    """Delete a scratch directory immediately. No-op unless it was registered with :func:`remove_at_exit`."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    if file_system.cancelDeleteOnExit(hadoop_path):
        file_system.delete(hadoop_path, True)
