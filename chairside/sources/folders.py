"""Hadoop file system helpers for shared working directories and small marker files."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chairside.session import get_shared_folder


def join_path(folder: str, *segments: str) -> str:
    """Join path segments with forward slashes. Works for both local paths and URIs."""
    return "/".join([str(folder).rstrip("/"), *segments])


def unique_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(
        get_shared_folder(spark), "chairside", f"{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary working directory and delete it on exit."""
    folder = unique_work_path(spark, purpose)
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme and authority that Spark would use."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a marker directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location, using Spark's configuration and credentials."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
