"""Small-file utilities for any Hadoop-compatible file system (HDFS, object stores, local disks)."""

from collections.abc import Iterable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path that may be relative or have no scheme."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return ""
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_chunks(spark: SparkSession, location: str, chunks: Iterable[bytes]) -> None:
    """Create or overwrite a file, holding one chunk in memory at a time."""
    filesystem, path = _resolve_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        for chunk in chunks:
            stream.write(chunk)
    finally:
        stream.close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    write_chunks(spark, location, [content])


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, location, text.encode())


def create_temp_dir(spark: SparkSession, location: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    filesystem, path = _resolve_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def remove_temp_dir(spark: SparkSession, location: str) -> None:
    """Delete a directory from `create_temp_dir` early. Raise ValueError for any other path."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.cancelDeleteOnExit(path):
        raise ValueError(f"{location} was not created by this application.")
    filesystem.delete(path, True)
