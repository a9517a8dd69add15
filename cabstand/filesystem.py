"""Directory listing and small-file I/O on any Hadoop file system available to the session."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location. PySpark has no public API for these."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file rather than a directory or glob pattern."""
    fs, path = get_fs_and_path(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, file_path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = get_fs_and_path(spark, file_path)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, file_path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, path = get_fs_and_path(spark, file_path)
    _, temp_path = get_fs_and_path(spark, f"{file_path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file_path)
