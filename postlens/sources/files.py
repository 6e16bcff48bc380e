"""Hadoop FileSystem helpers for file operations that Spark has no API for."""

from contextlib import closing

from pyspark.sql import SparkSession


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = _resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = _resolve(spark, directory)
    if not file_system.mkdirs(path):
        raise OSError(f"cannot create {directory}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within the same file system."""
    file_system, path = _resolve(spark, source)
    if not file_system.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a new file, creating parent directories as needed."""
    file_system, path = _resolve(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def delete_on_exit(spark: SparkSession, directory: str) -> None:
    """Mark a working directory created by this run for deletion when the application exits."""
    file_system, path = _resolve(spark, directory)
    file_system.deleteOnExit(path)


def _resolve(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
