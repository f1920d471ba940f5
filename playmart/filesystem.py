"""Metadata helpers for the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Return a random file or folder name to avoid collisions between runs."""
    return uuid.uuid4().hex[:12]


def _locate(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _locate(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, path = _locate(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, path = _locate(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a unique folder starting with ``prefix`` that is deleted on application exit."""
    folder = f"{prefix}-{unique_name()}"
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, path = _locate(spark, folder)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a commit record or a list of JSON paths."""
    fs, path = _locate(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically, without overwriting an existing one."""
    temp_location = f"{location}.{unique_name()}.draft"
    fs, path = _locate(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    move(spark, temp_location, location)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, path = _locate(spark, target)
    if fs.exists(path) or not fs.rename(_locate(spark, source)[1], path):
        raise FileExistsError(target)
