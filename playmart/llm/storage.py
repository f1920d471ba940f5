"""Manifest-based commits for files that tasks write directly to a folder shared by all executors.

Each task attempt writes uniquely named files and reports them. Spark commits the entries from
successful attempts as the folder's manifest, so a lost executor may leave orphaned files but
cannot drop or duplicate records. Readers use the manifest as the source of truth.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import list_names, make_folder, qualify_path

_MANIFEST = "manifest"
_BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must be new or empty, and return its fully qualified path."""
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def commit_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Write the tasks' file entries as the manifest and read it back."""
    entries.write.parquet(f"{folder}/{_MANIFEST}")
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{_MANIFEST}")


def new_file_name(suffix: str) -> str:
    """Return a file name that sorts by partition id and is unique across task attempts."""
    return f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:12]}{suffix}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _locate(folder, name)
    return file_system.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = _locate(folder, name)
    return file_system.open_input_file(path)


def _locate(folder: str, name: str) -> tuple[FileSystem, str]:
    scheme, _, rest = folder.partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(rest, safe='/:@')}/{name}")
