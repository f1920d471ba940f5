"""Recursive file listing, distributed across executors for large directory trees.

Spark's built-in readers skip empty files and names that start with '.' or '_'. Source data may
include such files, so this module lists and reads them.

Object stores allow keys that are not valid file names, so a copy of one is kept in a folder whose
name ends in ``.escaped``. Names in that folder are percent-encoded, and a '~' plus the following
character is padding that allows empty or overlong names to be stored.
"""

from __future__ import annotations

import codecs
import io
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from playmart.filesystem import qualify_path

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ESCAPE_MARKER = ".escaped"

# Maximum number of entries listed on the driver. The rest of the tree is listed on the executors.
TOP_ENTRIES = 20_000

_FILLER = "~."
_HIDDEN_FROM_SPARK = re.compile(
    r"(^|/)(\.|_[^=/]*\Z|_(?!metadata|common_metadata)[^=/]*/)|\._COPYING_(/|\Z)"
)
_LINE_BATCH_BYTES = 4 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "stored_as": pa.string(),
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


def list_files(
    spark: SparkSession,
    folder: str,
    prefixes: Sequence[str] = ("",),
    only_overlooked: bool = False,
) -> DataFrame:
    """List the ``path``, ``modified_at`` and ``size`` of each file that matches any path prefix.

    A prefix may end mid-name; directories that cannot match are pruned. ``stored_as`` is the
    physical path on the file system. ``only_overlooked`` returns only files Spark's readers skip.
    """
    folder, prefixes = qualify_path(spark, folder), tuple(prefixes)

    def decode_path(stored_path: str) -> str:
        return (
            unquote(re.sub(_FILLER, "", stored_path))
            if folder.endswith(ESCAPE_MARKER)
            else stored_path
        )

    def may_contain_matches(stored_path: str) -> bool:
        path = decode_path(stored_path)
        return "~" in stored_path or any(
            path[: len(p)] == p[: len(path)] for p in prefixes
        )

    def walk(pending_dirs: deque[str], max_entries: float) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_file_system(folder)
        while pending_dirs:
            entries = file_system.get_file_info(
                FileSelector(f"{root}/{pending_dirs[0]}".rstrip("/"))
            )
            if (max_entries := max_entries - len(entries)) < 0:
                break
            parent, rows = pending_dirs.popleft(), []
            checksum_names = {f".{entry.base_name}.crc" for entry in entries}
            for entry in entries:
                stored_path = parent + entry.base_name
                if entry.type == FileType.Directory:
                    pending_dirs.extend(
                        filter(may_contain_matches, [f"{stored_path}/"])
                    )
                elif entry.is_file and entry.base_name not in checksum_names:
                    skipped_by_spark = not entry.size or _HIDDEN_FROM_SPARK.search(
                        stored_path
                    )
                    path = decode_path(stored_path)
                    if (skipped_by_spark or not only_overlooked) and path.startswith(
                        prefixes
                    ):
                        rows.append((stored_path, path, entry.mtime, entry.size))
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)], schema=_ENTRY_SCHEMA
                )
        yield pa.RecordBatch.from_pylist(
            [{"stored_as": stored_path} for stored_path in pending_dirs], _ENTRY_SCHEMA
        )

    def walk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["path"].is_valid()).cast(_ENTRY_SCHEMA)
            pending_dirs = batch["stored_as"].filter(batch["path"].is_null())
            yield from walk(deque(pending_dirs.to_pylist()), float("inf"))

    remaining_dirs = deque([""])
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    driver_entries = pa.Table.from_batches(
        walk(remaining_dirs, TOP_ENTRIES)
    ).combine_chunks()
    listed = spark.createDataFrame(driver_entries, schema)
    if not remaining_dirs:
        return listed
    repartitioned = listed.repartition(
        spark.sparkContext.defaultParallelism, "stored_as"
    )
    return repartitioned.mapInArrow(walk_partition, schema)


def with_bodies(listed: DataFrame, folder: str) -> DataFrame:
    """Add the full text of each listed file as ``body``. Files are read only if it is used."""
    folder = qualify_path(listed.sparkSession, folder)

    @F.arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        file_system, root = arrow_file_system(folder)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return listed.withColumn("body", read_contents("stored_as").cast("string")).drop(
        "stored_as"
    )


def lines_of(listed: DataFrame, folder: str) -> DataFrame:
    """Read the listed files in chunks into ``path``, ``line_no``, ``line`` and ``ending``."""
    folder = qualify_path(listed.sparkSession, folder)

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_file_system(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{root}/{entry['stored_as']}") as file:
                reader, first_line_no = io.BufferedReader(file), 1
                while lines := reader.readlines(_LINE_BATCH_BYTES):
                    if first_line_no == 1:
                        lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                    yield pa.record_batch(
                        {
                            "path": [entry["path"]] * len(lines),
                            "line_no": range(first_line_no, first_line_no + len(lines)),
                            "line": [line.removesuffix(b"\n") for line in lines],
                            "ending": ["\n" * line.endswith(b"\n") for line in lines],
                        }
                    )
                    first_line_no += len(lines)

    schema = "path string, line_no bigint, line binary, ending string"
    lines = listed.select("path", "stored_as").mapInArrow(read_lines, schema)
    return lines.withColumn("line", F.col("line").cast("string"))


def delivered_path(stored_path: Column, folder: str) -> Column:
    """Return a file's original source path, decoding it if ``folder`` is escaped."""
    if not folder.rstrip("/").endswith(ESCAPE_MARKER):
        return stored_path
    return percent_decode(F.regexp_replace(stored_path, _FILLER, ""))


def percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def arrow_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a qualified location to a PyArrow file system and path for use in a task."""
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
