"""Read raw text files, whole or line by line, with paths relative to the source folder.

A source is either a folder, searched recursively, or a ``.parquet`` archive of a folder written by
``pack_files`` or ``pack_lines``. Millions of small song files are slow to list and open; once
archived, they load as fast as any table. Every file in a folder is read regardless of its name:
hidden files that Spark's readers skip are read through ``listing``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart.filesystem import exists, qualify_path
from playmart.functions.numbers import floor_div
from playmart.operators.joins import lookup_join
from playmart.schemas import LOG_LINES, SONG_FILES, Table
from playmart.sources import listing

TINY_SPLITS_PER_TASK = 256
HIDDEN_FILE_BYTES_PER_TASK = 32 << 20

_SCHEME_AND_HOST = r"^[^:/]+:(//[^/]*)?"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_Reader = DataFrameReader | DataStreamReader


def is_archive(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def read_files(
    spark: SparkSession, source: str, suffix: str = "", prefix: str = ""
) -> DataFrame:
    """Read the files whose paths match ``prefix`` and ``suffix``.

    Returns one row per file with ``path``, ``modified_at``, ``body`` and ``size``.
    """
    if is_archive(source):
        archive_df = _read_archived_files(spark, source, SONG_FILES, suffix, prefix)
        return archive_df.withColumn("size", F.octet_length("body").cast("bigint"))
    files_df = _load_whole_files(spark, spark.read, source, suffix, prefix)
    hidden_df = list_hidden_files(spark, source, suffix, prefix)
    return (
        files_df
        if hidden_df is None
        else files_df.unionByName(listing.with_bodies(hidden_df, source))
    )


def read_tiny_files(
    spark: SparkSession, source: str, suffix: str = "", prefix: str = ""
) -> DataFrame:
    """Read files as in ``read_files``, coalesced to thousands of files per task."""
    files_df = read_files(spark, source, suffix, prefix)
    return files_df if is_archive(source) else coalesce_small_files(files_df)


def coalesce_small_files(files_df: DataFrame) -> DataFrame:
    """Coalesce partitions so each task reads thousands of files.

    Spark estimates each file's open cost in megabytes and assigns only a few dozen per task. With
    single-record files, that creates a huge number of tasks, each writing its own small file.
    """
    num_tasks = files_df.rdd.getNumPartitions() // TINY_SPLITS_PER_TASK
    return files_df.coalesce(
        max(num_tasks, files_df.sparkSession.sparkContext.defaultParallelism)
    )


def list_hidden_files(
    spark: SparkSession, folder: str, suffix: str = "", prefix: str = ""
) -> DataFrame | None:
    """List the files that Spark's readers skip, or return None if there are none."""
    hidden_df = listing.list_files(spark, folder, [prefix], only_overlooked=True)
    hidden_df = hidden_df.filter(F.col("path").endswith(suffix))
    (total_bytes,) = hidden_df.agg(F.sum("size")).first()
    if total_bytes is None:
        return None
    return hidden_df.repartition(
        max(
            total_bytes // HIDDEN_FILE_BYTES_PER_TASK,
            spark.sparkContext.defaultParallelism,
        ),
        "path",
    )


def read_chunks(
    spark: SparkSession, folder: str, larger_than: int, chunk_lines: int
) -> DataFrame:
    """Read files over ``larger_than`` bytes as ``path``, zero-based ``chunk`` and ``text``."""
    lines_df = _number_lines(spark, folder, "", larger_than)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line", "ending")))
    text = F.array_join(
        F.transform(sorted_lines, lambda row: F.concat(row.line, row.ending)), ""
    )
    chunk = floor_div(F.col("line_no") - 1, chunk_lines).alias("chunk")
    return lines_df.groupBy("path", chunk).agg(text.alias("text"))


def read_lines(
    spark: SparkSession, source: str, suffix: str = "", prefix: str = ""
) -> DataFrame:
    """Read each line as a row with ``path`` and ``line``. Large files are split across tasks."""
    if is_archive(source):
        return _read_archived_files(spark, source, LOG_LINES, suffix, prefix).drop(
            "line_no"
        )
    lines_df = _load_lines(spark, spark.read, source, suffix, prefix)
    hidden_df = list_hidden_files(spark, source, suffix, prefix)
    if hidden_df is None:
        return lines_df
    return lines_df.union(listing.lines_of(hidden_df, source).select(*lines_df.columns))


def read_numbered_lines(
    spark: SparkSession, source: str, suffix: str = ""
) -> DataFrame:
    """Read lines as in ``read_lines``, with a one-based ``line_no``. Folders are scanned twice."""
    if is_archive(source):
        return _read_archived_files(spark, source, LOG_LINES, suffix)
    return _number_lines(spark, source, suffix, larger_than=0).drop("ending")


def inbox_reader(spark: SparkSession, max_files_per_batch: int) -> DataStreamReader:
    """Create a stream reader that picks up new files regardless of their age.

    By default, Spark ignores files modified more than a week before the newest one, which could
    skip late-arriving files moved into the inbox.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )


def stream_files(
    spark: SparkSession,
    source: str,
    suffix: str = "",
    max_files_per_batch: int = 100_000,
) -> DataFrame:
    """Stream new files from a folder as in ``read_tiny_files``, excluding hidden files."""
    files_df = _load_whole_files(
        spark, inbox_reader(spark, max_files_per_batch), source, suffix
    )
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def stream_lines(
    spark: SparkSession,
    source: str,
    suffix: str = "",
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream lines from new files as in ``read_lines``, excluding hidden files.

    All lines of a file arrive in the same micro-batch.
    """
    return _load_lines(spark, inbox_reader(spark, max_files_per_batch), source, suffix)


def pack_files(spark: SparkSession, folder: str, archive: str) -> None:
    """Write all files in a folder to a new ``.parquet`` archive, one row per file."""
    read_tiny_files(spark, folder).drop("size").write.parquet(archive)


def pack_lines(spark: SparkSession, folder: str, archive: str) -> None:
    """Write all files in a folder to a new ``.parquet`` archive, one row per line."""
    read_numbered_lines(spark, folder).write.parquet(archive)


def _read_archived_files(
    spark: SparkSession, archive: str, schema: Table, suffix: str, prefix: str = ""
) -> DataFrame:
    archive_df = (
        spark.read.schema(schema.ddl).options(recursiveFileLookup=True).parquet(archive)
    )
    return _filter_by_prefix(archive_df.filter(F.col("path").endswith(suffix)), prefix)


def _load_whole_files(
    spark: SparkSession, reader: _Reader, folder: str, suffix: str, prefix: str = ""
) -> DataFrame:
    reader = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**_file_lookup_options(suffix))
    )
    files_df = reader.load(_resolve_prefix_folder(spark, folder, prefix)).select(
        _relative_path(spark, folder),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
        F.col("length").alias("size"),
    )
    return _filter_by_prefix(files_df, prefix)


def _load_lines(
    spark: SparkSession, reader: _Reader, folder: str, suffix: str, prefix: str = ""
) -> DataFrame:
    reader = reader.schema("value string").options(**_file_lookup_options(suffix))
    text_df = reader.text(_resolve_prefix_folder(spark, folder, prefix), lineSep="\n")
    lines_df = text_df.select(
        _relative_path(spark, folder), F.col("value").alias("line")
    )
    return _filter_by_prefix(lines_df, prefix)


def _filter_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    return df.filter(F.col("path").startswith(prefix)) if prefix else df


def _resolve_prefix_folder(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the deepest subfolder named by ``prefix`` if it exists, otherwise ``folder``.

    Stops before any path segment that is hidden or contains special characters.
    """
    subfolder = re.match(r"([^\W_][\w-]*/)*", prefix, re.ASCII)[0]
    prefix_path = f"{folder}/{subfolder}"
    return prefix_path if subfolder and exists(spark, prefix_path) else folder


def _number_lines(
    spark: SparkSession, folder: str, suffix: str, larger_than: int
) -> DataFrame:
    """Number the lines of files over ``larger_than`` bytes using per-block line counts.

    ``ending`` is the line break, or '' for a final line without one, as inferred from file size.
    """
    text_df = spark.read.options(**_file_lookup_options(suffix)).text(
        folder, lineSep="\n"
    )
    text_df = text_df.filter(F.col("_metadata.file_size") > larger_than)
    lines_df = text_df.select(
        _relative_path(spark, folder),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    blocks_df = lines_df.groupBy("path", "size", "block").agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
        F.max("read_order").alias("last_read"),
    )
    file_window = Window.partitionBy("path").orderBy("block")
    blocks_df = blocks_df.withColumns(
        {name: F.sum(name).over(file_window) for name in ("lines", "bytes")}
    )
    remaining_lines = F.col("last_read") - F.col("read_order")
    is_unterminated = (remaining_lines == 0) & (F.col("bytes") > F.col("size"))
    numbered_df = lookup_join(
        lines_df, blocks_df.drop("size"), ["path", "block"]
    ).select(
        "path",
        (F.col("lines") - remaining_lines).alias("line_no"),
        "line",
        F.when(is_unterminated, "").otherwise("\n").alias("ending"),
    )
    hidden_df = list_hidden_files(spark, folder, suffix)
    if hidden_df is None:
        return numbered_df
    return numbered_df.union(
        listing.lines_of(hidden_df.filter(F.col("size") > larger_than), folder)
    )


def _file_lookup_options(suffix: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": f"*{suffix}"}


def _relative_path(spark: SparkSession, folder: str) -> Column:
    prefix = re.sub(_SCHEME_AND_HOST, "", qualify_path(spark, folder)).rstrip("/") + "/"
    path = listing.percent_decode(
        F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST, "")
    )
    return listing.delivered_path(F.substr(path, F.lit(len(prefix) + 1)), folder).alias(
        "path"
    )
