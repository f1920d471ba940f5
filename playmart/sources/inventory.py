"""Inspect and profile source files before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.sources.csv_records import count_records
from playmart.sources.listing import list_files, with_bodies


def files_by_prefix(
    spark: SparkSession, root: str, prefixes: Sequence[str]
) -> DataFrame:
    """List files under ``root``, with one row per ``prefix`` and ``path`` that starts with it.

    Prefixes are literal and may end partway through a name. Each row includes ``size_bytes`` and
    the raw ``body``, which is read only if that column is used.
    """
    return (
        with_bodies(list_files(spark, root, prefixes), root)
        .withColumn(
            "prefix", F.explode(F.lit(sorted(set(prefixes))).cast("array<string>"))
        )
        .filter(F.col("path").startswith(F.col("prefix")))
        .select("prefix", "path", F.col("size").alias("size_bytes"), "body")
    )


def folder_totals(files_df: DataFrame) -> DataFrame:
    """Aggregate file count, JSON file count, size and last modified time per folder recursively."""
    depth = F.size(F.split("path", "/")) - 1
    exploded_df = files_df.filter(depth > 0).select(
        F.explode(F.sequence(F.lit(1), depth)).alias("depth"),
        "path",
        "modified_at",
        "size",
    )
    folder = F.expr("concat(substring_index(path, '/', depth), '/')")
    return exploded_df.groupBy(folder.alias("folder")).agg(
        F.count("*").alias("files"),
        F.count_if(F.col("path").endswith(".json")).alias("json_files"),
        F.sum("size").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def find_files_containing(files_df: DataFrame, text: str) -> DataFrame:
    """Return files whose raw body contains ``text`` (case-sensitive; escapes are not decoded)."""
    return files_df.filter(F.col("body").contains(text)).select("path", "body")


def csv_file_counts(files_df: DataFrame) -> DataFrame:
    """Count lines, records, short records and plays per CSV file to preview what a load keeps."""
    body = F.col("body")
    newline_count = F.octet_length(body) - F.octet_length(F.replace(body, F.lit("\n")))
    unterminated_count = ((body != "") & ~body.endswith("\n")).cast("bigint")
    line_count = (newline_count + unterminated_count).alias("lines")
    return count_records(files_df).select(
        "path", line_count, "records", "short_records", "plays"
    )
