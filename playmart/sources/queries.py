"""Queries over the raw source files in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import EXPORT_FILES, SONG_FILES
from playmart.sources import inventory
from playmart.sources.tables import read_table


def object_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw song files under each folder, before anything is loaded.

    Returns one row per folder, aggregated recursively: file count, number of files the exact load
    would read, total bytes and latest modification time.
    """
    files = read_table(spark, data_dir, SONG_FILES)
    return inventory.folder_totals(files.withColumn("size", F.octet_length("body")))


def object_search(
    spark: SparkSession, data_dir: str, text: str = "Clocks"
) -> DataFrame:
    """Find the raw song files that contain the given text, to trace a song back to its source.

    The search is literal and case-sensitive, and includes malformed files and all file extensions.
    """
    return inventory.find_files_containing(
        read_table(spark, data_dir, SONG_FILES), text
    )


def export_file_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a load keeps and drops from each CSV file.

    Returns one row per file with counts of lines, records after the header, records with missing
    fields, and plays. Line and record counts differ when quoted fields contain line breaks.
    """
    return inventory.csv_file_counts(read_table(spark, data_dir, EXPORT_FILES))
