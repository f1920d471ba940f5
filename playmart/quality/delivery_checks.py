"""Checks for silent data quality problems in deliveries that load without errors."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.model.events import days_late
from playmart.operators.joins import lookup_join
from playmart.operators.rows import evaluate_once, all_not_null, union_by_name
from playmart.sources.json_records import (
    LOG_KEYS,
    NOT_OBJECT,
    SONG_KEYS,
    is_blank,
    parse_log_lines,
    parse_song_files,
)


def find_unmapped_keys(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Find top-level JSON keys not mapped to a column, and the known key each one ``resembles``.

    Loads ignore unmapped keys, so a field that is renamed upstream silently becomes null.
    """
    feeds = {
        "log": _count_unmapped_keys(log_lines, "line", LOG_KEYS, parse_log_lines),
        "song": _count_unmapped_keys(song_files, "body", SONG_KEYS, parse_song_files),
    }
    return union_by_name(
        df.select(F.lit(feed).alias("feed"), "*") for feed, df in feeds.items()
    )


def find_overlapping_files(log_lines: DataFrame) -> DataFrame:
    """Find log files that duplicate lines of an earlier file (by path), such as partial uploads.

    ``first_seen_in`` is the earliest of those files. Lines are shuffled as SHA-256 digests.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    line_counts = (
        log_lines.filter(~is_blank(F.col("line"))).groupBy(digest, "path").count()
    )
    first_paths = line_counts.groupBy("digest").agg(F.min("path").alias("origin"))
    is_duplicate = F.col("origin") < F.col("path")
    return (
        lookup_join(line_counts, first_paths, ["digest"], "inner")
        .groupBy("path")
        .agg(
            F.sum("count").alias("lines"),
            F.sum(F.when(is_duplicate, F.col("count"))).alias("repeated_lines"),
            F.min("origin").alias("first_seen_in"),
        )
        .filter(all_not_null("repeated_lines"))
    )


def check_daily_volumes(
    events: DataFrame, lookback_days: int = 7, tolerance: float = 2
) -> DataFrame:
    """Compare each day's row count with the median delivery of the previous ``lookback_days``.

    A day is 'low' or 'high' if it deviates by more than a factor of ``tolerance``, and
    'no_baseline' if the lookback window has no deliveries. Every empty day between two
    deliveries is 'missing', however long the outage.
    """
    daily_counts = (
        events.filter(all_not_null("file_date"))
        .groupBy("file_date")
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(days_late() > 0).alias("late_rows"),
        )
    )
    # This unpartitioned window holds only one row per delivery day.
    range_end = F.lead(F.date_sub("file_date", 1)).over(Window.orderBy("file_date"))
    date_ranges = daily_counts.select(
        F.sequence("file_date", F.coalesce(range_end, "file_date")).alias("days")
    )
    calendar = date_ranges.select(F.explode("days").alias("file_date"))
    row_count = F.col("delivered_rows")
    baseline = F.col("usual_rows")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count * tolerance < baseline, "low")
        .when(row_count > baseline * tolerance, "high")
        .otherwise("ok")
    )
    baselines = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("file_date", "age").alias("file_date"))
        .agg(F.median(row_count).alias("usual_rows"))
    )
    gap_filled_counts = calendar.join(daily_counts, "file_date", "left").fillna(0)
    return gap_filled_counts.join(baselines, "file_date", "left").withColumn(
        "status", status
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile any DataFrame in a single scan, returning one row per column.

    Reports null counts for all columns, empty and space-padded counts and maximum byte length for
    strings, and min and max for numeric columns.
    """

    def profile_column(name: str, data_type: str) -> Column:
        is_text = data_type == "string"
        text = F.col(name) if is_text else F.lit(None).cast("string")
        is_number = data_type.startswith(
            ("int", "bigint", "float", "double", "decimal")
        )
        number = (F.col(name) if is_number else F.lit(None)).cast("double")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            F.count_if(text == "").alias("empty_rows"),
            F.count_if(text != F.trim(text)).alias("padded_rows"),
            F.max(F.octet_length(text)).alias("max_bytes"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )

    profiles = F.array(
        *(profile_column(name, data_type) for name, data_type in df.dtypes)
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _count_unmapped_keys(
    records: DataFrame,
    json_column: str,
    key_mapping: Mapping[str, str],
    parse: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    known_keys = list(key_mapping.values())
    unmapped_keys = F.array_except(F.json_object_keys(json_column), F.lit(known_keys))
    candidate_df = records.withColumn("unread", evaluate_once(unmapped_keys)).filter(
        F.size("unread") > 0
    )
    normalized_key = F.lower(F.translate("json_key", "_- ", ""))
    similar_keys = (
        F.when(normalized_key == key.replace("_", "").lower(), key)
        for key in known_keys
    )
    return (
        parse(candidate_df)
        .filter(~F.col("reason").eqNullSafe(NOT_OBJECT))
        .select("path", F.explode("unread").alias("json_key"))
        .groupBy("json_key")
        .agg(F.count("*").alias("records"), F.min("path").alias("first_path"))
        .withColumn("resembles", F.coalesce(*similar_keys))
    )
