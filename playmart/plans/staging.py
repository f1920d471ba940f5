"""Bulk loads of raw JSON into the two typed staging tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keys import highest_id, with_unique_id
from playmart.plans.steps import run_steps
from playmart.schemas import (
    DELIVERED_EVENTS,
    REJECTED_LOG_LINES,
    REJECTED_SONG_FILES,
    STAGED_SONG_FILES,
)
from playmart.session import side_by_side
from playmart.sinks.changes import Change, append, overwrite
from playmart.sinks.warehouse import Warehouse
from playmart.sources.files import read_lines
from playmart.sources.json_records import (
    LOG_KEYS,
    parse_log_lines,
    read_log_keys,
    read_songs,
)

_DATE_IN_FILE_NAME = r"(\d{4}-\d\d-\d\d)[^/]*$"


def stage_events(
    spark: SparkSession,
    log_source: str,
    json_paths: str | None = None,
    suffix: str = "",
) -> Change:
    """Stage the lines of all files ending in ``suffix`` and quarantine malformed lines.

    ``json_paths`` points to a positional mapping of log keys to columns; by default, each column
    is read from its camel-case key. A date in a file name becomes the ``file_date`` of that file's
    events. Pass the result to ``Warehouse.commit``, which writes both tables in one pass.
    """
    events = with_unique_id(
        _read_delivered_events(spark, log_source, json_paths, suffix), "event_id"
    )
    return overwrite(DELIVERED_EVENTS, events, rejects=REJECTED_LOG_LINES)


def stage_songs(spark: SparkSession, song_source: str, suffix: str = "") -> Change:
    """Stage all single-object JSON files ending in ``suffix`` and quarantine malformed files."""
    songs = with_unique_id(read_songs(spark, song_source, suffix), "stage_song_id")
    return overwrite(STAGED_SONG_FILES, songs, rejects=REJECTED_SONG_FILES)


def stage_events_and_songs(
    spark: SparkSession,
    log_source: str,
    song_source: str,
    json_paths: str | None = None,
    suffix: str = "",
) -> list[Change]:
    """Run ``stage_events`` and ``stage_songs``, listing the files of both sources concurrently."""
    events_task = partial(stage_events, spark, log_source, json_paths, suffix)
    return side_by_side(
        spark, [events_task, partial(stage_songs, spark, song_source, suffix)]
    )


def append_delivery(
    warehouse: Warehouse,
    log_source: str,
    song_source: str,
    delivery_id: str,
    json_paths: str | None = None,
    log_prefix: str = "",
    song_prefix: str = "",
) -> None:
    """Append the files matching the path prefixes to both staging tables in one commit.

    Existing rows are not rewritten, and new rows get higher ids. Malformed records are
    quarantined. The append is idempotent per ``delivery_id``, so a failed run is safe to retry.
    """

    def stage_delivery(_: Warehouse) -> list[Change]:
        events = _read_delivered_events(
            warehouse.spark, log_source, json_paths, prefix=log_prefix
        )
        songs = read_songs(warehouse.spark, song_source, prefix=song_prefix)
        feeds = [
            (DELIVERED_EVENTS, events, "event_id", REJECTED_LOG_LINES),
            (STAGED_SONG_FILES, songs, "stage_song_id", REJECTED_SONG_FILES),
        ]
        return [
            append(
                table,
                with_unique_id(
                    df, id_column, highest_id(warehouse.read(table), id_column)
                ),
                rejects_table,
            )
            for table, df, id_column, rejects_table in feeds
        ]

    run_steps(warehouse, f"delivery/{delivery_id}", {"staging": stage_delivery})


def _read_delivered_events(
    spark: SparkSession,
    source: str,
    json_paths: str | None,
    suffix: str = "",
    prefix: str = "",
) -> DataFrame:
    key_mapping = read_log_keys(spark, json_paths) if json_paths else LOG_KEYS
    parsed_df = parse_log_lines(read_lines(spark, source, suffix, prefix), key_mapping)
    file_date = F.regexp_extract("path", _DATE_IN_FILE_NAME, 1).try_cast("date")
    return parsed_df.withColumn("file_date", file_date)
