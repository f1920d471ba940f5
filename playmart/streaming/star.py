"""Streaming loads of the star schema and the query tables, from staged rows or raw files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.calendar import FirstWeekday
from playmart.model import dimensions, facts, query_tables
from playmart.model.events import plays
from playmart.model.query_tables import QUERY_TABLES, REJECTED_EXPORT_ROWS
from playmart.operators.keys import with_unique_id
from playmart.operators.rows import all_not_null
from playmart.plans.append_load import upsert_catalog_by_path, new_catalog_rows
from playmart.plans.songplays import new_songplays
from playmart.schemas import (
    REJECTED_EVENTS,
    REJECTED_LOG_LINES,
    REJECTED_SONG_FILES,
    TIME,
    USERS,
)
from playmart.sinks.changes import Change, append, upsert
from playmart.sinks.warehouse import Warehouse
from playmart.sources.json_records import parse_log_lines, parse_song_files
from playmart.streaming.runner import start_json_stream, start_stream

# Users with the timestamp and event ID of their first and last play, used to order late plays.
USER_SPANS = USERS.with_columns(
    first_ts="bigint", first_event_id="bigint", last_ts="bigint", last_event_id="bigint"
)


def load_plays(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    first_weekday: FirstWeekday = "sunday",
) -> StreamingQuery:
    """Append plays and time dimension rows and upsert users, looking up songs in the catalog.

    Each batch reads the current catalog snapshot. Unmatched plays can be backfilled later with
    ``plans.songplays.rematch``.
    """
    build_changes = partial(_build_play_changes, warehouse, first_weekday)
    return start_stream(
        "plays", plays(events), warehouse, build_changes, interval, cache=True
    )


def load_log_files(
    folder: str,
    warehouse: Warehouse,
    interval: str | None = None,
    first_weekday: FirstWeekday = "monday",
) -> StreamingQuery:
    """Continue the exact load incrementally with the plays from each new ``.json`` log file."""

    def build_changes(lines: DataFrame) -> list[Change]:
        events = with_unique_id(lines.filter(~all_not_null("reason")), "event_id")
        return [
            *_build_play_changes(warehouse, first_weekday, plays(events)),
            append(REJECTED_LOG_LINES, lines.filter(all_not_null("reason"))),
        ]

    return start_json_stream(
        "plays_from_files",
        folder,
        warehouse,
        parse_log_lines,
        build_changes,
        interval,
        by_line=True,
    )


def load_users(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain only the users table, starting from an empty table.

    Spark's state store holds one span per user and emits the spans updated by each batch, so the
    target table is never read.
    """
    return start_stream(
        "users",
        dimensions.build_user_spans(events),
        warehouse,
        lambda updated_spans: [upsert(USER_SPANS, updated_spans)],
        interval,
        stateful=True,
    )


def load_catalog(
    records: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Insert new songs and artists from incoming records, keeping the first record for each ID."""
    build_changes = partial(new_catalog_rows, warehouse)
    return start_stream("catalog", records, warehouse, build_changes, interval)


def load_song_files(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Continue the exact load incrementally with the song and artist from each new ``.json`` file.

    As in that load, the record whose path sorts first is kept, so arrival order does not matter.
    """

    def build_changes(files: DataFrame) -> list[Change]:
        records = with_unique_id(files.filter(~all_not_null("reason")), "stage_song_id")
        return [
            *upsert_catalog_by_path(warehouse, records),
            append(REJECTED_SONG_FILES, files.filter(all_not_null("reason"))),
        ]

    name = "catalog_from_files"
    parse = parse_song_files
    return start_json_stream(
        name, folder, warehouse, parse, build_changes, interval, by_line=False
    )


def load_query_tables(
    export: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming export rows into the three query tables, using last-write-wins per key."""

    def build_changes(batch: DataFrame) -> list[Change]:
        return [
            *(
                upsert(table, query_tables.build_query_table(batch, table))
                for table in QUERY_TABLES
            ),
            append(REJECTED_EXPORT_ROWS, query_tables.get_rejected_rows(batch)),
        ]

    exported_plays = query_tables.filter_exported_plays(export).select(
        "row_id", *query_tables.COLUMN_TYPES
    )
    return start_stream(
        "query_tables", exported_plays, warehouse, build_changes, interval, cache=True
    )


def _build_play_changes(
    warehouse: Warehouse, first_weekday: FirstWeekday, played: DataFrame
) -> list[Change]:
    stored_spans = warehouse.read(USER_SPANS, only=played.select(*USERS.key))
    merged_spans = dimensions.combine_user_spans(
        stored_spans, dimensions.build_user_spans(played)
    )
    return [
        new_songplays(warehouse, played),
        append(
            TIME,
            dimensions.build_time_rows(
                facts.filter_loadable_plays(played), first_weekday
            ),
        ),
        upsert(USER_SPANS, merged_spans),
        append(REJECTED_EVENTS, facts.find_incomplete_plays(played)),
    ]
