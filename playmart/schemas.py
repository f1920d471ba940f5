"""Explicit schemas for the staging, star schema and quarantine tables. Nothing is inferred."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple


class Partitioning(NamedTuple):
    """Partition spec: one ``name=value`` directory per value of an integer SQL ``expression``."""

    name: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    ``key`` identifies a row for upserts. ``partition_by`` partitions the table so a job can read or
    overwrite individual partitions. ``sort_by`` sorts rows across and within files so filters on
    its leading columns can skip files. An upserted row matching the SQL condition ``deleted_if``
    is a tombstone that deletes its key. ``compression`` overrides the session's Parquet codec.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    deleted_if: str | None = None
    compression: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )

    def with_id(self, name: str) -> Table:
        """Return a copy with a surrogate key as the first column."""
        return replace(self, columns={name: "bigint", **self.columns})

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with the given columns appended."""
        return replace(self, columns={**self.columns, **columns})


def by_day(millis_column: str) -> Partitioning:
    """Partition by the UTC day of an epoch-milliseconds column."""
    return Partitioning(
        "epoch_day",
        f"{millis_column} div 86400000 - int({millis_column} % 86400000 < 0)",
    )


def by_month(millis_column: str) -> Partitioning:
    """Partition by UTC month, encoded as a yyyyMM integer such as 202411."""
    date_expr = (
        f"date_from_unix_date(try_cast({by_day(millis_column).expression} AS int))"
    )
    return Partitioning("year_month", f"100 * year({date_expr}) + month({date_expr})")


SECONDS = "decimal(10,5)"
TOTAL_SECONDS = "decimal(20,5)"

EVENT_FIELDS = {
    "artist": "string",
    "auth": "string",
    "first_name": "string",
    "gender": "string",
    "item_in_session": "int",
    "last_name": "string",
    "length": SECONDS,
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "session_id": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "user_agent": "string",
    "user_id": "string",
}
SONG_FIELDS = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": SECONDS,
    "year": "int",
}
EXPORT_FIELDS = {name: "string" for name in EVENT_FIELDS if name != "user_agent"}


def source_name(column: str) -> str:
    """Convert a column name to the camelCase form used by the activity log and its CSV export."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


# Staging tables: source records, typed but otherwise unchanged.
STAGING_EVENTS = Table("staging_events", EVENT_FIELDS).with_id("event_id")
DELIVERED_EVENTS = STAGING_EVENTS.with_columns(file_date="date")
STAGING_SONGS = Table("staging_songs", SONG_FIELDS).with_id("stage_song_id")
STAGED_SONG_FILES = Table("staging_songs", {"path": "string", **SONG_FIELDS}).with_id(
    "stage_song_id"
)
EVENT_EXPORT = Table("event_export", EXPORT_FIELDS).with_id("row_id")

# Raw file contents stored as Parquet, one row per line or per file.
LOG_LINES = Table(
    "log_lines", {"path": "string", "line_no": "bigint", "line": "string"}
)
SONG_FILES = Table(
    "song_files", {"path": "string", "modified_at": "timestamp", "body": "string"}
)
EXPORT_FILES = Table("export_files", {"path": "string", "body": "string"})
LOG_JSON_PATHS = Table("log_json_paths", {"ordinal": "bigint", "json_path": "string"})

# Star schema: fact and dimension tables.
SONGPLAY_FIELDS = {
    "start_time": "bigint",
    "user_id": "string",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}
# The fact table is partitioned by month, so a filter on start_time skips other months' files.
SONGPLAYS = Table(
    "songplays",
    SONGPLAY_FIELDS,
    key=("songplay_id",),
    partition_by=by_month("start_time"),
).with_id("songplay_id")
USERS = Table(
    "users",
    dict.fromkeys(["user_id", "first_name", "last_name", "gender", "level"], "string"),
    key=("user_id",),
)
SONGS = Table(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": SECONDS,
    },
    key=("song_id",),
)
ARTISTS = Table(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
)
TIME = Table(
    "time",
    {
        "start_time": "bigint",
        **dict.fromkeys(["hour", "day", "week", "month", "year", "weekday"], "int"),
    },
    key=("start_time",),
)

# Until they are deduplicated, these dimensions have a surrogate key that increases in insert order.
KEYED_USERS = USERS.with_id("user_key")
KEYED_ARTISTS = ARTISTS.with_id("artist_key")

# When loaded from files, these dimensions record each row's source file path.
SONGS_WITH_PATH = SONGS.with_columns(path="string")
ARTISTS_WITH_PATH = KEYED_ARTISTS.with_columns(path="string")

DIMENSIONS = (KEYED_USERS, SONGS, KEYED_ARTISTS, TIME)
STAR = (SONGPLAYS, *DIMENSIONS)
WAREHOUSE_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR)

# Quarantine tables: records rejected during a load, with the rejection reason.
_RAW_REJECT = {"path": "string", "reason": "string", "raw_text": "string"}
REJECTED_LOG_LINES = Table("rejected_log_lines", _RAW_REJECT)
REJECTED_SONG_FILES = Table("rejected_song_files", _RAW_REJECT)
REJECTED_CSV_RECORDS = Table(
    "rejected_csv_records", {**_RAW_REJECT, "position": "bigint"}
)
REJECTED_EVENTS = Table(
    "rejected_events", {**STAGING_EVENTS.columns, "reason": "string"}
)
REJECTED_SONGS = Table("rejected_songs", {**STAGING_SONGS.columns, "reason": "string"})
QUARANTINE = (
    REJECTED_LOG_LINES,
    REJECTED_SONG_FILES,
    REJECTED_CSV_RECORDS,
    REJECTED_EVENTS,
    REJECTED_SONGS,
)
