"""Build the four star schema dimensions for the exact load and the staged load.

The exact load builds users and time from plays only and keeps the first record per song and artist.
The staged load builds them from all events and keeps whole records, regardless of load order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import FirstWeekday, calendar_parts
from playmart.model.events import EVENT_ORDER, plays
from playmart.operators.dedup import first_and_last, keep_first, keep_last
from playmart.operators.rows import all_not_null, union_by_name
from playmart.schemas import ARTISTS, SONGS, USERS

LOAD_ORDER = ("stage_song_id",)

_USER_IDENTITY = ("first_name", "last_name", "gender")
_USER_DETAILS = (*_USER_IDENTITY, "level")
_SONG_DETAILS = ("title", "artist_id", "year", "duration")
_ARTIST_DETAILS = ("name", "location", "latitude", "longitude")


def get_first_song_records(
    records: DataFrame, order_by: Sequence[str] = LOAD_ORDER, *extra_cols: str
) -> DataFrame:
    """Return the first record per song id, with that record's ``extra_cols`` appended."""
    return keep_first(
        records.filter(all_not_null("song_id")),
        SONGS.key,
        order_by,
        [*_SONG_DETAILS, *extra_cols],
    )


def get_song_versions(records: DataFrame) -> DataFrame:
    """Return distinct songs with all required fields; conflicting records for an id are all kept."""
    valid_records = records.filter(all_not_null("song_id", "title", "artist_id"))
    return valid_records.select(*SONGS.columns).distinct()


def get_first_artist_records(
    records: DataFrame, order_by: Sequence[str] = LOAD_ORDER, *extra_cols: str
) -> DataFrame:
    """Return one row per artist id, from its first song record; see ``get_first_song_records``."""
    return keep_first(
        _extract_artists(records),
        ARTISTS.key,
        order_by,
        [*_ARTIST_DETAILS, *extra_cols],
    )


def extract_named_artists(records: DataFrame) -> DataFrame:
    """Extract the artist from each song record that has both an artist id and a name."""
    return (
        _extract_artists(records).filter(all_not_null("name")).select(*ARTISTS.columns)
    )


def deduplicate_artists_by_value(artists: DataFrame) -> DataFrame:
    """Keep one whole row per artist id, ranked by value so the result is independent of load order."""
    return keep_last(artists, ARTISTS.key, _ARTIST_DETAILS, _ARTIST_DETAILS)


def get_current_artists(artists: DataFrame) -> DataFrame:
    """Return the most recently inserted row per artist, without the surrogate key."""
    return keep_last(artists, ARTISTS.key, ["artist_key"], _ARTIST_DETAILS)


def _extract_artists(records: DataFrame) -> DataFrame:
    renamed = records.withColumnsRenamed(
        {f"artist_{name}": name for name in _ARTIST_DETAILS}
    )
    return renamed.filter(all_not_null("artist_id"))


def build_user_spans(events: DataFrame) -> DataFrame:
    """Return each user's name and gender from their first play and level from their last play.

    The sort keys of both plays are kept, so spans from separate batches can be merged in any order.
    """
    return first_and_last(
        _filter_user_plays(events),
        USERS.key,
        EVENT_ORDER,
        first=[
            *_USER_IDENTITY,
            *(F.col(name).alias(f"first_{name}") for name in EVENT_ORDER),
        ],
        last=["level", *(F.col(name).alias(f"last_{name}") for name in EVENT_ORDER)],
    )


def combine_user_spans(*spans: DataFrame) -> DataFrame:
    """Merge spans into one per user. A row with null sort keys is treated as older than any play."""
    first_keys, last_keys = (
        [f"{prefix}_{name}" for name in EVENT_ORDER] for prefix in ("first", "last")
    )
    merged_spans = (
        union_by_name(spans)
        .groupBy(*USERS.key)
        .agg(
            F.min(F.struct(*first_keys, *_USER_IDENTITY)).alias("first"),
            F.max(F.struct(*last_keys, "level")).alias("last"),
        )
    )
    return merged_spans.select(*USERS.key, "first.*", "last.*")


def build_users_from_plays(events: DataFrame) -> DataFrame:
    """Build users with the name and gender from their first play and the level from their last."""
    return build_user_spans(events).select(*USERS.columns)


def upsert_users(existing_users: DataFrame, events: DataFrame) -> DataFrame:
    """Insert new users from incoming plays, and update only the level of ``existing_users``."""
    history = union_by_name(
        [
            existing_users,
            _filter_user_plays(events).select(*USERS.columns, *EVENT_ORDER),
        ]
    )
    return first_and_last(
        history, USERS.key, EVENT_ORDER, first=_USER_IDENTITY, last=["level"]
    )


def get_user_versions(events: DataFrame) -> DataFrame:
    """Return each distinct user version across all pages, with the sort keys of its latest event."""
    return keep_last(
        events.filter(all_not_null("user_id")),
        [*USERS.columns],
        EVENT_ORDER,
        EVENT_ORDER,
    )


def get_latest_users(events: DataFrame) -> DataFrame:
    """Return the latest whole record per user across all pages, including the logged-out id ''."""
    return keep_last(
        events.filter(all_not_null("user_id")), USERS.key, EVENT_ORDER, _USER_DETAILS
    )


def get_current_users(users: DataFrame) -> DataFrame:
    """Return the most recently inserted row per user, without the surrogate key."""
    return keep_last(users, USERS.key, ["user_key"], _USER_DETAILS)


def _filter_user_plays(events: DataFrame) -> DataFrame:
    return plays(events, "ts", "user_id", "last_name")


def build_time_rows(
    events: DataFrame, first_weekday: FirstWeekday, *extra_cols: str
) -> DataFrame:
    """Return ``extra_cols`` followed by each event's timestamp and its calendar parts."""
    ts = F.col("ts")
    return events.select(
        *extra_cols, ts.alias("start_time"), *calendar_parts(ts, first_weekday)
    )


def build_distinct_time_rows(events: DataFrame) -> DataFrame:
    """Build one time dimension row per distinct event timestamp, with Sunday as weekday 0."""
    return build_time_rows(
        events.select("ts").filter(all_not_null("ts")).distinct(), "sunday"
    )
