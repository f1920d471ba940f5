"""Build the fact table by resolving plays to song and artist ids.

The log has an artist name, title and length but no ids. An *index* maps that join key to at most
one pair of ids, so joining to it never changes the number of plays.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model.dimensions import LOAD_ORDER
from playmart.model.events import plays
from playmart.operators.dedup import keep_first
from playmart.operators.joins import semi_join, lookup_join, unknown_to
from playmart.operators.rows import find_incomplete_rows, all_not_null
from playmart.schemas import SONGPLAY_FIELDS
from playmart.scratch import materialize

LOOKUP_KEY = ("artist", "song", "length")
ID_COLUMNS = ("song_id", "artist_id")

# Songs by artists with more aliases than this are not expanded into one row per alias.
MAX_EXPANDED_ALIASES = 16

_CATALOG_TO_LOG_COLUMNS = {
    "artist_name": "artist",
    "name": "artist",
    "title": "song",
    "duration": "length",
}


class SongIndex(NamedTuple):
    """An expanded index for most artists, plus alias and song tables for those with many aliases."""

    spelled_out: DataFrame
    aliases: DataFrame
    aliased_songs: DataFrame


def filter_loadable_plays(events: DataFrame) -> DataFrame:
    """Return the plays that the exact load accepts: those with a timestamp and a user id."""
    return plays(events, "ts", "user_id")


def find_incomplete_plays(events: DataFrame) -> DataFrame:
    """Return plays missing a field required by the fact or users table, with the ``reason``."""
    return find_incomplete_rows(plays(events), "ts", "user_id", "last_name")


def extract_catalog_entries(records: DataFrame) -> DataFrame:
    """Return song records that have both ids, renaming the join key columns to match the log."""
    return records.filter(all_not_null(*ID_COLUMNS)).withColumnsRenamed(
        _CATALOG_TO_LOG_COLUMNS
    )


def build_catalog_index(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Index a catalog that has one row per artist, keeping the lowest song id per join key."""
    entries = lookup_join(
        _select_song_keys(songs), _select_artist_names(artists), ["artist_id"], "inner"
    )
    return keep_first(
        entries.filter(all_not_null(*LOOKUP_KEY)), LOOKUP_KEY, ID_COLUMNS, ID_COLUMNS
    )


def build_alias_aware_index(songs: DataFrame, artists: DataFrame) -> SongIndex:
    """Index a catalog whose artists may have many aliases, keeping the row count linear in its size.

    Joining every song to every alias would cause quadratic fan-out for ids like 'various artists'.
    """
    names = _select_artist_names(artists).dropna().distinct()
    skewed_artists = (
        names.groupBy("artist_id").count().filter(F.col("count") > MAX_EXPANDED_ALIASES)
    )
    if skewed_artists.isEmpty():
        return SongIndex(
            build_catalog_index(songs, names),
            names.limit(0),
            _select_song_keys(songs).limit(0),
        )
    skewed_artist_songs = semi_join(
        _select_song_keys(songs), skewed_artists, ["artist_id"]
    )
    return SongIndex(
        build_catalog_index(songs, unknown_to(names, skewed_artists, ["artist_id"])),
        semi_join(names, skewed_artists, ["artist_id"]),
        keep_first(skewed_artist_songs, ["artist_id", "song", "length"], ["song_id"]),
    )


def build_played_track_index(play_events: DataFrame, index: SongIndex) -> DataFrame:
    """Build one index covering ``play_events``, resolving aliases to artists and then to songs."""
    if index.aliases.isEmpty():
        return index.spelled_out
    tracks = play_events.select(*LOOKUP_KEY).distinct()
    artist_tracks = lookup_join(tracks, index.aliases, ["artist"], "inner")
    alias_matches = lookup_join(
        artist_tracks, index.aliased_songs, ["artist_id", "song", "length"], "inner"
    )
    direct_matches = lookup_join(index.spelled_out, tracks, LOOKUP_KEY, "left_semi")
    return keep_first(
        direct_matches.unionByName(alias_matches), LOOKUP_KEY, ID_COLUMNS, ID_COLUMNS
    )


def build_record_index(records: DataFrame) -> DataFrame:
    """Index staged song records using their own artist name, keeping the first per join key."""
    entries = extract_catalog_entries(records).filter(all_not_null(*LOOKUP_KEY))
    return keep_first(entries, LOOKUP_KEY, LOAD_ORDER, ID_COLUMNS)


def resolve(
    play_events: DataFrame, index: DataFrame, measure_index: bool = True
) -> DataFrame:
    """Add ``start_time``, ``song_id`` and ``artist_id`` to each play; unmatched plays get null ids.

    Spark overestimates the size of an index produced by a join and would shuffle all plays.
    Materializing the index gives it accurate size statistics, so it is broadcast if it is under the
    session's threshold. Disable ``measure_index`` if the index is already materialized.
    """
    if measure_index:
        index = materialize(index, "song-index")
    return lookup_join(play_events, index, LOOKUP_KEY).withColumn(
        "start_time", F.col("ts")
    )


def loose_songplays(
    events: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Join plays to artists by name and to songs by title, and return the distinct rows.

    The two joins are independent and ignore the length, so one play can produce multiple rows.
    """
    names = _select_artist_names(artists).distinct()
    titles = _select_song_keys(songs).select("song", "song_id").distinct()
    matched = lookup_join(plays(events, "ts", "session_id"), names, ["artist"])
    matched = lookup_join(matched, titles, ["song"])
    return (
        matched.withColumnRenamed("ts", "start_time")
        .select(*SONGPLAY_FIELDS)
        .distinct()
    )


def _select_song_keys(songs: DataFrame) -> DataFrame:
    return songs.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS).select(
        "song", "length", *ID_COLUMNS
    )


def _select_artist_names(artists: DataFrame) -> DataFrame:
    return artists.withColumnsRenamed(_CATALOG_TO_LOG_COLUMNS).select(
        "artist", "artist_id"
    )
