"""Queries that compute each model table and lookup from the staged data in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.model import dimensions, facts, matching, query_tables
from playmart.model.events import EVENT_ORDER
from playmart.operators.keys import highest_id
from playmart.operators.ordered import with_consecutive_id
from playmart.schemas import (
    EVENT_EXPORT,
    SONGPLAY_FIELDS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
    Table,
)
from playmart.sources.tables import is_warehouse, read_table


def songs_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension for the exact load, keeping the first record of each song.

    Later records neither overwrite values nor fill nulls, so redeliveries are idempotent.
    """
    return dimensions.get_first_song_records(read_table(spark, data_dir, STAGING_SONGS))


def artists_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension for the exact load, keeping the first record of each artist id.

    Artists that share a name are not merged, and unknown coordinates stay null.
    """
    return dimensions.get_first_artist_records(
        read_table(spark, data_dir, STAGING_SONGS)
    )


def users_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension for the exact load, with one row per user who played a song.

    Names and gender come from the first play and the level from the latest. Plays are ordered by
    event time, so late-arriving data cannot revert a subscription level.
    """
    return dimensions.build_users_from_plays(
        read_table(spark, data_dir, STAGING_EVENTS)
    )


def time_per_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time table for the exact load, with the UTC date parts of every play.

    Plays with the same timestamp are not deduplicated. Monday is weekday 0.
    """
    plays = facts.filter_loadable_plays(read_table(spark, data_dir, STAGING_EVENTS))
    time_df = dimensions.build_time_rows(plays, "monday", "event_id")
    return time_df.withColumnRenamed("event_id", "time_id")


def songplays_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for the exact load, with exactly one row per play.

    Song and artist ids come from an exact match on artist name, title and duration, with ties
    broken by the lowest song id. Both ids are null for unmatched plays.
    """
    song_records = read_table(spark, data_dir, STAGING_SONGS)
    catalog_index = facts.build_catalog_index(
        dimensions.get_first_song_records(song_records),
        dimensions.get_first_artist_records(song_records),
    )
    plays = facts.filter_loadable_plays(read_table(spark, data_dir, STAGING_EVENTS))
    return facts.resolve(plays, catalog_index).select("event_id", *SONGPLAY_FIELDS)


def songs_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the songs dimension for the staged load, dropping only exact duplicate rows.

    A song with conflicting records keeps one row per version; ``catalog_conflicts`` lists those.
    """
    return dimensions.get_song_versions(read_table(spark, data_dir, STAGING_SONGS))


def artists_one_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension for the staged load, with one whole record per artist.

    The record is selected by its column values, so a parallel bulk load produces a deterministic
    result.
    """
    song_records = read_table(spark, data_dir, STAGING_SONGS)
    return dimensions.deduplicate_artists_by_value(
        dimensions.extract_named_artists(song_records)
    )


def users_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension for the staged load from each user's latest event on any page.

    Includes users with no plays and the logged-out id ''.
    """
    return dimensions.get_latest_users(read_table(spark, data_dir, STAGING_EVENTS))


def time_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for the staged load, with UTC date parts per distinct timestamp.

    Includes events from all pages. Sunday is weekday 0.
    """
    return dimensions.build_distinct_time_rows(
        read_table(spark, data_dir, STAGING_EVENTS)
    )


def songplays_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table for the staged load, matching artist name and song title independently.

    This matches more plays than the exact rule, but a shared name or title fans a play out into
    several rows. Exact duplicate rows are dropped.
    """
    return facts.loose_songplays(
        read_table(spark, data_dir, STAGING_EVENTS),
        songs_distinct(spark, data_dir),
        artists_one_per_id(spark, data_dir),
    )


def songplay_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to new plays in event order, starting after the highest stored id.

    The ids are deterministic regardless of input partitioning.
    """
    plays = facts.filter_loadable_plays(read_table(spark, data_dir, STAGING_EVENTS))
    max_id = highest_id(read_table(spark, data_dir, SONGPLAYS), "songplay_id")
    plays_with_ids = with_consecutive_id(
        plays.select(*EVENT_ORDER), "songplay_id", EVENT_ORDER, max_id
    )
    return plays_with_ids.select(
        "event_id", "songplay_id", plays_with_ids["ts"].alias("start_time")
    )


def session_item_lookup(
    spark: SparkSession, data_dir: str, session_id: int = 338, item_in_session: int = 4
) -> DataFrame:
    """Return the artist, song and length played at one item of a session.

    If the export contains corrections for the item, the last row is used.
    """
    df = _read_query_table(spark, data_dir, query_tables.SONGS_PER_SESSION)
    return query_tables.get_song_by_session_item(df, session_id, item_in_session)


def user_session_playlist(
    spark: SparkSession, data_dir: str, user_id: int = 10, session_id: int = 182
) -> DataFrame:
    """Return the songs a user played in one session, in play order and with the user's name.

    If the export contains corrections for an item, the last row is used.
    """
    df = _read_query_table(spark, data_dir, query_tables.USER_SONGS_PER_SESSION)
    return query_tables.get_session_playlist(df, user_id, session_id)


def song_listeners(
    spark: SparkSession, data_dir: str, title: str = "Paper Clocks Of Velmora"
) -> DataFrame:
    """Return the users who played a song title.

    There is one row per user, ordered by id, with the name from their last play of that title.
    """
    df = _read_query_table(spark, data_dir, query_tables.USERS_PER_SONG)
    return query_tables.get_song_listeners(df, title)


def tolerant_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played tracks to songs by normalized names and a duration within two seconds.

    Case and extra spaces are ignored. Returns one row per distinct artist, title and length, with
    its play count, the closest song and the difference in duration.
    """
    return matching.find_tolerant_matches(
        read_table(spark, data_dir, STAGING_EVENTS),
        read_table(spark, data_dir, STAGING_SONGS),
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: artist ids linked by shared names, directly or transitively.

    Returns one row per id, with its group's minimum id and counts of distinct ids and names.
    """
    return matching.group_artists_by_shared_name(
        read_table(spark, data_dir, STAGING_SONGS)
    )


def _read_query_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a query table from a warehouse, or build it from the export in a dump directory."""
    if is_warehouse(spark, data_dir):
        return read_table(spark, data_dir, table)
    return query_tables.build_query_table(
        read_table(spark, data_dir, EVENT_EXPORT), table
    )
