"""Entry points that run each report against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.reports import estimates, listeners, sessions, star, trends
from playmart.schemas import (
    KEYED_ARTISTS,
    KEYED_USERS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
)
from playmart.scratch import scratch_folder
from playmart.sinks.changes import append
from playmart.sinks.warehouse import Warehouse
from playmart.sources.tables import read_table


def played_song_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct song ids in the fact table in ascending order.

    A trailing null row indicates that some plays did not match a song in the catalog.
    """
    return star.played_song_ids(read_table(spark, data_dir, SONGPLAYS))


def plays_by_location_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per location and subscription level, to show where paying listeners are.

    Rows are sorted by level, descending. Groups with a null level are listed with a count of 0.
    """
    return star.plays_by_location_level(read_table(spark, data_dir, SONGPLAYS))


def song_drilldown(
    spark: SparkSession, data_dir: str, song_id: str = "SOJWVWMY7E5D0C052F"
) -> DataFrame:
    """Show every play of one song, enriched with details of the song and the play's artist.

    Duplicate dimension rows do not cause join fan-out, and missing ones do not drop plays.
    """
    tables = (
        read_table(spark, data_dir, table)
        for table in (SONGPLAYS, SONGS, KEYED_ARTISTS)
    )
    return star.get_song_plays(*tables, song_id)


def song_lookup(
    spark: SparkSession,
    data_dir: str,
    song_ids: str = "SOJWVWMY7E5D0C052F,SOKJFWWY7E5D0C014C",
) -> DataFrame:
    """Look up songs in the stored catalog by id, whether or not they were ever played.

    ``song_ids`` is comma-separated. All rows for a song are returned, even if they conflict.
    """
    return star.songs_by_id(read_table(spark, data_dir, SONGS), song_ids.split(","))


def subscriber_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show end-of-day free and paid user counts, with new users, upgrades and downgrades.

    An inactive user's last level is carried forward indefinitely. Changes are computed between
    consecutive end-of-day levels, so a change reverted on the same day is not counted.
    """
    return listeners.daily_subscriber_counts(_read_events(spark, data_dir))


def artist_overview(
    spark: SparkSession, data_dir: str, artist_id: str | None = None
) -> DataFrame:
    """Show each artist's details with their number of songs, plays and listeners.

    Pass ``artist_id`` to look up a single artist.
    """
    tables = (
        read_table(spark, data_dir, table)
        for table in (KEYED_ARTISTS, SONGS, SONGPLAYS)
    )
    overview = star.artist_overview(*tables)
    return (
        overview
        if artist_id is None
        else overview.filter(overview["artist_id"] == artist_id)
    )


def users_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the first rows of the users dimension in insertion order."""
    return (
        read_table(spark, data_dir, KEYED_USERS)
        .orderBy("user_key", "user_id")
        .limit(rows)
    )


def time_preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Preview the earliest rows of the time dimension."""
    return read_table(spark, data_dir, TIME).orderBy("start_time").limit(rows)


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most played artists in each listener location.

    The share is relative to the location's plays that have an artist id. Ties go to the lower id.
    """
    return star.top_artists_by_location(
        read_table(spark, data_dir, SONGPLAYS),
        read_table(spark, data_dir, KEYED_ARTISTS),
    )


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by weekday, hour, gender and level.

    Plays with no matching time or user dimension row are grouped under null, so the total
    reconciles with the fact table.
    """
    tables = (
        read_table(spark, data_dir, table) for table in (SONGPLAYS, TIME, KEYED_USERS)
    )
    return star.plays_by_weekday_hour(*tables)


def catalog_reach_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how much of the stored catalog has been played, per release decade.

    Songs whose year is unknown are counted under a null decade.
    """
    return star.reach_by_decade(
        read_table(spark, data_dir, SONGS), read_table(spark, data_dir, SONGPLAYS)
    )


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten songs that co-occur in the most sessions with each catalog-matched song.

    The overlap is the Jaccard similarity of the two songs' sessions, which discounts popular songs.
    """
    return star.top_cooccurring_songs(read_table(spark, data_dir, SONGPLAYS))


def top_songs_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most played tracks of each week, including tracks missing from the catalog.

    Weeks start on Monday, UTC. Each row includes the listener count and the previous week's rank.
    """
    return trends.weekly_chart(_read_events(spark, data_dir))


def plays_calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up plays, paid plays, listeners and seconds by UTC day, month, year and overall.

    Listeners are a distinct count per period, so unlike the other metrics they are not additive.
    """
    return trends.calendar_totals(_read_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, daily, 7-day and 28-day active listeners for every day with plays.

    The counts are exact, and each rolling window ends on the row's UTC day.
    """
    return trends.active_users(_read_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show weekly retention for listener cohorts defined by the week of their first play.

    A listener who returns after inactive weeks is counted again.
    """
    return trends.cohort_retention(_read_events(spark, data_dir))


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening in one row: totals, tracks, time range and top artist.

    Logged-out plays have no user and are excluded.
    """
    return listeners.listening_profiles(_read_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each user's subscription level history, which the users table overwrites.

    Returns one SCD Type 2 row per period. Each ends when the next begins; the last is open-ended.
    """
    return listeners.level_history(_read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track free listeners through the offer, upgrade submission and first paid play.

    Returns one row per user with a free play, with the time each stage was first reached.
    """
    return listeners.upgrade_funnel(_read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session in one row: time range, plays, users, and entry and exit pages.

    Session items are numbered sequentially, so missing and duplicate items are also counted.
    """
    return sessions.session_summaries(_read_events(spark, data_dir))


def logged_out_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each logged-out event to a signed-in user from the same session.

    The closest preceding user takes priority over the next one; ``basis`` records which was used.
    """
    return sessions.attribute_logged_out(_read_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute track-to-track transition counts and probabilities within sessions.

    Non-play events between two plays do not break the sequence, and duplicate items count once.
    """
    return sessions.song_transitions(_read_events(spark, data_dir))


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by incoming transitions from other artists within sessions.

    The score is a weighted PageRank after twenty iterations, and all scores sum to 1.
    """
    return sessions.artist_page_rank(_read_events(spark, data_dir))


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users, sessions, timestamps, songs and artists in the staging tables.

    This takes one scan and shuffles no keys, so it suits loads too large for an exact check.
    """
    song_records = read_table(spark, data_dir, STAGING_SONGS)
    return estimates.estimate_key_counts(_read_events(spark, data_dir), song_records)


def approx_listeners_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each location's distinct listeners per day, week and month.

    A small HLL sketch is stored per day and location, and all periods are rolled up from these.
    """
    warehouse = Warehouse(spark, scratch_folder(spark, "sketches"))
    daily_sketches = estimates.daily_listeners(_read_events(spark, data_dir))
    warehouse.commit(append(estimates.DAILY_LISTENERS, daily_sketches))
    return estimates.estimate_listeners_by_period(
        warehouse.read(estimates.DAILY_LISTENERS)
    )


def approx_play_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of play length per month and level.

    Each estimate is an observed value, with no interpolation.
    """
    return estimates.estimate_length_quantiles(_read_events(spark, data_dir))


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tracks that account for at least 0.1% of all plays, with estimated counts.

    There are no false negatives, and the long tail of tracks is never shuffled.
    """
    return estimates.find_frequent_tracks(_read_events(spark, data_dir))


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STAGING_EVENTS)
