"""Dry runs of the jobs: each runs on a scratch copy of a data directory and returns its output.

Use them to preview a merge, cleanup or backfill before applying it to production tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.model import query_tables
from playmart.model.events import days_late
from playmart.operators.rows import union_by_name
from playmart.plans import append_load, archive, maintenance, songplays
from playmart.plans.staged_load import STAR_STEPS
from playmart.plans.steps import run_steps
from playmart.schemas import (
    ARTISTS,
    DELIVERED_EVENTS,
    EVENT_EXPORT,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    USERS,
    Table,
)
from playmart.scratch import scratch_folder
from playmart.sinks.changes import overwrite
from playmart.sinks.warehouse import Warehouse
from playmart.sources.tables import read_table, create_working_copy


def star_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into the existing star schema and count the rows added to each table.

    New songs and artists are inserted first, so that the new plays can resolve to them. Users
    are upserted; time rows and plays are appended.
    """
    return append_load.append_load(
        create_working_copy(spark, data_dir, *STAR),
        read_table(spark, data_dir, STAGING_EVENTS),
        read_table(spark, data_dir, STAGING_SONGS),
        load_id="trial",
    )


def star_staged_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the staged load after the dimensions step, then resume it.

    The resumed run skips the committed step. Returns the row count of each star schema table,
    which matches that of an uninterrupted run.
    """
    interrupted_warehouse = create_working_copy(
        spark, data_dir, STAGING_EVENTS, STAGING_SONGS
    )
    run_steps(interrupted_warehouse, "trial", STAR_STEPS, stop_after="dimensions")
    resumed_warehouse = Warehouse(spark, interrupted_warehouse.root)
    run_steps(resumed_warehouse, "trial", STAR_STEPS)
    return union_by_name(
        resumed_warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
        )
        for table in STAR
    )


def users_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the staged plays and return the action applied to each user.

    New users are inserted. Existing users keep their names and only get the latest level.
    """
    warehouse = create_working_copy(spark, data_dir, USERS)
    return append_load.merge_users(
        warehouse, read_table(spark, data_dir, STAGING_EVENTS)
    )


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged song records into the catalog, leaving existing IDs unchanged.

    Returns every merged song with its artist's name, and whether the song or artist is new.
    """
    warehouse = create_working_copy(spark, data_dir, SONGS, ARTISTS)
    return append_load.merge_catalog(
        warehouse, read_table(spark, data_dir, STAGING_SONGS)
    )


def dimension_duplicates_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the artists and users tables and return the remaining rows.

    Keeps the last inserted row per ID and drops the surrogate keys that tracked insertion order.
    """
    warehouse = create_working_copy(spark, data_dir, ARTISTS, USERS)
    maintenance.remove_duplicates(warehouse)
    return union_by_name(
        warehouse.read(table)
        .withColumnRenamed(*table.key, "id")
        .select(F.lit(table.name).alias("table_name"), "*")
        for table in (ARTISTS, USERS)
    )


def repeated_plays_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate plays from the fact table and return the remaining rows.

    A batch that is loaded twice gets new IDs, so it passes key uniqueness checks and is
    double-counted in every report. The row with the lowest ID is kept.
    """
    warehouse = create_working_copy(spark, data_dir, SONGPLAYS)
    maintenance.remove_repeated_plays(warehouse)
    return warehouse.read(SONGPLAYS)


def dimension_gap_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill dimension rows that are referenced by existing plays but were never loaded.

    Returns one row per missing key, showing whether the calendar or staged rows could supply it.
    """
    return maintenance.repair_dimensions(
        create_working_copy(spark, data_dir, *STAR),
        read_table(spark, data_dir, STAGING_EVENTS),
        read_table(spark, data_dir, STAGING_SONGS),
    )


def songplays_layout_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the star schema's declared layout and return each play's slice, file and row index.

    The fact table is sliced by location and sorted by level, and the dimensions are sorted by key,
    so that filters on those columns skip most files.
    """
    warehouse = create_working_copy(spark, data_dir, *STAR)
    maintenance.apply_layout(warehouse)
    return maintenance.describe_fact_layout(warehouse)


def event_archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive on-time events by event date, then backfill the late-arriving events.

    Returns one row per archived date, with the late row count and the maximum delay.
    """
    events = read_table(spark, data_dir, DELIVERED_EVENTS)
    archive_dir = scratch_folder(spark, "archive")
    is_late = F.coalesce(days_late() > 0, F.lit(False))
    archive.add_to_archive(events.filter(~is_late), archive_dir)
    archive.add_to_archive(events.filter(is_late), archive_dir)
    return archive.summarize_late_arrivals(archive.read_archive(spark, archive_dir))


def late_song_rematch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load plays against the existing catalog, then return those rematched to the staged songs.

    Songs often arrive after their first plays. Plays that are already resolved never change.
    """
    warehouse = create_working_copy(spark, data_dir, SONGS, ARTISTS)
    events = read_table(spark, data_dir, STAGING_EVENTS)
    warehouse.commit(songplays.new_songplays(warehouse, events))
    rematched_df = songplays.rematch(
        warehouse, read_table(spark, data_dir, STAGING_SONGS)
    )
    return rematched_df.select("event_id", "start_time", "song_id", "artist_id")


def songs_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the query table for looking up a song by session and item.

    It is sorted by session, item and song, and keeps the last exported row per key.
    """
    return _write_query_table(spark, data_dir, query_tables.SONGS_PER_SESSION)


def user_songs_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the query table of songs played by each user in each session.

    It is sorted by user, session and item, and keeps the last exported row per key.
    """
    return _write_query_table(spark, data_dir, query_tables.USER_SONGS_PER_SESSION)


def users_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the query table of distinct listeners per song title.

    It is sorted by title and user, and takes the user's name from the last exported row per key.
    """
    return _write_query_table(spark, data_dir, query_tables.USERS_PER_SONG)


def _write_query_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    export_df = read_table(spark, data_dir, EVENT_EXPORT)
    warehouse.commit(overwrite(table, query_tables.build_query_table(export_df, table)))
    return warehouse.read(table)
