"""Incremental loads into an existing warehouse: dimensions are merged and plays are appended."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import FirstWeekday
from playmart.model import dimensions, facts
from playmart.operators.dedup import keep_last
from playmart.operators.joins import lookup_join, unknown_to
from playmart.operators.keys import highest_id, with_unique_id
from playmart.operators.rows import find_incomplete_rows, all_not_null, union_by_name
from playmart.plans.songplays import new_songplays
from playmart.plans.steps import run_steps
from playmart.schemas import (
    ARTISTS,
    ARTISTS_WITH_PATH,
    SONGS_WITH_PATH,
    KEYED_ARTISTS,
    KEYED_USERS,
    REJECTED_EVENTS,
    REJECTED_SONGS,
    SONGS,
    STAR,
    TIME,
    USERS,
    Table,
)
from playmart.scratch import materialize
from playmart.session import side_by_side
from playmart.sinks.changes import Change, append, overwrite, upsert
from playmart.sinks.warehouse import Warehouse


def append_load(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    load_id: str,
    first_weekday: FirstWeekday = "sunday",
) -> DataFrame:
    """Load staged rows into the existing star schema by exact match and return its row counts.

    Plays are appended once per ``load_id``, so a failed load is safe to retry.
    ``first_weekday`` must match the setting used by the existing time table.
    """
    before_dfs = {table.name: warehouse.read(table) for table in STAR}
    before_dfs[USERS.name] = dimensions.get_current_users(before_dfs[USERS.name])

    def load_plays(_: Warehouse) -> list[Change]:
        tasks = (
            partial(builder, warehouse, events)
            for builder in (_build_users_change, new_songplays)
        )
        return [
            *side_by_side(warehouse.spark, tasks),
            append(
                TIME,
                dimensions.build_time_rows(
                    facts.filter_loadable_plays(events), first_weekday
                ),
            ),
            append(REJECTED_EVENTS, facts.find_incomplete_plays(events)),
        ]

    steps = {
        "catalog": lambda _: new_catalog_rows(warehouse, records),
        "plays": load_plays,
    }
    run_steps(warehouse, f"append/{load_id}", steps)
    return union_by_name(
        _summarize_row_changes(
            table.name, before_dfs[table.name], warehouse.read(table)
        )
        for table in STAR
    )


def merge_users(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Upsert users from new plays and return the users table with the ``action`` per user."""
    before_df = dimensions.get_current_users(warehouse.read(KEYED_USERS))
    warehouse.commit(_build_users_change(warehouse, events))
    return _with_action(warehouse.read(USERS), before_df)


def merge_catalog(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Insert new songs and artists, and return all songs with flags for what was inserted."""
    existing_songs_df = warehouse.read(SONGS).select(
        "song_id", F.lit(False).alias("song_inserted")
    )
    existing_artists_df = warehouse.read(ARTISTS).select(
        "artist_id", F.lit(False).alias("artist_inserted")
    )
    warehouse.commit(*new_catalog_rows(warehouse, records))

    artist_name = F.col("name").alias("artist_name")
    artists_df = keep_last(
        warehouse.read(KEYED_ARTISTS), ARTISTS.key, ["artist_key"], [artist_name]
    )
    artists_df = lookup_join(
        artists_df, existing_artists_df.distinct(), ARTISTS.key
    ).fillna(True)
    songs_df = lookup_join(
        warehouse.read(SONGS), existing_songs_df.distinct(), SONGS.key
    ).fillna(True)
    return (
        lookup_join(songs_df, artists_df, ARTISTS.key)
        .fillna(False)
        .select(*SONGS.columns, "song_inserted", "artist_name", "artist_inserted")
    )


def new_catalog_rows(warehouse: Warehouse, records: DataFrame) -> list[Change]:
    """Build changes that append the first record of each new song and artist."""
    existing_artists_df = warehouse.read(KEYED_ARTISTS)
    new_songs_df = unknown_to(
        dimensions.get_first_song_records(records), warehouse.read(SONGS), SONGS.key
    )
    new_artists_df = unknown_to(
        dimensions.get_first_artist_records(records), existing_artists_df, ARTISTS.key
    )
    max_artist_key = highest_id(existing_artists_df, "artist_key")
    return [
        append(SONGS, new_songs_df),
        append(
            KEYED_ARTISTS, with_unique_id(new_artists_df, "artist_key", max_artist_key)
        ),
        append(REJECTED_SONGS, find_incomplete_rows(records, "song_id", "artist_id")),
    ]


def upsert_catalog_by_path(warehouse: Warehouse, records: DataFrame) -> list[Change]:
    """Build upserts that keep the record with the smallest ``path`` for each song and artist.

    Arrival order does not matter. Existing rows without a source file are left unchanged.
    """

    def build_upsert(table: Table, source_df: DataFrame) -> Change:
        existing_df = warehouse.read(table, only=records.select(*table.key))
        min_paths_df = existing_df.groupBy(*table.key).agg(
            F.min(F.coalesce("path", F.lit(""))).alias("stored")
        )
        upserts_df = source_df.join(min_paths_df, list(table.key), "left").filter(
            "stored IS NULL OR path < stored"
        )
        upserts_df = materialize(upserts_df, table.name)
        return (
            append if upserts_df.filter(all_not_null("stored")).isEmpty() else upsert
        )(table, upserts_df)

    artists_df = dimensions.get_first_artist_records(records, ["path"], "path")
    max_artist_key = highest_id(warehouse.read(KEYED_ARTISTS), "artist_key")
    return [
        build_upsert(
            SONGS_WITH_PATH,
            dimensions.get_first_song_records(records, ["path"], "path"),
        ),
        build_upsert(
            ARTISTS_WITH_PATH, with_unique_id(artists_df, "artist_key", max_artist_key)
        ),
        append(REJECTED_SONGS, find_incomplete_rows(records, "song_id", "artist_id")),
    ]


def _build_users_change(warehouse: Warehouse, events: DataFrame) -> Change:
    """Build an upsert of new and changed users, or a full overwrite if not yet deduplicated."""
    keyed_users_df = warehouse.read(KEYED_USERS)
    if "user_key" in warehouse.as_stored(USERS).columns:
        return overwrite(
            USERS,
            dimensions.upsert_users(
                dimensions.get_current_users(keyed_users_df), events
            ),
        )
    existing_df = warehouse.read(USERS, only=events.select(*USERS.key))
    return upsert(
        USERS, dimensions.upsert_users(existing_df, events).subtract(existing_df)
    )


def _with_action(users_df: DataFrame, before_df: DataFrame) -> DataFrame:
    previous = F.col("stored")
    action = (
        F.when(previous.isNull(), "inserted")
        .when(previous["level"].eqNullSafe(F.col("level")), "unchanged")
        .otherwise("updated")
    )
    levels_df = before_df.select("user_id", F.struct("level").alias("stored"))
    return users_df.join(levels_df, "user_id", "left").select(
        *USERS.columns, action.alias("action")
    )


def _summarize_row_changes(
    table_name: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    is_changed = F.lit(False)
    if table_name == USERS.name:
        after_df = _with_action(after_df, before_df)
        is_changed = F.col("action") == "updated"
    combined_df = union_by_name(
        [
            before_df.select(F.lit(False).alias("is_after")),
            after_df.select(F.lit(True).alias("is_after"), is_changed.alias("changed")),
        ]
    )
    rows_before = F.count_if(~F.col("is_after"))
    rows_after = F.count_if("is_after")
    return combined_df.agg(
        F.lit(table_name).alias("table_name"),
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        F.count_if("changed").alias("rows_changed"),
        rows_after.alias("rows_after"),
    )
