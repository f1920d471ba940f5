"""Exact-match load of JSON files into the star schema, with one fact row per play."""

from __future__ import annotations

from pyspark.sql import functions as F

from playmart.filesystem import unique_name
from playmart.model import dimensions, facts
from playmart.operators.rows import find_incomplete_rows
from playmart.plans.songplays import REMATCHABLE_SONGPLAYS
from playmart.plans.staging import stage_events_and_songs
from playmart.plans.steps import run_steps
from playmart.quality.star_checks import (
    ValidationResult,
    check_resolved_plays,
    evaluate_checks,
)
from playmart.schemas import (
    ARTISTS,
    SONGS_WITH_PATH,
    REJECTED_EVENTS,
    REJECTED_SONGS,
    SONGPLAYS,
    SONGS,
    STAGED_SONG_FILES,
    STAGING_EVENTS,
    TIME,
    USERS,
)
from playmart.sinks.changes import Change, overwrite
from playmart.sinks.warehouse import Warehouse

TIME_PER_PLAY = TIME.with_id("time_id")

_UNKEYED_ARTISTS = ARTISTS.with_columns(path="string")


def load_exact(
    song_source: str, log_source: str, warehouse: Warehouse, load_id: str | None = None
) -> ValidationResult:
    """Rebuild the star schema from the ``.json`` files in both sources.

    The files are parsed once, into the staging tables. The catalog is committed next, because
    plays are resolved against it by artist name, title and duration. Validation fails if no play
    matches a song. Pass a ``load_id`` to make the load resumable after an interruption.
    """

    def load_staging(_: Warehouse) -> list[Change]:
        return stage_events_and_songs(
            warehouse.spark, log_source, song_source, suffix=".json"
        )

    steps = {"staging": load_staging, "catalog": _load_catalog, "plays": _load_plays}
    run_steps(warehouse, f"exact/{load_id or unique_name()}", steps)
    return evaluate_checks(check_resolved_plays(warehouse.read(SONGPLAYS)))


def _load_catalog(warehouse: Warehouse) -> list[Change]:
    records = warehouse.read(STAGED_SONG_FILES)
    return [
        overwrite(
            SONGS_WITH_PATH,
            dimensions.get_first_song_records(records, ["path"], "path"),
        ),
        overwrite(
            _UNKEYED_ARTISTS,
            dimensions.get_first_artist_records(records, ["path"], "path"),
        ),
        overwrite(
            REJECTED_SONGS, find_incomplete_rows(records, "song_id", "artist_id")
        ),
    ]


def _load_plays(warehouse: Warehouse) -> list[Change]:
    events = warehouse.read(STAGING_EVENTS)
    id_cols = dict.fromkeys(["songplay_id", "time_id"], F.col("event_id"))
    plays_df = facts.filter_loadable_plays(events).withColumns(
        {**id_cols, "matched_late": F.lit(False)}
    )
    catalog_index_df = facts.build_catalog_index(
        warehouse.read(SONGS), warehouse.read(ARTISTS)
    )
    return [
        overwrite(USERS, dimensions.build_users_from_plays(events)),
        overwrite(
            TIME_PER_PLAY, dimensions.build_time_rows(plays_df, "monday", "time_id")
        ),
        overwrite(REMATCHABLE_SONGPLAYS, facts.resolve(plays_df, catalog_index_df)),
        overwrite(REJECTED_EVENTS, facts.find_incomplete_plays(events)),
    ]
