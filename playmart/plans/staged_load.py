"""Multi-step staged load: raw JSON into staging tables, then into the star schema."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from playmart.model import dimensions, facts
from playmart.model.events import is_play
from playmart.operators.keys import with_unique_id
from playmart.operators.rows import find_incomplete_rows
from playmart.plans.staging import stage_events_and_songs
from playmart.plans.steps import Step, run_steps
from playmart.quality.star_checks import ValidationResult, audit, evaluate_checks
from playmart.schemas import (
    ARTISTS,
    REJECTED_EVENTS,
    REJECTED_SONGS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
)
from playmart.sinks.changes import Change, overwrite
from playmart.sinks.database import open_warehouse
from playmart.sinks.warehouse import Warehouse

# Until deduplication, users has one row per version, with helper columns for when it was last seen.
_USER_VERSIONS = USERS.with_columns(ts="bigint", event_id="bigint")


@dataclass(frozen=True)
class StagedLoadConfig:
    """Sources and target of a load; ``target`` is a directory or ``db:<database>``.

    Use a new ``load_id`` to reload, or the same one to resume an interrupted load.
    """

    log_source: str
    song_source: str
    target: str
    load_id: str
    log_json_paths: str | None = None

    @classmethod
    def from_toml(cls, path: str) -> StagedLoadConfig:
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def load_staged(spark: SparkSession, config: StagedLoadConfig) -> ValidationResult:
    """Stage both sources, rebuild the star schema, and check dimensions are complete and unique."""

    def stage_sources(_: Warehouse) -> list[Change]:
        return stage_events_and_songs(
            spark, config.log_source, config.song_source, config.log_json_paths
        )

    warehouse = open_warehouse(spark, config.target)
    run_steps(
        warehouse, f"staged/{config.load_id}", {"staging": stage_sources, **STAR_STEPS}
    )
    return evaluate_checks(audit(warehouse.read, dimensions_only=True))


def _load_dimensions(warehouse: Warehouse) -> list[Change]:
    events = warehouse.read(STAGING_EVENTS)
    records = warehouse.read(STAGING_SONGS)
    return [
        overwrite(_USER_VERSIONS, dimensions.get_user_versions(events)),
        overwrite(SONGS, dimensions.get_song_versions(records)),
        overwrite(ARTISTS, dimensions.extract_named_artists(records).distinct()),
        overwrite(TIME, dimensions.build_distinct_time_rows(events)),
        overwrite(
            REJECTED_EVENTS,
            find_incomplete_rows(events, "ts", "user_id", session_id=is_play()),
        ),
        overwrite(
            REJECTED_SONGS,
            find_incomplete_rows(
                records, "song_id", "title", "artist_id", "artist_name"
            ),
        ),
    ]


def _deduplicate_dimensions(warehouse: Warehouse) -> list[Change]:
    return [
        overwrite(USERS, dimensions.get_latest_users(warehouse.read(_USER_VERSIONS))),
        overwrite(
            ARTISTS, dimensions.deduplicate_artists_by_value(warehouse.read(ARTISTS))
        ),
    ]


def _load_fact(warehouse: Warehouse) -> list[Change]:
    songplays = facts.loose_songplays(
        *map(warehouse.read, (STAGING_EVENTS, SONGS, ARTISTS))
    )
    return [overwrite(SONGPLAYS, with_unique_id(songplays, "songplay_id"))]


# Load the fact table last so that plays cannot match artist names dropped by deduplication.
STAR_STEPS: Mapping[str, Step] = {
    "dimensions": _load_dimensions,
    "duplicates": _deduplicate_dimensions,
    "fact": _load_fact,
}
