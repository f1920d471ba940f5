"""CLI commands, implemented as functions that take a SparkSession and scalar arguments.

A ``warehouse`` is a folder or ``db:<database>``; ``data`` may also be a folder of Parquet dumps.
A command returns a DataFrame to display, a ValidationResult that sets the exit code, or None.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart import schemas
from playmart.model.query_tables import QUERY_TABLES, REJECTED_EXPORT_ROWS
from playmart.plans import (
    append_load,
    archive,
    exact_load,
    export_load,
    maintenance,
    songplays,
)
from playmart.plans.staged_load import StagedLoadConfig, load_staged
from playmart.plans.staging import append_delivery, stage_events_and_songs
from playmart.quality import star_checks
from playmart.quality.star_checks import ValidationResult
from playmart.schemas import DELIVERED_EVENTS, STAGING_EVENTS, STAGING_SONGS, Table
from playmart.sinks.database import Database, open_warehouse
from playmart.sources import files, inventory, listing
from playmart.sources.tables import create_views, read_table, stream_table
from playmart.streaming import activity, ingest, star


class StreamingJob(NamedTuple):
    """A streaming job with its Parquet source table (None for raw files) and its output tables."""

    start: Callable[..., StreamingQuery]
    reads: Table | None
    writes: tuple[Table, ...]

    def run(
        self,
        spark: SparkSession,
        inbox: str,
        warehouse: str,
        interval: str | None = None,
    ) -> None:
        source = stream_table(spark, inbox, self.reads) if self.reads else inbox
        self.start(
            source, open_warehouse(spark, warehouse), interval
        ).awaitTermination()


_CATALOG_TABLES = (schemas.SONGS, schemas.KEYED_ARTISTS)
_PLAY_TABLES = (songplays.REMATCHABLE_SONGPLAYS, schemas.TIME, star.USER_SPANS)

STREAMS = {
    "song-files": StreamingJob(star.load_song_files, None, _CATALOG_TABLES),
    "log-files": StreamingJob(star.load_log_files, None, _PLAY_TABLES),
    "ingest": StreamingJob(
        ingest.ingest_log_files, None, (ingest.INGESTED_EVENTS, ingest.FILE_LEDGER)
    ),
    "catalog": StreamingJob(star.load_catalog, STAGING_SONGS, _CATALOG_TABLES),
    "plays": StreamingJob(star.load_plays, STAGING_EVENTS, _PLAY_TABLES),
    "users": StreamingJob(star.load_users, STAGING_EVENTS, (star.USER_SPANS,)),
    "query-tables": StreamingJob(
        star.load_query_tables,
        schemas.EVENT_EXPORT,
        (*QUERY_TABLES, REJECTED_EXPORT_ROWS),
    ),
    "unique-events": StreamingJob(
        ingest.deduplicate_events, STAGING_EVENTS, (ingest.UNIQUE_EVENTS,)
    ),
    "hourly-plays": StreamingJob(
        activity.count_hourly_plays,
        DELIVERED_EVENTS,
        (activity.HOURLY_PLAYS, activity.LATE_PLAYS),
    ),
    "spells": StreamingJob(
        activity.track_listening_spells, STAGING_EVENTS, (activity.LISTENING_SESSIONS,)
    ),
}

# All tables by name. Star schema definitions override streaming ones that have extra columns.
TABLES = {
    table.name: table
    for table in (
        *(table for stream in STREAMS.values() for table in stream.writes),
        schemas.EVENT_EXPORT,
        *schemas.QUARANTINE,
        *schemas.WAREHOUSE_TABLES,
    )
}


def reset(spark: SparkSession, database: str) -> DataFrame:
    """Drop a database and all its contents, then recreate it with the seven tables empty."""
    return maintenance.reset_and_report(spark, database)


def load_exactly(
    spark: SparkSession,
    songs: str,
    logs: str,
    warehouse: str,
    load_id: str | None = None,
) -> ValidationResult:
    """Rebuild the star schema from JSON files, matching plays on artist, title and duration."""
    return exact_load.load_exact(songs, logs, open_warehouse(spark, warehouse), load_id)


def load_as_configured(spark: SparkSession, config: str) -> ValidationResult:
    """Run or resume a staged load from a TOML config file."""
    return load_staged(spark, StagedLoadConfig.from_toml(config))


def stage(
    spark: SparkSession,
    songs: str,
    logs: str,
    warehouse: str,
    json_paths: str | None = None,
) -> None:
    """Load only the two staging tables from JSON files."""
    open_warehouse(spark, warehouse).commit(
        *stage_events_and_songs(spark, logs, songs, json_paths)
    )


def stage_delivery(
    spark: SparkSession,
    songs: str,
    logs: str,
    warehouse: str,
    delivery_id: str,
    json_paths: str | None = None,
    log_prefix: str = "",
    song_prefix: str = "",
) -> None:
    """Append the JSON files under two path prefixes to the staging tables, once per delivery id."""
    target = open_warehouse(spark, warehouse)
    append_delivery(
        target, logs, songs, delivery_id, json_paths, log_prefix, song_prefix
    )


def append(
    spark: SparkSession,
    data: str,
    warehouse: str,
    load_id: str,
    first_weekday: str = "sunday",
) -> DataFrame:
    """Merge staged events and songs into a populated star schema, once per load id."""
    target = open_warehouse(spark, warehouse)
    return append_load.append_load(
        target, *_read_staging_tables(spark, data), load_id, first_weekday
    )


def rematch(spark: SparkSession, data: str, warehouse: str) -> None:
    """Backfill unmatched plays that now match a staged song."""
    songplays.rematch(
        open_warehouse(spark, warehouse), read_table(spark, data, STAGING_SONGS)
    )


def upkeep(spark: SparkSession, data: str, warehouse: str, slices: int = 16) -> None:
    """Deduplicate the fact table, rewrite its layout, and rematch it against the staged songs."""
    late_songs = read_table(spark, data, STAGING_SONGS)
    maintenance.maintain_fact_table(
        open_warehouse(spark, warehouse), late_songs, slices
    )


def archive_events(spark: SparkSession, data: str, folder: str) -> None:
    """Add staged events to an archive partitioned by day."""
    archive.add_to_archive(read_table(spark, data, DELIVERED_EVENTS), folder)


def build_event_file(
    spark: SparkSession, exports: str, event_file: str, warehouse: str
) -> None:
    """Merge CSV files into a new, fully quoted event file."""
    export_load.build_event_file(exports, event_file, open_warehouse(spark, warehouse))


def load_query_tables(
    spark: SparkSession, exports: str, event_file: str, database: str
) -> None:
    """Rebuild the three query tables of a database from CSV files."""
    export_load.load_query_tables(exports, event_file, Database(spark, database))


def drop_query_tables(spark: SparkSession, database: str) -> None:
    """Drop the three query tables of a database."""
    export_load.drop_query_tables(Database(spark, database))


def remove_duplicates(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate artists and users, keeping the last inserted row of each."""
    maintenance.remove_duplicates(open_warehouse(spark, warehouse))


def remove_repeated_plays(spark: SparkSession, warehouse: str) -> None:
    """Deduplicate plays, keeping the first loaded row of each."""
    maintenance.remove_repeated_plays(open_warehouse(spark, warehouse))


def repair(
    spark: SparkSession, data: str, warehouse: str, first_weekday: str = "sunday"
) -> DataFrame:
    """Backfill missing dimension rows referenced by the fact table from staged events and songs."""
    target = open_warehouse(spark, warehouse)
    return maintenance.repair_dimensions(
        target, *_read_staging_tables(spark, data), first_weekday
    )


def layout(spark: SparkSession, warehouse: str, slices: int = 16) -> None:
    """Repartition the fact table into slices by location and sort the dimension tables by key."""
    maintenance.apply_layout(open_warehouse(spark, warehouse), slices)


def compact(spark: SparkSession, stream: str, warehouse: str) -> None:
    """Compact small files in a stream's output tables. The stream must be stopped."""
    maintenance.compact(open_warehouse(spark, warehouse), *STREAMS[stream].writes)


def status(spark: SparkSession, warehouse: str) -> None:
    """Print row and folder counts for each warehouse table, including quarantine tables."""
    target = open_warehouse(spark, warehouse)
    for name, table in sorted(TABLES.items()):
        if folders := target.folders(table):
            print(
                f"{name}: {target.read(table).count()} rows in {len(folders)} folders"
            )


def list_obsolete(spark: SparkSession, warehouse: str) -> None:
    """List folders that are no longer referenced by any table."""
    for folder in open_warehouse(spark, warehouse).obsolete_folders():
        print(folder)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Count the files and bytes under every folder of a delivery."""
    files_df = (files.read_files if files.is_archive(source) else listing.list_files)(
        spark, source
    )
    return inventory.folder_totals(files_df).orderBy("folder")


def show_files(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Show the size and contents of each file whose path starts with the given prefix."""
    return inventory.files_by_prefix(spark, folder, [prefix]).drop("prefix")


def search_files(spark: SparkSession, source: str, text: str) -> DataFrame:
    """Find source files that contain the given text."""
    return inventory.find_files_containing(files.read_tiny_files(spark, source), text)


def audit(spark: SparkSession, data: str) -> ValidationResult:
    """Check completeness, duplicates, foreign keys and resolved plays."""
    return star_checks.evaluate_checks(
        star_checks.audit(partial(read_table, spark, data))
    )


def run_sql(spark: SparkSession, data: str, statement: str) -> DataFrame:
    """Run Spark SQL against the tables in a warehouse or a folder of Parquet dumps."""
    create_views(
        spark, data, (t for name, t in TABLES.items() if name in statement.lower())
    )
    return spark.sql(statement)


def _read_staging_tables(spark: SparkSession, data: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data, STAGING_EVENTS), read_table(
        spark, data, STAGING_SONGS
    )


COMMANDS = {
    "reset": reset,
    "load-exact": load_exactly,
    "load-staged": load_as_configured,
    "stage": stage,
    "stage-delivery": stage_delivery,
    "append": append,
    "rematch": rematch,
    "upkeep": upkeep,
    "archive": archive_events,
    "event-file": build_event_file,
    "load-query-tables": load_query_tables,
    "drop-query-tables": drop_query_tables,
    "remove-duplicates": remove_duplicates,
    "remove-repeated-plays": remove_repeated_plays,
    "repair": repair,
    "layout": layout,
    "compact": compact,
    "status": status,
    "obsolete": list_obsolete,
    "list-files": list_files,
    "show-files": show_files,
    "search-files": search_files,
    "pack-files": files.pack_files,
    "pack-lines": files.pack_lines,
    "audit": audit,
    "sql": run_sql,
}
