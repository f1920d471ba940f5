"""Warehouse maintenance jobs: reset, deduplication, repair and file layout."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.calendar import FirstWeekday
from playmart.model import dimensions, facts
from playmart.operators.dedup import keep_first
from playmart.operators.joins import (
    semi_join,
    lookup_join,
    split_by_bloom_filter,
    unknown_to,
)
from playmart.operators.keys import highest_id, with_unique_id
from playmart.operators.rows import all_not_null, union_by_name
from playmart.plans.songplays import (
    LAYOUT_SLICES,
    REMATCHABLE_SONGPLAYS,
    rematch,
    sliced_songplays,
)
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    KEYED_ARTISTS,
    KEYED_USERS,
    SONGPLAY_FIELDS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.scratch import materialize
from playmart.session import side_by_side, small_scan_tasks
from playmart.sinks.changes import Change, append, overwrite
from playmart.sinks.database import Database
from playmart.sinks.warehouse import Warehouse


def reset_warehouse(
    spark: SparkSession, name: str, parent: str | None = None
) -> Database:
    """Drop and recreate the database with two staging and five star schema tables, all empty."""
    database = Database.recreate(spark, name, parent)
    database.create_tables(*WAREHOUSE_TABLES)
    return database


def reset_and_report(
    spark: SparkSession, name: str, parent: str | None = None
) -> DataFrame:
    """Reset a database and list its new columns with each table's row count before and after."""
    old_database = Database(spark, name, parent)
    row_counts = side_by_side(
        spark, (old_database.read(table).count for table in WAREHOUSE_TABLES)
    )
    table_names = [table.name for table in WAREHOUSE_TABLES]
    rows_before = F.map_from_arrays(F.lit(table_names), F.lit(row_counts))
    schema_df = reset_warehouse(spark, name, parent).describe()
    return schema_df.select(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        rows_before[F.col("table_name")].cast("bigint").alias("rows_before"),
        F.col("row_count").alias("rows_after"),
    )


def remove_duplicates(warehouse: Warehouse) -> None:
    """Keep only the last inserted row per artist and user, and drop the surrogate keys."""
    warehouse.commit(
        overwrite(
            ARTISTS, dimensions.get_current_artists(warehouse.read(KEYED_ARTISTS))
        ),
        overwrite(USERS, dimensions.get_current_users(warehouse.read(KEYED_USERS))),
    )


def remove_repeated_plays(warehouse: Warehouse) -> None:
    """Deduplicate plays, keeping one whole row each: resolved rows first, then the earliest loaded.

    The deduplication key includes the track lookup key, or the song and artist IDs if it is absent.
    Only rows with duplicate hashes are shuffled and compared; the rest are copied unchanged.
    """
    fact_table = warehouse.as_stored(REMATCHABLE_SONGPLAYS)
    lookup_key_is_null = F.coalesce(
        *(F.col(name).cast("string") for name in facts.LOOKUP_KEY)
    ).isNull()
    plays_df = warehouse.read(fact_table).withColumn(
        "_ids", F.when(lookup_key_is_null, F.struct(*facts.ID_COLUMNS))
    )
    dedup_keys = [
        *(name for name in SONGPLAY_FIELDS if name not in facts.ID_COLUMNS),
        *facts.LOOKUP_KEY,
        "_ids",
    ]
    play_hash = F.xxhash64(*dedup_keys)
    duplicate_hashes_df = (
        plays_df.groupBy(play_hash.alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        plays_df, play_hash, materialize(duplicate_hashes_df, "repeats")
    )
    deduped_df = keep_first(
        candidates_df, dedup_keys, [F.col("song_id").isNull(), "songplay_id"]
    )
    with small_scan_tasks(warehouse.spark):
        warehouse.commit(overwrite(fact_table, union_by_name([unique_df, deduped_df])))


def maintain_fact_table(
    warehouse: Warehouse, late_songs_df: DataFrame, slices: int = 16
) -> None:
    """Deduplicate the fact table, apply its layout, and rematch plays against late-arriving songs.

    Each step commits separately, preserves all columns and is idempotent.
    """
    remove_repeated_plays(warehouse)
    apply_layout(warehouse, slices, with_dimensions=False)
    rematch(warehouse, late_songs_df)


def repair_dimensions(
    warehouse: Warehouse,
    events: DataFrame,
    records: DataFrame,
    first_weekday: FirstWeekday = "sunday",
) -> DataFrame:
    """Backfill dimension rows for the fact table's orphaned foreign keys, where data is available.

    Time rows are derived; users, songs and artists come from the staged ``events`` and song
    ``records``. Keys absent from those sources get no placeholder, as it would prevent a later load
    from inserting the real row. Returns each missing key and whether it was ``repaired``.
    """
    songplays_df = warehouse.read(SONGPLAYS)

    def find_missing_keys(table: Table) -> tuple[str, DataFrame]:
        foreign_keys_df = songplays_df.select(*table.key).dropna().distinct()
        return table.name, materialize(
            unknown_to(foreign_keys_df, warehouse.read(table), table.key), "gaps"
        )

    missing_keys = dict(
        side_by_side(
            warehouse.spark, (partial(find_missing_keys, table) for table in DIMENSIONS)
        )
    )

    def build_backfill(
        table: Table, staged_df: DataFrame, surrogate_key: str | None = None
    ) -> Change:
        df = semi_join(staged_df, missing_keys[table.name], table.key)
        if surrogate_key:
            df = with_unique_id(
                df, surrogate_key, highest_id(warehouse.read(table), surrogate_key)
            )
        return append(table, df)

    def get_repair_status(table: Table) -> DataFrame:
        existing_df = (
            warehouse.read(table)
            .select(*table.key, F.lit(True).alias("repaired"))
            .distinct()
        )
        return lookup_join(missing_keys[table.name], existing_df, table.key).select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).cast("string").alias("key_value"),
            all_not_null("repaired").alias("repaired"),
        )

    warehouse.commit(
        build_backfill(KEYED_USERS, dimensions.get_latest_users(events), "user_key"),
        build_backfill(SONGS, dimensions.get_first_song_records(records)),
        build_backfill(
            KEYED_ARTISTS, dimensions.get_first_artist_records(records), "artist_key"
        ),
        append(
            TIME,
            dimensions.build_time_rows(
                missing_keys[TIME.name].toDF("ts"), first_weekday
            ),
        ),
    )
    return union_by_name(map(get_repair_status, DIMENSIONS))


def apply_layout(
    warehouse: Warehouse, slices: int = 16, with_dimensions: bool = True
) -> None:
    """Rewrite the fact table sliced by location and sorted by level, and sort dimensions by key.

    Each location maps to exactly one slice. The number of write tasks scales with slice size, so a
    skewed location produces more files rather than a straggler task. All stored columns are kept.
    """
    sorted_dimensions = [
        replace(table, sort_by=table.key) for table in DIMENSIONS if with_dimensions
    ]
    schema_lookups = (
        partial(warehouse.as_stored, t)
        for t in [sliced_songplays(slices), *sorted_dimensions]
    )
    changes = (
        overwrite(t, warehouse.read(t))
        for t in side_by_side(warehouse.spark, schema_lookups)
    )
    warehouse.commit(*changes, progress={LAYOUT_SLICES: slices})


def describe_fact_layout(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with each row's slice, file name and row index within the file."""
    path = F.col("_metadata.file_path")
    return warehouse.read(SONGPLAYS).select(
        "*",
        F.regexp_extract(path, r"/slice=(\d+)/[^/]+$", 1)
        .try_cast("int")
        .alias("slice_id"),
        F.substring_index(path, "/", -2).alias("file_name"),
        F.col("_metadata.row_index").alias("row_in_file"),
    )


def compact(warehouse: Warehouse, *tables: Table) -> None:
    """Compact the small files left by streaming writes, without changing any rows.

    For partitioned tables, only partitions that span multiple directories are rewritten.
    """

    def build_compaction(table: Table) -> Change:
        table = warehouse.as_stored(table)
        is_fragmented = None
        if table.partition_by:
            folder_counts = warehouse.partitions(table)
            is_fragmented = {
                value for value, count in folder_counts.items() if count > 1
            }.__contains__
        # Sorting clusters the rows of each partition into evenly sized files.
        sorted_table = replace(
            table, sort_by=table.sort_by or table.key or tuple(table.columns)
        )
        return overwrite(
            sorted_table, warehouse.read(table, is_fragmented), is_fragmented
        )

    warehouse.commit(
        *(
            build_compaction(table)
            for table in tables
            if len(warehouse.folders(table)) > 1
        )
    )
