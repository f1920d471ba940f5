"""Incremental loads of the songplays fact table, and backfills for late-arriving songs."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model import facts
from playmart.operators.joins import semi_join, lookup_join, split_by_bloom_filter
from playmart.operators.ordered import with_consecutive_id
from playmart.operators.rows import union_by_name
from playmart.schemas import ARTISTS, SECONDS, SONGPLAYS, SONGS, Partitioning, Table
from playmart.scratch import materialize
from playmart.session import side_by_side, small_scan_tasks
from playmart.sinks.changes import Change, PartitionFilter, append, overwrite
from playmart.sinks.warehouse import Warehouse

# Commit progress keys: the slice count of the latest layout, and the hash of the indexed catalog.
LAYOUT_SLICES = "layout/slices"
_INDEXED_CATALOG = "song_index/catalog"

# A larger song index is unlikely to be broadcast, so plays are Bloom-filtered before the join.
SMALL_INDEX_ROWS = 200_000

_TITLE_KEY = ("song", "length")
_TRACK_FIELDS = {"artist": "string", "song": "string", "length": SECONDS}
_ID_FIELDS = dict.fromkeys(facts.ID_COLUMNS, "string")
_INDEX_TABLES = (
    Table("song_index", _TRACK_FIELDS | _ID_FIELDS),
    Table("song_index_aliases", {"artist": "string", "artist_id": "string"}),
    Table(
        "song_index_aliased_songs", {"song": "string", "length": SECONDS, **_ID_FIELDS}
    ),
)

# A play is pending if it has no song_id yet but has a complete lookup key for a later match.
_PENDING_MATCH = (
    "song_id IS NULL AND artist IS NOT NULL AND song IS NOT NULL AND length IS NOT NULL"
)
_MONTH = SONGPLAYS.partition_by.expression
_BY_MONTH_AND_PENDING = Partitioning(
    SONGPLAYS.partition_by.name, f"if({_PENDING_MATCH}, -abs({_MONTH}), {_MONTH})"
)

# Fact table for all exact-match loads. It retains the track columns and stores each month's pending
# plays in a separate, negated partition (e.g. -202411). Every maintenance step rewrites it, so it
# uses zstd compression.
REMATCHABLE_SONGPLAYS = replace(
    SONGPLAYS, partition_by=_BY_MONTH_AND_PENDING, compression="zstd"
).with_columns(event_id="bigint", **_TRACK_FIELDS, matched_late="boolean")


def sliced_songplays(slices: int) -> Table:
    """Return the fact table definition, hash-partitioned by location and sorted by level."""
    return replace(
        REMATCHABLE_SONGPLAYS,
        partition_by=Partitioning("slice", f"pmod(xxhash64(location), {slices:d})"),
        sort_by=("level", "location", "songplay_id"),
    )


def song_index(warehouse: Warehouse) -> facts.SongIndex:
    """Return the persisted song index, rebuilding it only if the stored catalog has changed."""
    folders = "\n".join([*warehouse.folders(SONGS), *warehouse.folders(ARTISTS)])
    catalog_hash = int.from_bytes(hashlib.sha256(folders.encode()).digest()[:8])
    if warehouse.progress(_INDEXED_CATALOG) != catalog_hash:
        index_dfs = facts.build_alias_aware_index(
            warehouse.read(SONGS), warehouse.read(ARTISTS)
        )
        changes = map(overwrite, _INDEX_TABLES, index_dfs)
        warehouse.commit(*changes, progress={_INDEXED_CATALOG: catalog_hash})
    return facts.SongIndex(*map(warehouse.read, _INDEX_TABLES))


def new_songplays(warehouse: Warehouse, events: DataFrame) -> Change:
    """Build an append of one row per play, resolved against the catalog, with the next free ids."""
    plays_df = facts.filter_loadable_plays(events)
    max_stored_id = warehouse.highest_id(REMATCHABLE_SONGPLAYS) or 0
    catalog_index = song_index(warehouse)
    titles = union_by_name(
        [catalog_index.spelled_out, catalog_index.aliased_songs]
    ).select(*_TITLE_KEY)
    is_large_index = titles.count() > SMALL_INDEX_ROWS
    # Ties in this ordering land on the same side of the Bloom filter split, so ids stay unique.
    order_by = ["event_id", *_TITLE_KEY] if is_large_index else ["event_id"]
    track_index, numbered_df, play_count = side_by_side(
        warehouse.spark,
        [
            lambda: facts.build_played_track_index(plays_df, catalog_index),
            lambda: with_consecutive_id(
                plays_df, "songplay_id", order_by, max_stored_id
            ),
            plays_df.count,
        ],
    )
    if is_large_index:
        title_hash = F.xxhash64(*_TITLE_KEY)
        candidate_df, unmatched_df = split_by_bloom_filter(
            numbered_df, title_hash, titles.select(title_hash.alias("hash"))
        )
        unresolved_df = unmatched_df.withColumn("start_time", F.col("ts"))
        songplays = union_by_name(
            [
                facts.resolve(candidate_df, track_index, measure_index=False),
                unresolved_df,
            ]
        )
    else:
        songplays = facts.resolve(numbered_df, track_index, measure_index=False)
    output_df = songplays.withColumn("matched_late", F.lit(False))
    return append(
        REMATCHABLE_SONGPLAYS, output_df, highest_id=max_stored_id + play_count
    )


def rematch(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Backfill the pending plays that match new song records and return all late-matched plays.

    Only partitions containing a match are rewritten, and their layout is preserved. Resolved plays
    are never updated. Plays ruled out by a Bloom filter on the track hash are copied without a
    shuffle.
    """
    index = facts.build_record_index(records).select(
        *facts.LOOKUP_KEY, F.struct(*facts.ID_COLUMNS).alias("ids")
    )
    index = materialize(index, "late-songs")
    track_hash = F.xxhash64(*facts.LOOKUP_KEY)
    record_hashes = index.select(track_hash.alias("hash"))
    is_late_match = F.expr(_PENDING_MATCH) & F.col("ids").isNotNull()
    updates = {name: F.col("ids")[name] for name in facts.ID_COLUMNS} | {
        "matched_late": F.lit(True)
    }

    def rewrite_partitions(
        fact_table: Table, pending_filter: PartitionFilter
    ) -> Change:
        pending_df = warehouse.read(fact_table, pending_filter).filter(_PENDING_MATCH)
        partition = F.expr(fact_table.partition_by.expression).alias("partition")
        pending_hashes = pending_df.select(
            track_hash.alias("hash"), partition
        ).distinct()
        matched_df = materialize(
            semi_join(pending_hashes, record_hashes, ["hash"]), "late-tracks"
        )
        partitions = matched_df.select("partition").distinct().collect()
        is_affected = {value for (value,) in partitions}.__contains__
        matched_hashes = materialize(
            matched_df.select("hash").distinct(), "late-tracks"
        )
        songs, _ = split_by_bloom_filter(index, track_hash, matched_hashes)

        stored_df = warehouse.read(fact_table, is_affected)
        candidate_df, unchanged_df = split_by_bloom_filter(
            stored_df, F.when(F.expr(_PENDING_MATCH), track_hash), matched_hashes
        )
        updated_df = lookup_join(candidate_df, songs, facts.LOOKUP_KEY).withColumns(
            {
                name: F.when(is_late_match, value).otherwise(F.col(name))
                for name, value in updates.items()
            }
        )
        if fact_table.sort_by:
            updated_df = updated_df.repartitionByRange(
                F.expr(fact_table.partition_by.expression), *fact_table.sort_by
            )
        return overwrite(
            fact_table,
            union_by_name([unchanged_df, updated_df]),
            is_affected,
            sort_across_files=False,
        )

    changes = [
        rewrite_partitions(
            REMATCHABLE_SONGPLAYS, lambda month: month is None or month <= 0
        )
    ]
    if slices := warehouse.progress(LAYOUT_SLICES):
        changes.append(rewrite_partitions(sliced_songplays(slices), lambda _: True))
    with small_scan_tasks(warehouse.spark):
        warehouse.commit(*changes)
    return warehouse.read(REMATCHABLE_SONGPLAYS).filter("matched_late")
