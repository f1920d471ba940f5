"""Approximate song matching and artist entity resolution by shared name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import clean_name
from playmart.model.events import plays
from playmart.model.facts import ID_COLUMNS, LOOKUP_KEY, extract_catalog_entries
from playmart.operators.graph import connected_components
from playmart.operators.joins import lookup_join
from playmart.operators.nearest import with_nearest
from playmart.operators.rows import all_not_null
from playmart.schemas import SECONDS
from playmart.scratch import materialize


def count_plays_by_track(events: DataFrame, *required_columns: str) -> DataFrame:
    """Count the ``plays`` of each distinct (artist, song, length)."""
    return (
        plays(events, *required_columns)
        .groupBy(*LOOKUP_KEY)
        .agg(F.count("*").alias("plays"))
    )


def find_tolerant_matches(
    events: DataFrame, song_records: DataFrame, max_gap: int = 2
) -> DataFrame:
    """Match played tracks to songs by normalized names and a duration within ``max_gap`` seconds.

    Case and extra spaces are ignored. The closest duration is selected, with ties broken by the
    lowest song id, then the lowest artist id.
    """
    join_keys = {
        "artist_key": clean_name(F.col("artist")),
        "song_key": clean_name(F.col("song")),
    }
    tracks = count_plays_by_track(events, *LOOKUP_KEY).withColumns(join_keys)
    candidates = (
        extract_catalog_entries(song_records)
        .withColumns(join_keys)
        .select(*join_keys, "length", *ID_COLUMNS)
    )
    return with_nearest(tracks, candidates, list(join_keys), "length", max_gap).select(
        *LOOKUP_KEY,
        "plays",
        "nearest.song_id",
        "nearest.artist_id",
        F.col("nearest.distance").cast(SECONDS).alias("length_gap"),
    )


def group_artists_by_shared_name(song_records: DataFrame) -> DataFrame:
    """Group artist ids that share a name, directly or transitively."""
    name = F.nullif(F.col("artist_name"), F.lit("")).alias("name")
    artist_names = materialize(
        song_records.filter(all_not_null("artist_id"))
        .select("artist_id", name)
        .distinct(),
        "credits",
    )
    # Linking each id to the minimum id for its name yields the same components as all pairs would.
    min_ids = (
        artist_names.filter(all_not_null("name"))
        .groupBy("name")
        .agg(F.min("artist_id").alias("target"))
    )
    edges = lookup_join(artist_names, min_ids, ["name"], "inner").withColumnRenamed(
        "artist_id", "source"
    )
    components = connected_components(edges).toDF("artist_id", "component")

    grouped = lookup_join(artist_names, components, ["artist_id"]).withColumn(
        "group_id", F.coalesce("component", "artist_id")
    )
    group_counts = grouped.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("group_size"),
        F.count_distinct("name").alias("group_names"),
    )
    members = grouped.select("artist_id", "group_id").distinct()
    return lookup_join(members, group_counts, ["group_id"]).select(
        "artist_id", "group_id", "group_size", "group_names"
    )
