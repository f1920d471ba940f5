"""Song catalog checks: conflicting records, ambiguous keys and reasons for unmatched plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.model.events import plays
from playmart.model.facts import LOOKUP_KEY, extract_catalog_entries
from playmart.model.matching import count_plays_by_track
from playmart.operators.joins import lookup_join, unknown_to
from playmart.operators.rows import all_not_null
from playmart.schemas import SONG_FIELDS

_ATTRIBUTES = {
    "song": ("title", "artist_id", "year", "duration"),
    "artist": ("artist_name", "artist_location", "artist_latitude", "artist_longitude"),
}

# Maps each kind of lookup to its join key and the id column it resolves to.
_LOOKUPS = {
    "name": (("artist",), "artist_id"),
    "title": (("song",), "song_id"),
    "exact": (LOOKUP_KEY, "song_id"),
}


def find_attribute_conflicts(records: DataFrame) -> DataFrame:
    """Find song and artist attributes that conflict across records. Null counts as a value."""
    attribute_structs = (
        F.struct(
            F.lit(entity).alias("entity"),
            F.col(f"{entity}_id").alias("id"),
            F.lit(attribute).alias("attribute"),
            _as_text(attribute).alias("value"),
        )
        for entity, attributes in _ATTRIBUTES.items()
        for attribute in attributes
    )
    value_counts = (
        records.select("stage_song_id", F.inline(F.array(*attribute_structs)))
        .filter(all_not_null("id"))
        .groupBy("entity", "id", "attribute", "value")
        .agg(F.count("*").alias("n"), F.min("stage_song_id").alias("first_seen"))
    )
    return (
        value_counts.groupBy("entity", "id", "attribute")
        .agg(
            F.sum("n").alias("records"),
            F.count("*").alias("distinct_values"),
            (F.sum("n") - F.min_by("n", "first_seen")).alias("differing_records"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def records_per_artist(records: DataFrame) -> DataFrame:
    """Count staged records and distinct songs per artist id; null ids form their own group."""
    return records.groupBy("artist_id").agg(
        F.count("*").alias("records"), F.count_distinct("song_id").alias("songs")
    )


def compare_match_rules(events: DataFrame, records: DataFrame) -> DataFrame:
    """Compare exact and loose matching per location and level: resolved plays and join fan-out.

    The loose row count is computed by multiplying match counts, without materializing the rows.
    """
    catalog_entries = extract_catalog_entries(records)
    play_counts = (
        plays(events)
        .groupBy("location", "level", *LOOKUP_KEY)
        .agg(F.count("*").alias("n"))
    )
    for kind, (join_key, id_column) in _LOOKUPS.items():
        match_counts = catalog_entries.groupBy(*join_key).agg(
            F.count_distinct(id_column).alias(f"by_{kind}")
        )
        play_counts = lookup_join(play_counts, match_counts, join_key)

    n = F.col("n")
    fan_out = F.coalesce("by_name", F.lit(1)) * F.coalesce("by_title", F.lit(1))
    return play_counts.groupBy("location", "level").agg(
        F.sum(n).alias("plays"),
        F.sum(F.when(all_not_null("by_exact"), n).otherwise(0)).alias("exact_resolved"),
        F.sum(F.when(all_not_null("by_name", "by_title"), n).otherwise(0)).alias(
            "loose_resolved"
        ),
        F.sum(n * fan_out).alias("loose_rows"),
    )


def find_unmatched_tracks(events: DataFrame, records: DataFrame) -> DataFrame:
    """Return each played track that has no exact catalog match, with the reason and play count."""
    catalog_entries = extract_catalog_entries(records)
    unmatched_df = unknown_to(count_plays_by_track(events), catalog_entries, LOOKUP_KEY)
    partial_keys = {
        "paired": ["artist", "song"],
        "named": ["artist"],
        "titled": ["song"],
    }
    for flag, join_key in partial_keys.items():
        catalog_keys = (
            catalog_entries.select(*join_key).distinct().withColumn(flag, F.lit(True))
        )
        unmatched_df = lookup_join(unmatched_df, catalog_keys, join_key)
    reason = (
        F.when(~all_not_null(*LOOKUP_KEY), "incomplete")
        .when(F.col("paired"), "length_differs")
        .when(F.col("named") & F.col("titled"), "not_paired")
        .when(F.col("named"), "title_unknown")
        .when(F.col("titled"), "artist_unknown")
        .otherwise("both_unknown")
    )
    return unmatched_df.select(*LOOKUP_KEY, reason.alias("reason"), "plays")


def find_ambiguous_keys(events: DataFrame, records: DataFrame) -> DataFrame:
    """Find names, titles and full lookup keys that map to multiple ids, with their play counts."""
    ambiguous_keys = (
        _explode_lookup_keys(extract_catalog_entries(records), with_id=True)
        .groupBy("key")
        .agg(F.count_distinct("id").alias("ids"), F.min("id").alias("least_id"))
        .filter(F.col("ids") > 1)
    )
    play_counts = (
        _explode_lookup_keys(count_plays_by_track(events), with_id=False)
        .groupBy("key")
        .agg(F.sum("plays").alias("plays"))
    )
    return ambiguous_keys.join(play_counts, "key", "left").select(
        "key.kind",
        F.col("key.artist").alias("artist_name"),
        F.col("key.song").alias("title"),
        F.col("key.length").alias("duration"),
        "ids",
        "least_id",
        F.coalesce("plays", F.lit(0)).alias("plays"),
    )


def _explode_lookup_keys(df: DataFrame, with_id: bool) -> DataFrame:
    """Explode each row into one row per kind of lookup ``key``, skipping keys with a null part."""

    def build_key_struct(kind: str, join_key: Sequence[str]) -> Column:
        key_fields = (
            F.when(F.lit(name in join_key), F.col(name)).alias(name)
            for name in LOOKUP_KEY
        )
        return F.when(
            all_not_null(*join_key), F.struct(F.lit(kind).alias("kind"), *key_fields)
        ).alias("key")

    lookup_structs = (
        F.struct(
            build_key_struct(kind, join_key),
            (F.col(id_column) if with_id else F.lit(None)).alias("id"),
        )
        for kind, (join_key, id_column) in _LOOKUPS.items()
    )
    return df.select("*", F.inline(F.array(*lookup_structs))).filter(
        all_not_null("key")
    )


def _as_text(attribute: str) -> Column:
    """Cast an attribute to string, preserving equality; adding zero normalizes -0.0 to 0.0."""
    value = F.col(attribute)
    return (value + 0.0 if SONG_FIELDS[attribute] == "double" else value).cast("string")
