"""Reports on the stored star schema.

Key uniqueness is not enforced, so each dimension is deduplicated to one row per join key before
it is joined. This prevents duplicate dimension rows from inflating play counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model.dimensions import get_current_artists
from playmart.model.events import listener
from playmart.operators.cooccurrence import top_cooccurring_items
from playmart.operators.dedup import keep_first, keep_last, nulls_last
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.operators.rows import all_not_null


def played_song_ids(songplays: DataFrame) -> DataFrame:
    """Return the distinct song ids in the fact table in ascending order, with null last."""
    return songplays.select("song_id").distinct().orderBy(F.asc_nulls_last("song_id"))


def plays_by_location_level(songplays: DataFrame) -> DataFrame:
    """Count plays with a known level per location and level; sort by level desc, nulls first."""
    counts = songplays.groupBy("location", "level").agg(F.count("level").alias("plays"))
    return counts.orderBy(F.desc_nulls_first("level"), "location")


def get_song_plays(
    songplays: DataFrame, songs: DataFrame, artists: DataFrame, song_id: str
) -> DataFrame:
    """Return every play of one song, enriched with details of the song and the play's artist."""
    song_filter = F.col("song_id") == song_id
    song_columns = ["title", "year", "duration"]
    song = keep_first(
        songs.filter(song_filter), ["song_id"], nulls_last(*song_columns), song_columns
    )
    # Safe to broadcast: at most one row remains after filtering and deduplication.
    enriched_plays = songplays.filter(song_filter).join(
        F.broadcast(song), "song_id", "left"
    )
    return _with_artist(enriched_plays, artists, "name", "location").select(
        *songplays.columns, *song_columns, "artist_name", "artist_location"
    )


def songs_with_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Denormalize the catalog by adding the artist's name and location to each song."""
    joined = _with_artist(songs, artists, "name", "location")
    return joined.select(*songs.columns, "artist_name", "artist_location")


def artist_overview(
    artists: DataFrame, songs: DataFrame, songplays: DataFrame
) -> DataFrame:
    """Return each artist's current row with counts of catalog songs, plays and listeners."""
    song_counts = songs.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs")
    )
    play_stats = (
        songplays.filter(all_not_null("artist_id"))
        .groupBy("artist_id")
        .agg(
            F.count("*").alias("plays"), F.count_distinct(listener()).alias("listeners")
        )
    )
    return (
        get_current_artists(artists)
        .join(song_counts, "artist_id", "left")
        .join(play_stats, "artist_id", "left")
        .fillna(0, ["songs", "plays", "listeners"])
    )


def top_artists_by_location(
    songplays: DataFrame, artists: DataFrame, k: int = 5
) -> DataFrame:
    """Rank the ``k`` most played artists per location, with their share of its matched plays."""
    counts = (
        songplays.filter(all_not_null("location", "artist_id"))
        .groupBy("location", "artist_id")
        .agg(F.count("*").alias("plays"))
    )
    totals = counts.groupBy("location").agg(F.sum("plays").alias("total"))
    top_artists = top_k(
        counts, ["location"], [F.desc("plays"), "artist_id"], k, "chart_position"
    )
    return _with_artist(
        lookup_join(top_artists, totals, ["location"]), artists, "name"
    ).select(
        "location",
        "chart_position",
        "artist_id",
        "artist_name",
        "plays",
        (F.col("plays") / F.col("total")).alias("share"),
    )


def plays_by_weekday_hour(
    songplays: DataFrame, times: DataFrame, users: DataFrame
) -> DataFrame:
    """Count plays and listeners by weekday, hour, gender and level; unmatched attributes are null."""
    time_lookup = times.select("start_time", "weekday", "hour").distinct()
    gender_lookup = keep_last(users, ["user_id"], ["user_key"], ["gender"])
    user_play_counts = (
        lookup_join(songplays, time_lookup, ["start_time"])
        .groupBy("weekday", "hour", "level", "user_id")
        .agg(F.count("*").alias("plays"))
    )
    return (
        lookup_join(user_play_counts, gender_lookup, ["user_id"])
        .groupBy("weekday", "hour", "gender", "level")
        .agg(F.sum("plays").alias("plays"), F.count(listener()).alias("listeners"))
    )


def reach_by_decade(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count played and unplayed songs per release decade. Year 0 is treated as unknown."""
    year = F.min(F.when(F.col("year") > 0, F.col("year")))
    song_decades = songs.groupBy("song_id").agg((year - year % 10).alias("decade"))
    play_counts = songplays.groupBy("song_id").agg(F.count("*").alias("plays"))
    return (
        song_decades.join(play_counts, "song_id", "left")
        .groupBy("decade")
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.count_if(F.col("plays").isNull()).alias("unplayed_songs"),
            F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        )
    )


def songs_by_id(songs: DataFrame, song_ids: Sequence[str]) -> DataFrame:
    """Return all rows for the given ids. Predicate pushdown allows data skipping on sorted files."""
    return songs.filter(F.col("song_id").isin(*song_ids))


def top_cooccurring_songs(songplays: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` songs that co-occur in the most sessions with each catalog-matched song."""
    basket_items = songplays.filter(all_not_null("song_id")).select(
        F.col("session_id").alias("basket"), F.col("song_id").alias("item")
    )
    return top_cooccurring_items(basket_items, k).toDF(
        "song_id", "neighbour_rank", "other_song_id", "shared_sessions", "overlap"
    )


def _with_artist(df: DataFrame, artists: DataFrame, *columns: str) -> DataFrame:
    prefixed_columns = [F.col(name).alias(f"artist_{name}") for name in columns]
    current_artists = keep_last(
        artists, ["artist_id"], ["artist_key"], prefixed_columns
    )
    return lookup_join(df, current_artists, ["artist_id"])
