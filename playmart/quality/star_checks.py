"""Checks for the star schema constraints that Parquet cannot enforce."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.model.events import plays
from playmart.operators.joins import lookup_join, unknown_to
from playmart.operators.keys import count_rows_by_key, find_duplicate_keys
from playmart.operators.rows import all_not_null, union_by_name
from playmart.schemas import (
    ARTISTS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TIME,
    USERS,
    Table,
)

log = logging.getLogger(__name__)

TableReader = Callable[[Table], DataFrame]

_DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
_STAGING_TABLE_BY_DIMENSION = {
    USERS.name: STAGING_EVENTS,
    SONGS.name: STAGING_SONGS,
    ARTISTS.name: STAGING_SONGS,
}


class ValidationResult(NamedTuple):
    passed: bool
    findings: DataFrame


def evaluate_checks(checks: DataFrame) -> ValidationResult:
    """Collect and log the results, one row per check. Pass only if all rows have ``passed``."""
    results = checks.toArrow()
    findings = results.to_pylist()
    for finding in findings:
        log.info("%s", finding)
    failed_count = sum(not finding["passed"] for finding in findings)
    log.info(
        "%s: %d of %d checks failed",
        "FAIL" if failed_count else "PASS",
        failed_count,
        len(findings),
    )
    return ValidationResult(
        not failed_count, checks.sparkSession.createDataFrame(results)
    )


def check_resolved_plays(songplays: DataFrame) -> DataFrame:
    """Count plays with both ids, only one, or neither. The check fails if no play is resolved."""
    has_song = all_not_null("song_id")
    has_artist = all_not_null("artist_id")
    counts = songplays.agg(
        F.count("*").alias("plays"),
        F.count_if(has_song & has_artist).alias("resolved"),
        F.count_if(has_song & ~has_artist).alias("song_only"),
        F.count_if(~has_song & has_artist).alias("artist_only"),
        F.count_if(~has_song & ~has_artist).alias("unresolved"),
    )
    return counts.withColumn("passed", F.col("resolved") > 0)


def completeness(read: TableReader) -> DataFrame:
    """Compare the distinct staged keys of users, songs and artists with the stored rows."""

    def compare_keys(table: Table) -> DataFrame:
        (key,) = table.key
        key_counts = count_rows_by_key(
            key,
            staged=read(_STAGING_TABLE_BY_DIMENSION[table.name]),
            stored=read(table),
        )
        is_staged, is_stored = (
            all_not_null(key) & (F.col(side) > 0) for side in ("staged", "stored")
        )
        return key_counts.agg(
            F.lit(table.name).alias("subject"),
            _sum_or_zero(F.when(is_staged, F.col("staged"))).alias("source_values"),
            F.count_if(is_staged).alias("source_keys"),
            _sum_or_zero(F.col("stored")).alias("target_rows"),
            F.count_if(is_staged & ~is_stored).alias("missing_keys"),
            F.count_if(is_stored & ~is_staged).alias("extra_keys"),
        )

    comparison_df = union_by_name(map(compare_keys, (USERS, SONGS, ARTISTS)))
    return comparison_df.withColumn(
        "passed", F.col("source_keys") == F.col("target_rows")
    )


def find_duplicate_dimension_keys(read: TableReader) -> DataFrame:
    """Find duplicate keys in each dimension; a single version means the rows are identical."""
    return union_by_name(
        find_duplicate_keys(read(table), table.key).select(
            F.lit(table.name).alias("table_name"),
            F.col(*table.key).cast("string").alias("key_value"),
            "copies",
            "versions",
        )
        for table in _DIMENSIONS
    )


def find_orphan_keys(read: TableReader) -> DataFrame:
    """Find foreign keys in the fact table with no matching dimension row. Nulls are ignored."""
    songplays = read(SONGPLAYS)

    def find_missing_keys(table: Table) -> DataFrame:
        (key,) = table.key
        referenced_keys = (
            songplays.filter(all_not_null(key))
            .groupBy(key)
            .agg(
                F.count("*").alias("plays"),
                F.min("songplay_id").alias("first_songplay_id"),
            )
        )
        return unknown_to(referenced_keys, read(table), table.key).select(
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("missing_value"),
            "plays",
            "first_songplay_id",
        )

    return union_by_name(map(find_missing_keys, _DIMENSIONS))


def find_mispaired_plays(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Find song-artist pairs in the fact table where the catalog credits only other artists.

    Foreign key checks cannot detect these, because each id is valid on its own.
    """
    id_columns = ["song_id", "artist_id"]
    pairs = (
        songplays.filter(all_not_null(*id_columns))
        .groupBy(*id_columns)
        .agg(
            F.count("*").alias("plays"), F.min("songplay_id").alias("first_songplay_id")
        )
    )
    credited_artists = songs.groupBy("song_id").agg(
        F.min("artist_id").alias("credited_artist_id")
    )
    return lookup_join(
        unknown_to(pairs, songs, id_columns), credited_artists, ["song_id"], "inner"
    )


def check_required_columns(events: DataFrame, records: DataFrame) -> DataFrame:
    """Before a load, count the staged rows that would violate each NOT NULL constraint."""
    play_mapping = {
        "songplays.start_time": "ts",
        "songplays.user_id": "user_id",
        "songplays.session_id": "session_id",
        "users.last_name": "last_name",
    }
    event_mapping = {"users.user_id": "user_id", "time.start_time": "ts"}
    record_mapping = {
        "songs.song_id": "song_id",
        "songs.title": "title",
        "songs.artist_id": "artist_id",
        "artists.artist_id": "artist_id",
        "artists.name": "artist_name",
    }
    null_counts = union_by_name(
        [
            _count_nulls(plays(events), play_mapping),
            _count_nulls(events, event_mapping),
            _count_nulls(records, record_mapping),
        ]
    )
    return null_counts.withColumn("passed", F.col("null_rows") == 0)


def audit(read: TableReader, dimensions_only: bool = False) -> DataFrame:
    """Return the number of ``violations`` per check and subject, and whether it ``passed``.

    Dimensions are checked for duplicates and completeness; unless ``dimensions_only``, the fact
    table is checked for foreign keys and resolved plays. All checks on a key share one aggregation.
    """

    def check_keys(table: Table) -> DataFrame:
        (key,) = table.key
        stored_count = F.col("stored")
        input_dfs = {"stored": read(table)}
        violations = {"no_duplicates": F.count_if(stored_count > 1)}
        if table.name in _STAGING_TABLE_BY_DIMENSION:
            input_dfs["staged"] = read(_STAGING_TABLE_BY_DIMENSION[table.name]).filter(
                all_not_null(key)
            )
            violations["completeness"] = F.abs(
                _sum_or_zero(stored_count) - F.count_if(F.col("staged") > 0)
            )
        if not dimensions_only:
            input_dfs["used"] = read(SONGPLAYS).filter(all_not_null(key))
            violations["foreign_key"] = _sum_or_zero(
                F.when(stored_count == 0, F.col("used"))
            )
        return _summarize_violations(
            count_rows_by_key(key, **input_dfs), table.name, violations
        )

    findings = [check_keys(table) for table in _DIMENSIONS]
    if not dimensions_only:
        none_resolved = (F.count_if(all_not_null("song_id", "artist_id")) == 0).cast(
            "bigint"
        )
        findings.append(
            _summarize_violations(
                read(SONGPLAYS), SONGPLAYS.name, {"resolved": none_resolved}
            )
        )
    return union_by_name(findings).withColumn("passed", F.col("violations") == 0)


def _summarize_violations(
    df: DataFrame, subject: str, violations: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(*(count.alias(name) for name, count in violations.items()))
    return totals.unpivot([], list(violations), "check_name", "violations").select(
        "check_name", F.lit(subject).alias("subject"), "violations"
    )


def _count_nulls(df: DataFrame, source_by_target: Mapping[str, str]) -> DataFrame:
    counts = (
        F.struct(
            F.lit(target).alias("target_column"),
            F.count("*").alias("rows_checked"),
            (F.count("*") - F.count(source)).alias("null_rows"),
        )
        for target, source in source_by_target.items()
    )
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
