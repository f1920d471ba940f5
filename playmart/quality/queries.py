"""Query entry points that run each data quality check on the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.rows import union_by_name
from playmart.quality import catalog_checks, delivery_checks, feed_checks, star_checks
from playmart.schemas import (
    DELIVERED_EVENTS,
    EVENT_EXPORT,
    LOG_LINES,
    SONG_FILES,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.tables import read_table


def resolved_play_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the load resolved at least one play, which fails if the catalog was missing.

    Returns one row with the counts of plays that have both ids, only one, or neither.
    """
    return star_checks.check_resolved_plays(read_table(spark, data_dir, SONGPLAYS))


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row counts of users, songs and artists match their distinct staged keys.

    Missing and extra keys can cancel out in the totals, so both are also counted separately.
    """
    return star_checks.completeness(partial(read_table, spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate dimension keys, which would cause join fan-out.

    A key with one version has exact duplicates; a key with more has conflicting rows.
    """
    return star_checks.find_duplicate_dimension_keys(
        partial(read_table, spark, data_dir)
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the user, song, artist and time keys in the fact table that have no dimension row.

    Returns one row per column and value, with the number of plays an inner join would drop.
    """
    return star_checks.find_orphan_keys(partial(read_table, spark, data_dir))


def not_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a load, count staged rows that would violate the star schema's NOT NULL constraints.

    Returns one row per required column. Empty strings do not count as null.
    """
    return star_checks.check_required_columns(*_read_staging_tables(spark, data_dir))


def warehouse_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the completeness, duplicate, foreign-key and resolved-play checks as one report.

    Returns one row per check and subject, with its violation count. All checks run even if some
    fail, and the overall result is logged.
    """
    checks = star_checks.audit(partial(read_table, spark, data_dir))
    return star_checks.evaluate_checks(checks).findings


def json_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log lines and song files that cannot be loaded, so that they can be redelivered.

    Each row has the source location, the full raw text and the reason: either the record is not a
    single JSON object, or a numeric field has an invalid value.
    """
    return feed_checks.find_json_rejects(
        read_table(spark, data_dir, LOG_LINES), read_table(spark, data_dir, SONG_FILES)
    )


def export_number_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids and lengths of exported plays that fail numeric parsing for the query tables.

    Returns one row per input row and field, classified as missing, empty or malformed.
    """
    return feed_checks.find_number_rejects(read_table(spark, data_dir, EVENT_EXPORT))


def query_table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the key design of the three query tables against the exported plays.

    Returns one row per table, with the number of plays that key collisions would overwrite and the
    row count of its largest partition.
    """
    return feed_checks.audit_query_table_keys(read_table(spark, data_dir, EVENT_EXPORT))


def export_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the items of exported sessions that differ between the CSV export and the JSON log.

    Each item is either missing from one feed or differs in the fields listed in its row.
    """
    return feed_checks.reconcile_export(
        read_table(spark, data_dir, EVENT_EXPORT),
        read_table(spark, data_dir, STAGING_EVENTS),
    )


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List songs and artists with conflicting records, where deduplication loses information.

    Returns one row per id and attribute, with the number of records that differ from the first.
    """
    return catalog_checks.find_attribute_conflicts(
        read_table(spark, data_dir, STAGING_SONGS)
    )


def staged_records_per_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged records and songs per artist id, for reconciliation with the artists table.

    Records with a null artist id are grouped into a separate row.
    """
    return catalog_checks.records_per_artist(read_table(spark, data_dir, STAGING_SONGS))


def match_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of exact and loose matching on the same plays.

    Returns one row per location and level, with the number of plays each rule resolves and the
    number of fact rows after the loose rule's join fan-out.
    """
    return catalog_checks.compare_match_rules(*_read_staging_tables(spark, data_dir))


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why plays match no song, so that catalog gaps can be prioritized by impact.

    Returns one row per unmatched artist, title and length, with the play count and the reason.
    """
    return catalog_checks.find_unmatched_tracks(*_read_staging_tables(spark, data_dir))


def ambiguous_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names, titles and full lookup keys that map to multiple ids.

    These keys force a tie-break in exact matching and cause fan-out in loose matching. Each row
    includes the number of affected plays.
    """
    return catalog_checks.find_ambiguous_keys(*_read_staging_tables(spark, data_dir))


def mispaired_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List song-artist pairs in the fact table where the catalog credits only other artists.

    Loose matching produces these when artists share a name or songs a title. One row per pair.
    """
    return star_checks.find_mispaired_plays(
        read_table(spark, data_dir, SONGPLAYS), read_table(spark, data_dir, SONGS)
    )


def unread_json_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON keys that are delivered but never loaded, to detect schema drift.

    Returns one row per feed and key, with the known key that it may be a misspelling of.
    """
    return delivery_checks.find_unmapped_keys(
        read_table(spark, data_dir, LOG_LINES), read_table(spark, data_dir, SONG_FILES)
    )


def overlapping_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the log files that overlap another file and would load duplicate events.

    Returns one row per such file, with its line count and how many lines an earlier file also has.
    """
    return delivery_checks.find_overlapping_files(
        read_table(spark, data_dir, LOG_LINES)
    )


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with an unusually low or high event volume, or with no delivery at all.

    Returns one row per delivery day, compared with the median of the previous week.
    """
    return delivery_checks.check_daily_volumes(
        read_table(spark, data_dir, DELIVERED_EVENTS)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the staging tables, to inspect the input before a load.

    Returns one row per column: null, empty and padded counts, max string size and numeric range.
    """
    return union_by_name(
        delivery_checks.profile_columns(read_table(spark, data_dir, table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (STAGING_EVENTS, STAGING_SONGS)
    )


def _read_staging_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, STAGING_EVENTS), read_table(
        spark, data_dir, STAGING_SONGS
    )
