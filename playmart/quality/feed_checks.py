"""Source feed checks: rejected records and reconciliation between feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import parse_whole_number
from playmart.model import query_tables
from playmart.operators.dedup import keep_last
from playmart.operators.joins import semi_join
from playmart.operators.rows import all_not_null, union_by_name
from playmart.schemas import Table
from playmart.sources.json_records import parse_log_lines, parse_song_files

_ITEM_KEY = ["session_id", "item_in_session"]

# Timestamps are excluded because the export rounds them.
_RECONCILED_FIELDS = ("artist", "level", "page", "song", "user_id")


def find_json_rejects(log_lines: DataFrame, song_files: DataFrame) -> DataFrame:
    """Return the numbered log lines and the song files that cannot be loaded, with the reason."""
    feeds = {
        "log": parse_log_lines(log_lines),
        "song": parse_song_files(song_files).withColumn("line_no", F.lit(1)),
    }
    return union_by_name(
        parsed_df.filter(all_not_null("reason")).select(
            F.lit(feed).alias("feed"), "path", "line_no", "reason", "raw_text"
        )
        for feed, parsed_df in feeds.items()
    )


def find_number_rejects(export: DataFrame) -> DataFrame:
    """Return each numeric field of an exported play that fails to parse for the query tables."""
    field_structs = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col(name).alias("raw_value"),
            parse(F.col(name)).isNull().alias("bad"),
        )
        for name, parse in query_tables.NUMBER_PARSERS.items()
    )
    raw_value = F.col("raw_value")
    reason = (
        F.when(raw_value.isNull(), "missing")
        .when(raw_value == "", "empty")
        .otherwise("malformed")
    )
    return (
        query_tables.filter_exported_plays(export)
        .select("row_id", F.inline(F.array(*field_structs)))
        .filter("bad")
        .select("row_id", "field_name", "raw_value", reason.alias("reason"))
    )


def audit_query_table_keys(export: DataFrame) -> DataFrame:
    """Report the plays overwritten by key collisions and the largest partition per query table."""

    def compute_key_stats(table: Table) -> DataFrame:
        key_counts = (
            query_tables.get_valid_rows(export, table, table.key)
            .groupBy(*table.key)
            .count()
        )
        partition_counts = key_counts.groupBy(
            *query_tables.PARTITION_KEYS[table.name]
        ).agg(F.sum("count").alias("rows"), F.count("*").alias("keys"))
        return partition_counts.agg(
            F.lit(table.name).alias("table_name"),
            F.sum("rows").alias("input_rows"),
            F.sum("keys").alias("distinct_keys"),
            (F.sum("rows") - F.sum("keys")).alias("overwritten_rows"),
            F.count("*").alias("partition_count"),
            F.max("keys").alias("largest_partition"),
        )

    return union_by_name(map(compute_key_stats, query_tables.QUERY_TABLES)).fillna(0)


def reconcile_export(export: DataFrame, events: DataFrame) -> DataFrame:
    """Find items of exported sessions that are missing from one feed or differ between the two.

    Each feed is deduplicated to the latest record per item. As in CSV, null and '' are equal.
    """
    compared_fields = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in _RECONCILED_FIELDS)
    )
    exported_df = export.withColumns(
        {name: parse_whole_number(F.col(name)) for name in _ITEM_KEY}
    )
    exported_df = exported_df.filter(all_not_null(*_ITEM_KEY))
    logged_df = semi_join(
        events.filter(all_not_null(*_ITEM_KEY)), exported_df, ["session_id"]
    )
    joined_df = keep_last(
        exported_df, _ITEM_KEY, ["row_id"], [compared_fields.alias("exported")]
    ).join(
        keep_last(
            logged_df.withColumn(
                "item_in_session", F.col("item_in_session").cast("bigint")
            ),
            _ITEM_KEY,
            ["event_id"],
            [compared_fields.alias("logged")],
        ),
        _ITEM_KEY,
        "full",
    )

    export_item = F.col("exported")
    log_item = F.col("logged")
    differing_fields = (
        F.when(export_item[name] != log_item[name], name) for name in _RECONCILED_FIELDS
    )
    finding = F.when(log_item.isNull(), "only_export").when(
        export_item.isNull(), "only_log"
    )
    return joined_df.filter(~export_item.eqNullSafe(log_item)).select(
        *_ITEM_KEY,
        finding.otherwise("differs").alias("finding"),
        F.when(export_item != log_item, F.concat_ws(",", *differing_fields)).alias(
            "differing_fields"
        ),
    )
