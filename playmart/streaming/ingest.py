"""Activity log ingestion: load raw files into staging and deduplicate redelivered events."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.model.events import is_play
from playmart.operators.joins import split_by_bloom_filter, unknown_to
from playmart.operators.rows import union_by_name
from playmart.schemas import (
    EVENT_FIELDS,
    REJECTED_LOG_LINES,
    STAGING_EVENTS,
    Table,
    by_day,
)
from playmart.scratch import materialize
from playmart.sinks.changes import Change, append, build_partition_filter
from playmart.sinks.warehouse import Warehouse
from playmart.sources.json_records import BLANK, parse_log_lines
from playmart.streaming.runner import start_json_stream, start_stream

INGESTED_EVENTS = Table("ingested_events", {"path": "string", **EVENT_FIELDS})
FILE_LEDGER = Table(
    "file_ledger",
    {
        "path": "string",
        **dict.fromkeys(
            ["lines", "blank_lines", "broken_lines", "events", "plays"], "bigint"
        ),
    },
)
UNIQUE_EVENTS = replace(
    STAGING_EVENTS,
    name="unique_events",
    partition_by=by_day("ts"),
    sort_by=("ts", "event_id"),
)

_EVENTS_WITH_DIGEST = replace(UNIQUE_EVENTS, compression="zstd").with_columns(
    digest="binary"
)


def ingest_log_files(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest the events of each ``.json`` file that lands under ``folder``, exactly once.

    A file's events, rejected lines and ledger entry are committed atomically.
    """

    def build_changes(lines: DataFrame) -> list[Change]:
        reason = F.col("reason")
        file_counts = lines.groupBy("path").agg(
            F.count("*").alias("lines"),
            F.count_if(reason == BLANK).alias("blank_lines"),
            F.count_if(reason != BLANK).alias("broken_lines"),
            F.count_if(reason.isNull()).alias("events"),
            F.count_if(reason.isNull() & is_play()).alias("plays"),
        )
        records = lines.filter(~reason.eqNullSafe(BLANK))
        return [
            append(INGESTED_EVENTS, records, rejects=REJECTED_LOG_LINES),
            append(FILE_LEDGER, file_counts),
        ]

    parse = partial(parse_log_lines, keep_blank=True)
    return start_json_stream(
        "log_files", folder, warehouse, parse, build_changes, interval, by_line=True
    )


def deduplicate_events(
    events: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events, keeping the first occurrence's ID however late a duplicate arrives.

    Duplicates share a timestamp, so a batch is compared only with the day partitions it has events
    for. Only one column is read from them: the SHA-256 digest of each event's fields. Events are
    compared in full only when their digest prefixes collide; all others are new.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        stored = warehouse.read(
            _EVENTS_WITH_DIGEST, build_partition_filter(UNIQUE_EVENTS, batch)
        )
        candidate_keys = materialize(
            _find_duplicate_candidates(batch, stored), "repeats"
        )
        batch_candidates, unique_events = split_by_bloom_filter(
            batch, F.xxhash64(*EVENT_FIELDS), candidate_keys.select("hash")
        )
        stored_candidates, _ = split_by_bloom_filter(
            stored, _prefix(F.col("digest")), candidate_keys.select("prefix")
        )
        deduplicated = batch_candidates.groupBy(*EVENT_FIELDS).agg(
            F.min("event_id").alias("event_id")
        )
        new_events = unknown_to(
            deduplicated.select("*", _row_hash()), stored_candidates, ["digest"]
        )
        return [
            append(
                _EVENTS_WITH_DIGEST,
                union_by_name([unique_events.select("*", _row_hash()), new_events]),
            )
        ]

    staged_events = events.select(*STAGING_EVENTS.columns)
    return start_stream(
        "unique_events", staged_events, warehouse, build_changes, interval
    )


def _find_duplicate_candidates(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each digest ``prefix`` that a batch event shares with another batch or stored row.

    The accompanying ``hash`` locates the event in the batch more cheaply than recomputing its digest.
    """
    batch_hashes = batch.select(
        _prefix(_row_hash()).alias("prefix"), F.xxhash64(*EVENT_FIELDS).alias("hash")
    )
    return (
        union_by_name(
            [batch_hashes, stored.select(_prefix(F.col("digest")).alias("prefix"))]
        )
        .groupBy("prefix")
        .agg(F.count("*").alias("copies"), F.collect_set("hash").alias("hashes"))
        .filter(F.col("copies") > 1)
        .select("prefix", F.explode("hashes").alias("hash"))
    )


def _prefix(digest: Column) -> Column:
    """Return the first seven bytes of a digest as an integer."""
    return F.conv(F.hex(F.substring(digest, 1, 7)), 16, 10).cast("bigint")


def _row_hash() -> Column:
    """Hash the event fields with SHA-256. Strings are hashed as bytes; adding 0 normalizes -0.0."""
    fields = (
        F.col(name).cast("binary") if data_type == "string" else F.col(name) + 0
        for name, data_type in EVENT_FIELDS.items()
    )
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)).alias("digest")
