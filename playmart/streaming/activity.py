"""Streaming aggregation of plays by hour and by listening session."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.calendar import MILLIS_PER_DAY, hour_start
from playmart.model.events import days_late, plays, filter_signed_in
from playmart.operators.intervals import merge_intervals
from playmart.schemas import DELIVERED_EVENTS, TOTAL_SECONDS, Table, by_day
from playmart.sinks.changes import (
    Change,
    append,
    overwrite,
    build_partition_filter,
    upsert,
)
from playmart.sinks.warehouse import Warehouse
from playmart.streaming.runner import start_stream

_METRIC_FIELDS = {"plays": "bigint", "seconds": TOTAL_SECONDS}

HOURLY_PLAYS = Table(
    "hourly_plays",
    {"hour_start": "bigint", "location": "string", "level": "string", **_METRIC_FIELDS},
    key=("hour_start", "location", "level"),
    partition_by=by_day("hour_start"),
    sort_by=("hour_start", "location"),
)
LATE_PLAYS = replace(DELIVERED_EVENTS, name="late_plays")
LISTENING_SESSIONS = Table(
    "listening_spells",
    {"user_id": "string", "start_ts": "bigint", "end_ts": "bigint", **_METRIC_FIELDS},
    key=("user_id", "end_ts"),
    partition_by=by_day("end_ts"),
    sort_by=("user_id", "start_ts"),
    deleted_if="plays = 0",
)


def count_hourly_plays(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_days_late: int = 2,
) -> StreamingQuery:
    """Aggregate plays and seconds by hour, location and level; route late plays to ``LATE_PLAYS``.

    Lateness is based on each play's delivery date and ``max_days_late``, not a watermark, so counts
    do not depend on batch boundaries. A batch overwrites only the day partitions it affects.
    """

    def build_changes(batch: DataFrame) -> list[Change]:
        is_too_late = F.coalesce(days_late() > max_days_late, F.lit(False))
        on_time_plays = _with_play_metrics(batch.filter(~is_too_late)).withColumn(
            "hour_start", hour_start(F.col("ts"))
        )
        partition_filter = build_partition_filter(HOURLY_PLAYS, on_time_plays)
        totals = (
            warehouse.read(HOURLY_PLAYS, partition_filter)
            .unionByName(on_time_plays.select(*HOURLY_PLAYS.columns))
            .groupBy(*HOURLY_PLAYS.key)
            .agg(*(F.sum(name).alias(name) for name in _METRIC_FIELDS))
        )
        return [
            overwrite(HOURLY_PLAYS, totals, partition_filter),
            append(LATE_PLAYS, batch.filter(is_too_late)),
        ]

    return start_stream(
        "hourly_plays", plays(events, "ts"), warehouse, build_changes, interval
    )


def track_listening_spells(
    events: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_minutes: int = 30,
) -> StreamingQuery:
    """Sessionize each user's plays, ending a session after ``gap_minutes`` without a play.

    A late play may extend an existing session or merge two. Sessions are partitioned by end day. A
    batch merges only its own users' sessions from its first day onward and upserts only changed rows.
    """
    gap_ms = gap_minutes * 60_000

    def build_changes(batch: DataFrame) -> list[Change]:
        (min_start_ts,) = batch.agg(F.min("start_ts")).first()
        if min_start_ts is None:
            return []
        first_day = (min_start_ts - gap_ms) // MILLIS_PER_DAY
        user_ids = batch.select("user_id")
        stored = warehouse.read(
            LISTENING_SESSIONS, lambda day: day >= first_day, only=user_ids
        )
        sessions = merge_intervals(
            stored.unionByName(batch), ["user_id"], "start_ts", "end_ts", gap_ms
        )
        stored_counts = stored.select(
            *LISTENING_SESSIONS.key, F.col("plays").alias("stored_plays")
        )
        # A session merged into another ends up with zero plays, which marks it for deletion.
        joined = sessions.join(
            stored_counts, list(LISTENING_SESSIONS.key), "full"
        ).fillna(0)
        changed = joined.filter(F.col("plays") != F.col("stored_plays"))
        return [upsert(LISTENING_SESSIONS, changed.drop("stored_plays"))]

    play_intervals = (
        _with_play_metrics(filter_signed_in(plays(events)))
        .withColumns({"start_ts": F.col("ts"), "end_ts": F.col("ts")})
        .select(*LISTENING_SESSIONS.columns)
    )
    return start_stream(
        "listening_spells", play_intervals, warehouse, build_changes, interval
    )


def _with_play_metrics(play_events: DataFrame) -> DataFrame:
    seconds = F.coalesce("length", F.lit(0)).cast(TOTAL_SECONDS)
    return play_events.withColumns(
        {"plays": F.lit(1).cast("bigint"), "seconds": seconds}
    )
