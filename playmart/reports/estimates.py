"""Approximate reports. Tasks exchange small mergeable sketches instead of shuffling rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.model.events import TRACK_KEY, plays, filter_signed_in
from playmart.operators.rows import all_not_null, union_by_name
from playmart.schemas import Table

# 2^14 registers give a standard error of 0.8% in at most about 8 kB.
HLL_BITS = 14

# Pre-aggregate sketches into this many groups so no reducer receives a sketch from every task.
MERGE_GROUPS = 256

# Quantile sketches can only be merged in one step, so cap the number of tasks that produce them.
MAX_QUANTILE_SKETCHES = 20_000

DAILY_LISTENERS = Table(
    "daily_listeners",
    {"day": "date", "location": "string", "plays": "bigint", "listeners": "binary"},
)


def estimate_key_counts(events: DataFrame, song_records: DataFrame) -> DataFrame:
    """Return exact non-null and approximate distinct key counts in one scan per staging table."""
    return union_by_name(
        [
            _count_keys(events, users="user_id", sessions="session_id", times="ts"),
            _count_keys(song_records, songs="song_id", artists="artist_id"),
        ]
    )


def _count_keys(df: DataFrame, **key_columns: str) -> DataFrame:
    partial_aggs = df.groupBy(_merge_group()).agg(
        *(
            F.struct(
                F.count(column).alias("n"), _distinct_sketch(column).alias("keys")
            ).alias(name)
            for name, column in key_columns.items()
        )
    )
    counts = (
        F.struct(
            F.lit(name).alias("subject"),
            F.coalesce(F.sum(f"{name}.n"), F.lit(0)).alias("source_values"),
            F.hll_sketch_estimate(F.hll_union_agg(f"{name}.keys")).alias("approx_keys"),
        )
        for name in key_columns
    )
    return partial_aggs.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def daily_listeners(events: DataFrame) -> DataFrame:
    """Build ``DAILY_LISTENERS``: a play count and listener HLL sketch per day and location.

    Sketches merge losslessly, so rows from a later batch can simply be appended.
    """
    return (
        filter_signed_in(plays(events))
        .groupBy(utc_date(F.col("ts")).alias("day"), "location")
        .agg(
            F.count("*").alias("plays"), _distinct_sketch("user_id").alias("listeners")
        )
    )


def estimate_listeners_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to plays and estimated listeners per location by day, week and month."""
    period_starts = {
        "day": F.col("day"),
        "week": F.trunc("day", "week"),
        "month": F.trunc("day", "month"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return (
        daily_sketches.select(
            F.inline(F.array(*periods)), "location", "plays", "listeners"
        )
        .groupBy("grain", "period_start", "location")
        .agg(
            F.sum("plays").alias("plays"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias(
                "approx_listeners"
            ),
        )
    )


def estimate_length_quantiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of play length per month and level."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "length", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        plays(events, "ts", "length")
        .coalesce(MAX_QUANTILE_SKETCHES)
        .groupBy(F.trunc(utc_date(F.col("ts")), "month").alias("month_start"), "level")
        .agg(
            F.count("*").alias("plays"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def find_frequent_tracks(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Return every track with at least ``share`` of all plays, and none below ``share / 2``.

    A frequent-items sketch with ``20 / share`` counters has an error below ``share / 5``, so a
    threshold halfway between the two bounds satisfies both guarantees.
    """
    num_counters = math.ceil(20 / share)
    partial_sketches = (
        plays(events, *TRACK_KEY)
        .select(F.to_json(F.struct(*TRACK_KEY)).alias("track"))
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("plays"),
            F.call_function(
                "approx_top_k_accumulate", "track", F.lit(num_counters)
            ).alias("sketch"),
        )
    )
    # Spark fails when combining zero sketches. Grouping by a constant avoids this on empty input.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("plays").alias("total_plays"),
        F.call_function("approx_top_k_combine", "sketch", F.lit(num_counters)).alias(
            "sketch"
        ),
    )
    top_tracks = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(math.ceil(2 / share))
    )
    return (
        merged_sketch.select(F.inline(top_tracks), "total_plays")
        .filter(F.col("count") >= 0.75 * share * F.col("total_plays"))
        .withColumn("track", F.from_json("item", "artist string, song string"))
        .select("track.*", F.col("count").alias("approx_plays"), "total_plays")
    )


def _distinct_sketch(column: str) -> Column:
    """Build an HLL sketch of a column, hashing first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.when(all_not_null(column), F.xxhash64(column)), HLL_BITS)


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
