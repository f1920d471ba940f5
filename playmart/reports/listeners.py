"""User-level reports. None requires all of a user's events to be in a single partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import epoch_day
from playmart.model.events import (
    EVENT_ORDER,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    is_play,
    plays,
    filter_signed_in,
    total_seconds,
)
from playmart.operators.dedup import keep_last
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import (
    first_after,
    last_before,
    rows_after,
    rows_before,
    scan,
)
from playmart.operators.rows import all_not_null, union_by_name
from playmart.scratch import materialize


def listening_profiles(events: DataFrame) -> DataFrame:
    """Summarize each user's listening totals, distinct tracks, active days and top artist."""
    user_plays = filter_signed_in(plays(events))
    user_artist_stats = user_plays.groupBy("user_id", "artist").agg(
        F.count("*").alias("plays"),
        F.count_distinct("song").alias("tracks"),
        F.sum("length").alias("length"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    has_artist = all_not_null("artist")
    artist_sort_key = F.when(has_artist, F.struct(-F.col("plays"), "artist"))
    listening_stats = user_artist_stats.groupBy("user_id").agg(
        F.sum("plays").alias("plays"),
        F.sum(F.when(has_artist, F.col("tracks")).otherwise(0)).alias("tracks"),
        total_seconds("length").alias("seconds"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("artist", artist_sort_key).alias("top_artist"),
    )
    activity_stats = (
        user_plays.select("user_id", "session_id", epoch_day(F.col("ts")).alias("day"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("day").alias("active_days"),
        )
    )
    leading_columns = ["user_id", "plays", "sessions", "active_days"]
    return listening_stats.join(activity_stats, "user_id").select(
        *leading_columns,
        *(name for name in listening_stats.columns if name not in leading_columns),
    )


def daily_subscriber_counts(events: DataFrame) -> DataFrame:
    """Count free and paid users at the end of each UTC day, with daily upgrades and downgrades.

    Events are first reduced to the last level per user and day, so each user's window partition
    has at most one row per day, however active the user is.
    """
    level_events = filter_signed_in(events).filter(F.col("level").isin("free", "paid"))
    end_of_day_levels = keep_last(
        level_events.withColumn("day", epoch_day(F.col("ts"))),
        ["user_id", "day"],
        EVENT_ORDER,
        [(F.col("level") == "paid").alias("paid")],
    )
    is_paid = F.col("paid")
    was_paid = F.col("was_paid")
    user_window = Window.partitionBy("user_id").orderBy("day")
    daily_changes = (
        end_of_day_levels.withColumn("was_paid", F.lag(is_paid).over(user_window))
        .groupBy("day")
        .agg(
            F.count_if(was_paid.isNull() & ~is_paid).alias("new_free"),
            F.count_if(was_paid.isNull() & is_paid).alias("new_paid"),
            F.count_if(~was_paid & is_paid).alias("upgrades"),
            F.count_if(was_paid & ~is_paid).alias("downgrades"),
        )
    )
    net_upgrades = F.col("upgrades") - F.col("downgrades")
    cumulative_window = Window.orderBy("day")
    return daily_changes.select(
        F.date_from_unix_date(F.col("day").try_cast("int")).alias("balance_date"),
        *daily_changes.columns[1:],
        F.sum(F.col("new_free") - net_upgrades)
        .over(cumulative_window)
        .alias("free_users"),
        F.sum(F.col("new_paid") + net_upgrades)
        .over(cumulative_window)
        .alias("paid_users"),
    )


def level_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of subscription levels, which the users table overwrites."""
    level = F.col("level")
    level_events = (
        filter_signed_in(events)
        .filter(all_not_null("level"))
        .select("user_id", *EVENT_ORDER, level)
    )
    with_previous_level = scan(
        level_events,
        ["user_id"],
        EVENT_ORDER,
        before=last_before(level),
        left=rows_after(),
    )
    level_changes = materialize(
        with_previous_level.filter(~level.eqNullSafe(F.col("before"))), "level-changes"
    )
    periods = scan(
        level_changes,
        ["user_id"],
        EVENT_ORDER,
        earlier=rows_before(),
        following=first_after(F.struct("ts", "left")),
    )
    return periods.select(
        "user_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        level,
        F.col("ts").alias("valid_from"),
        F.col("following.ts").alias("valid_to"),
        (F.col("left") - F.coalesce("following.left", F.lit(-1))).alias("events"),
    )


def upgrade_funnel(events: DataFrame) -> DataFrame:
    """Return when each free listener first saw the offer, submitted it and played as a paid user.

    A stage counts only if it occurs at or after the previous stage.
    """
    (first_stage, entry_condition), *later_stages = {
        "free_play_ts": is_play() & (F.col("level") == "free"),
        "offer_ts": F.col("page") == UPGRADE_PAGE,
        "submit_ts": F.col("page") == SUBMIT_UPGRADE_PAGE,
        "paid_play_ts": is_play() & (F.col("level") == "paid"),
    }.items()
    signed_in_events = filter_signed_in(events)

    def get_first_timestamps(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id").agg(F.min("ts").alias("reached"))

    previous_times = get_first_timestamps(signed_in_events.filter(entry_condition))
    stage_times = {first_stage: previous_times}
    for stage, condition in later_stages:
        candidates = lookup_join(
            signed_in_events.filter(condition), previous_times, ["user_id"], "inner"
        )
        stage_times[stage] = previous_times = get_first_timestamps(
            candidates.filter(F.col("ts") >= F.col("reached"))
        )
    return (
        union_by_name(
            times.withColumnRenamed("reached", stage)
            for stage, times in stage_times.items()
        )
        .groupBy("user_id")
        .agg(
            *(F.min(stage).alias(stage) for stage in stage_times),
            F.count("*").cast("int").alias("stages_reached"),
        )
    )
