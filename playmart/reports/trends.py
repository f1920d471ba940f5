"""Listening trends over time: weekly charts, totals, active users and retention."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date, week_start
from playmart.model.events import (
    TRACK_KEY,
    listener,
    plays,
    filter_signed_in,
    total_seconds,
)
from playmart.operators.joins import lookup_join
from playmart.operators.ranking import top_k
from playmart.operators.rows import union_by_name
from playmart.scratch import materialize


def weekly_chart(events: DataFrame, k: int = 10) -> DataFrame:
    """Rank the ``k`` most played tracks per week, with listener counts and the prior week's rank.

    Listeners are counted in a second pass over the top tracks only, to avoid shuffling every
    (track, user) pair. The chart is materialized so the optimizer knows how small it is.
    """
    chart_key = ["week_start", *TRACK_KEY]
    play_events = plays(events, "ts", *TRACK_KEY).withColumn(
        "week_start", week_start(F.col("ts"))
    )
    counts = play_events.groupBy(*chart_key).agg(F.count("*").alias("plays"))
    chart = top_k(
        counts, ["week_start"], [F.desc("plays"), *TRACK_KEY], k, "chart_position"
    )
    chart = (
        lookup_join(play_events, materialize(chart, "chart"), chart_key, "inner")
        .groupBy("week_start", "chart_position", *TRACK_KEY, "plays")
        .agg(F.count_distinct(listener()).alias("listeners"))
    )
    previous_week_window = (
        Window.partitionBy(*TRACK_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return chart.withColumn(
        "previous_position", F.min("chart_position").over(previous_week_window)
    )


def calendar_totals(events: DataFrame) -> DataFrame:
    """Roll up plays, paid plays, listeners and seconds by day, month, year and overall."""
    daily_stats = (
        plays(events, "ts")
        .groupBy(utc_date(F.col("ts")).alias("date"), listener().alias("listener"))
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("level") == "paid").alias("paid_plays"),
            F.sum("length").alias("length"),
        )
        .withColumns(
            {"year": F.year("date"), "month": F.month("date"), "day": F.day("date")}
        )
    )
    agg_exprs = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ("plays", "paid_plays")
        ),
        F.count_distinct("listener").alias("listeners"),
        total_seconds("length").alias("seconds"),
    ]
    date_parts = ["year", "month", "day"]
    grain = F.when(F.grouping("month") == 1, "year").when(
        F.grouping("day") == 1, "month"
    )
    period_totals = daily_stats.groupingSets(
        [date_parts, date_parts[:2], date_parts[:1]], *date_parts
    ).agg(grain.otherwise("day").alias("grain"), *agg_exprs)
    # Unlike an empty grouping set, a global aggregate returns a row even if there are no plays.
    grand_total = daily_stats.agg(F.lit("all").alias("grain"), *agg_exprs)
    return union_by_name([period_totals, grand_total]).select(
        "grain", *date_parts, "plays", "paid_plays", "listeners", "seconds"
    )


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new users and exact rolling active users over ``window_days`` for each day with plays.

    On any date, a user is counted only through their most recent active day. This allows active
    days to be pre-aggregated before they are exploded into the dates they cover.
    """
    day = F.col("day")
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_to_next_activity = F.datediff(F.lead(day).over(user_window), day)
    activity_intervals = (
        _active_periods(events, utc_date(F.col("ts")).alias("day"))
        .select(
            day,
            F.lag(day).over(user_window).isNull().alias("is_first"),
            F.least(days_to_next_activity, F.lit(max(window_days))).alias("covers"),
        )
        .groupBy("day", "is_first", "covers")
        .agg(F.count("*").alias("users"))
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    days_since_active = F.col("age")
    return (
        activity_intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("covers") - 1))
        )
        .groupBy(F.date_add(day, days_since_active).alias("activity_date"))
        .agg(
            count_users_if(F.col("is_first") & (days_since_active == 0)).alias(
                "new_users"
            ),
            *(
                count_users_if(days_since_active < days).alias(f"users_{days}d")
                for days in window_days
            ),
            F.bool_or(days_since_active == 0).alias("has_plays"),
        )
        .filter("has_plays")
        .drop("has_plays")
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for listener cohorts defined by the week of their first play."""
    # In both windows, each partition has at most one row per calendar week.
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    weeks_later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        _active_periods(events, week_start(F.col("ts")).alias("week"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "weeks_later",
            cohort_users.alias("cohort_users"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def _active_periods(events: DataFrame, period: Column) -> DataFrame:
    return filter_signed_in(plays(events)).select("user_id", period).distinct()
