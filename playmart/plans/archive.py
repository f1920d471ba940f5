"""Activity log archive, partitioned by event date, with backfill of late-arriving events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.filesystem import exists
from playmart.functions.calendar import utc_date
from playmart.model.events import days_late
from playmart.operators.rows import all_not_null
from playmart.schemas import DELIVERED_EVENTS
from playmart.session import side_by_side

_ARCHIVED_EVENTS = DELIVERED_EVENTS.with_columns(event_date="date")


def add_to_archive(events: DataFrame, archive_dir: str) -> None:
    """Append new events to their date partitions and quarantine events without a date.

    Only the partitions for the batch's dates are read, and existing files are never rewritten.
    The operation is idempotent, so a batch is safe to replay or to retry after a partial failure.
    """
    spark = events.sparkSession
    dated_df = events.withColumn("event_date", utc_date(F.col("ts")))
    valid_df, invalid_df = dated_df.filter(all_not_null("event_date")), dated_df.filter(
        ~all_not_null("event_date")
    )
    if exists(spark, f"{archive_dir}/events"):
        # Collect dates as epoch days, because a bad clock can produce dates outside Python's range.
        epoch_day = F.unix_date("event_date")
        batch_days = [day for (day,) in valid_df.select(epoch_day).distinct().collect()]
        existing_df = read_archive(spark, archive_dir).filter(
            epoch_day.isin(batch_days)
        )
        valid_df = valid_df.join(existing_df, "event_id", "left_anti")
    if exists(spark, f"{archive_dir}/quarantine"):
        invalid_df = invalid_df.join(
            read_quarantine(spark, archive_dir), "event_id", "left_anti"
        )
    # Rebalancing writes a small partition as one file and splits a large one across tasks.
    writer = valid_df.hint("rebalance", "event_date").write.partitionBy("event_date")
    writes = [
        partial(writer.parquet, f"{archive_dir}/events", mode="append"),
        partial(invalid_df.write.parquet, f"{archive_dir}/quarantine", mode="append"),
    ]
    side_by_side(spark, writes)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(_ARCHIVED_EVENTS.ddl).parquet(f"{archive_dir}/events")


def read_quarantine(spark: SparkSession, archive_dir: str) -> DataFrame:
    return spark.read.schema(DELIVERED_EVENTS.ddl).parquet(f"{archive_dir}/quarantine")


def summarize_late_arrivals(archived_df: DataFrame) -> DataFrame:
    """Return on-time, late and total row counts and the maximum delay in days per event date."""
    return archived_df.groupBy("event_date").agg(
        F.count_if(days_late() <= 0).alias("on_time_rows"),
        F.count_if(days_late() > 0).alias("late_rows"),
        F.count("*").alias("total_rows"),
        F.greatest(F.max(days_late()), F.lit(0)).alias("max_days_late"),
    )
