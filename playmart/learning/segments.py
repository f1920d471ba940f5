"""Listener segmentation based on the time of day of song plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_hour
from playmart.learning.clustering import assign_clusters
from playmart.model.events import plays, filter_signed_in
from playmart.scratch import materialize

# Inclusive UTC hour range of each day part.
DAY_PARTS = {
    "night": (0, 5),
    "morning": (6, 11),
    "afternoon": (12, 17),
    "evening": (18, 23),
}
SHARE_COLUMNS = [f"{part}_share" for part in DAY_PARTS]


def day_part_shares(events: DataFrame) -> DataFrame:
    """Compute the share of each user's plays in each day part."""
    hour = utc_hour(F.col("ts"))
    shares = (
        (F.count_if(hour.between(*hour_range)) / F.count("*")).alias(name)
        for name, hour_range in zip(SHARE_COLUMNS, DAY_PARTS.values())
    )
    return filter_signed_in(plays(events)).groupBy("user_id").agg(*shares)


def segment_listeners(
    events: DataFrame, num_segments: int = 4, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Add a k-means ``segment`` to each user's day-part shares, weighting all users equally."""
    shares = materialize(day_part_shares(events), "day-parts")
    if shares.isEmpty():
        return shares.withColumn("segment", F.lit(0))
    features = VectorAssembler(inputCols=SHARE_COLUMNS, outputCol="features").transform(
        shares
    )
    return assign_clusters(features, "segment", num_segments, seeds)
