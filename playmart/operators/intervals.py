"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, gap: int
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart, summing all other columns.

    Intervals that start in the same ``gap``-wide bucket always merge, so they are pre-aggregated
    before the shuffle. The window then processes at most one row per bucket, so its partition size
    depends on the time span covered rather than the key's row count.
    """
    sum_columns = [
        name for name in intervals.columns if name not in (*keys, start, end)
    ]
    agg_exprs = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
    buckets = intervals.groupBy(*keys, floor_div(F.col(start), gap).alias("_cell")).agg(
        *agg_exprs
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_breaks", F.col(start) - previous_max_end > gap)
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .select(*(F.col(name).cast(data_type) for name, data_type in intervals.dtypes))
    )
