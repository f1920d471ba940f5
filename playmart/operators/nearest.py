"""Nearest-value (as-of) join that avoids a per-key cross join of rows and candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.rows import all_not_null, union_by_name

# Bucket width as a multiple of the tolerance, so few candidates are close enough to a boundary to
# be replicated into two buckets.
BUCKET_WIDTH = 4


def with_nearest(
    df: DataFrame, candidates: DataFrame, keys: Sequence[str], on: str, tolerance: int
) -> DataFrame:
    """Add the candidate with matching ``keys`` that is closest in ``on`` as the struct ``nearest``.

    The struct holds the ``distance`` and the candidate's other columns, which also break ties. It
    is null if no candidate is within ``tolerance``. Nulls never match.

    Rows and candidates are sorted together, so the cost scales with the sum of their counts rather
    than the product. The range of ``on`` is split into buckets that are sorted independently. Each
    bucket has at most one candidate per value; deduplicate ``df`` to bound that side too.
    """
    value = F.col(on)
    payload_columns = [name for name in candidates.columns if name not in (*keys, on)]

    def get_bucket(position: Column) -> Column:
        return F.floor(position / (BUCKET_WIDTH * max(tolerance, 1)))

    buckets_in_range = F.sequence(
        *(
            get_bucket(value + offset).cast("bigint")
            for offset in (-tolerance, tolerance)
        )
    )
    bucketed_candidates = (
        candidates.filter(all_not_null(*keys, on))
        .groupBy(*keys, on)
        .agg(F.min(F.struct(on, *payload_columns)).alias("_candidate"))
        .withColumn("_cell", F.explode(buckets_in_range))
    )
    probes = df.withColumn("_cell", get_bucket(value).cast("bigint"))

    def get_last_candidate(sort_order: Column) -> Column:
        window = Window.partitionBy(*keys, "_cell").orderBy(sort_order)
        return F.last("_candidate", ignorenulls=True).over(window)

    def build_match(candidate_column: str) -> Column:
        distance = F.abs(F.col(candidate_column)[on] - value)
        fields = (F.col(candidate_column)[name].alias(name) for name in payload_columns)
        return F.when(
            distance <= tolerance, F.struct(distance.alias("distance"), *fields)
        )

    return (
        union_by_name([probes, bucketed_candidates])
        .withColumns(
            {
                "_below": get_last_candidate(value.asc()),
                "_above": get_last_candidate(value.desc()),
            }
        )
        .filter(F.col("_candidate").isNull())
        .select(
            *df.columns,
            F.least(build_match("_below"), build_match("_above")).alias("nearest"),
        )
    )
