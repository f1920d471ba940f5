"""Range partitioning of a table's skewed groups into contiguous slices of similar size.

Salting distributes a hot key randomly and loses its ordering. Slicing distributes it while
preserving order: every row of a slice sorts before every row of the next slice.

Boundaries are sampled from the table itself, so they follow the data distribution even if a third
of the rows share one key and one timestamp. Unlike the bounds of ``repartitionByRange``, they are
literals in the query plan, so every pass over the data and every task retry sees the same slices.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

BOUNDARIES_PER_SHUFFLE_PARTITION = 8
MAX_BOUNDARIES = 65_535

SLICE = "_slice"

_SORT_KEY = "_place"
_GROUP_HASH = "_group_hash"


class SlicedRows(NamedTuple):
    """Rows with a ``SLICE`` column, and a predicate for the split groups (``None`` if none)."""

    rows: DataFrame
    in_cut_group: Column | None


def slice_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Assign each row a slice number that is non-decreasing in ``order_by`` within its group.

    Scans the key and ordering columns once to sample the boundaries. A group that is sampled only
    once is small relative to a shuffle partition and is not split.
    """
    group_hash = F.xxhash64(*keys) if keys else F.lit(0)
    keyed_df = df.withColumn(
        _SORT_KEY, F.struct(group_hash.alias(_GROUP_HASH), *order_by)
    )
    samples = {
        sort_key: json.loads(sort_key)[_GROUP_HASH]
        for sort_key in _sample_boundaries(keyed_df)
    }
    large_groups = {
        group for group, count in Counter(samples.values()).items() if count > 1
    }
    boundaries = [
        sort_key for sort_key, group in samples.items() if group in large_groups
    ]
    return SlicedRows(
        _assign_slices(keyed_df, boundaries).drop(_SORT_KEY),
        group_hash.isin(large_groups) if large_groups else None,
    )


def _sample_boundaries(keyed_df: DataFrame) -> list[str]:
    """Return up to ``MAX_BOUNDARIES`` sort keys as JSON in ascending order, one per hash bucket."""
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        BOUNDARIES_PER_SHUFFLE_PARTITION * num_partitions - 1, MAX_BOUNDARIES
    )
    sampled_df = keyed_df.groupBy(F.pmod(F.hash(_SORT_KEY), num_buckets)).agg(
        F.min_by(_SORT_KEY, F.xxhash64(_SORT_KEY)).alias(_SORT_KEY)
    )
    # The limit drops nothing; it lets Spark sort these few rows without another shuffle.
    sorted_df = (
        sampled_df.orderBy(_SORT_KEY).limit(num_buckets).select(F.to_json(_SORT_KEY))
    )
    return [sort_key for (sort_key,) in sorted_df.collect()]


def _assign_slices(keyed_df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign slice numbers by binary search over the boundaries, using one projection per bit."""
    array_type = ArrayType(keyed_df.schema[_SORT_KEY].dataType)
    sliced_df = keyed_df.withColumn(SLICE, F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        half = 1 << bit
        midpoints = F.from_json(
            F.lit(f"[{','.join(boundaries[half - 1 :: 2 * half])}]"), array_type
        )
        in_upper_half = F.when(
            F.get(midpoints, SLICE) <= F.col(_SORT_KEY), 1
        ).otherwise(0)
        sliced_df = sliced_df.withColumn(SLICE, 2 * F.col(SLICE) + in_upper_half)
    return sliced_df
