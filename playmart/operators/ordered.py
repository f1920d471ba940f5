"""Skew-resistant ordered calculations that split large groups across tasks.

A window partitioned by user or session sends all rows of that key to a single task. The operators
here split large groups into slices, run the window within each slice, and propagate only a partial
aggregate of each slice to the subsequent slices.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div
from playmart.operators.slices import SLICE, slice_groups


@dataclass(frozen=True)
class ScanMeasure:
    """A running aggregate that ``scan`` computes over the preceding or following rows of a group."""

    value: Column
    additive: bool
    looks_ahead: bool

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate that a slice propagates to subsequent slices."""
        if self.additive:
            return F.sum(self.value)
        agg_func = F.min_by if self.looks_ahead else F.max_by
        return agg_func(self.value, F.when(self.value.isNotNull(), F.struct(*order_by)))

    def running(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Compute the running aggregate within a single window partition."""
        # Looking ahead reverses the order, because Spark recomputes a shrinking frame per row.
        direction = F.desc if self.looks_ahead else F.asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        if self.additive:
            return F.coalesce(F.sum(value).over(window), F.lit(0))
        return F.last(value, ignorenulls=True).over(window)

    def combine(self, within_slice: Column, carry_over: Column) -> Column:
        """Merge the within-slice result with the value carried over from the other slices."""
        if self.additive:
            return within_slice + F.coalesce(carry_over, F.lit(0))
        return F.coalesce(within_slice, carry_over)


def last_before(value: Column) -> ScanMeasure:
    """Return a measure for the last non-null value in the preceding rows."""
    return ScanMeasure(value, additive=False, looks_ahead=False)


def first_after(value: Column) -> ScanMeasure:
    """Return a measure for the first non-null value in the following rows."""
    return ScanMeasure(value, additive=False, looks_ahead=True)


def sum_before(value: Column) -> ScanMeasure:
    """Return a measure that sums ``value`` over the preceding rows."""
    return ScanMeasure(value, additive=True, looks_ahead=False)


def rows_before() -> ScanMeasure:
    """Return a measure that counts the preceding rows."""
    return sum_before(F.lit(1))


def rows_after() -> ScanMeasure:
    """Return a measure that counts the following rows."""
    return ScanMeasure(F.lit(1), additive=True, looks_ahead=True)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Sequence[str] = (),
    **measures: ScanMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and ordered by ``order_by``.

    ``df`` is read up to three times (for the boundaries, the partial aggregates and the result) but
    shuffled only once, so pass a table scan or a materialized result. The slice boundaries are
    embedded in the query plan. If ``order_by`` has wide values, set ``slice_by`` to narrow columns
    that are non-decreasing in that order.
    """
    sliced_df, in_large_group = slice_groups(df, keys, slice_by or order_by)
    windowed_df = sliced_df.withColumns(
        {
            name: measure.running(measure.value, [*keys, SLICE], order_by)
            for name, measure in measures.items()
        }
    )
    if in_large_group is None:
        return windowed_df.drop(SLICE)

    # Wrap the keys in a struct to make the join null-safe.
    group_key = F.struct(*keys).alias("_group")
    partial_aggs_df = (
        sliced_df.filter(in_large_group)
        .groupBy(group_key, SLICE)
        .agg(
            *(
                measure.summary(order_by).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    carry_over_df = partial_aggs_df.select(
        "_group",
        SLICE,
        *(
            measure.running(F.col(name), ["_group"], [SLICE]).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
    # Safe to broadcast: only groups with 2+ boundaries are aggregated, so under 2 rows per boundary.
    joined_df = windowed_df.select("*", group_key).join(
        F.broadcast(carry_over_df), ["_group", SLICE], "left"
    )
    return joined_df.select(
        *df.columns,
        *(
            measure.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, measure in measures.items()
        ),
    )


def with_consecutive_id(
    df: DataFrame, id_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive IDs in ``order_by`` order, starting at ``after + 1``.

    If the ordering has no ties, the IDs do not depend on how the input is partitioned.
    """
    sliced_df = slice_groups(df, [], order_by).rows
    sizes = dict(sliced_df.groupBy(SLICE).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=after
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        F.col(SLICE)
    ]
    slice_row_number = F.row_number().over(Window.partitionBy(SLICE).orderBy(*order_by))
    return sliced_df.select((offset + slice_row_number).alias(id_col), *df.columns)


def pair_adjacent_rows(
    df: DataFrame, keys: Sequence[str], position_col: str, block_size: int = 4_096
) -> DataFrame:
    """Pair each row with the next row in its group, as the structs ``current`` and ``following``.

    ``position_col`` must hold 32-bit integers that are unique within a group. Blocks of positions
    are therefore bounded in both size and number, and no sampling pass is needed: rows are paired
    within their block, and only the first and last row of each block enter the cross-block window.
    """
    value_cols = [name for name in df.columns if name not in (*keys, position_col)]
    blocks_df = df.select(
        *keys,
        position_col,
        floor_div(F.col(position_col), block_size).alias(SLICE),
        F.struct(*value_cols).alias("current"),
    )
    block_window = Window.partitionBy(*keys, SLICE).orderBy(position_col)
    within_block_df = blocks_df.withColumns(
        {
            "following": F.lead("current").over(block_window),
            "_opens": F.lag(position_col).over(block_window).isNull(),
            "_closes": F.lead(position_col).over(block_window).isNull(),
        }
    )
    group_window = Window.partitionBy(*keys).orderBy(position_col)
    cross_block_df = (
        within_block_df.filter(F.col("_opens") | F.col("_closes"))
        .withColumn("following", F.lead("current").over(group_window))
        .filter("_closes")
    )
    pairs_df = within_block_df.unionByName(cross_block_df).filter(
        F.col("following").isNotNull()
    )
    return pairs_df.select(*keys, "current", "following")
