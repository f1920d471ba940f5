"""Deduplication to one row per key, using an explicit sort order.

All operators are aggregations. Partial aggregation reduces each task's rows to one per key before
the shuffle, so a hot key costs no more than any other, and the same operators work on streams.
Nulls sort first. Rows that tie in the sort order should be identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Columns = Sequence[str | Column]


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    first: Columns = (),
    last: Columns = (),
) -> DataFrame:
    """Per key, take the ``first`` columns from its first row and ``last`` from its last.

    Nulls are preserved rather than filled from another row.
    """
    sort_key = F.struct(*order_by)
    agg_exprs = {}
    if first:
        agg_exprs["_first"] = F.min_by(F.struct(*first), sort_key)
    if last:
        agg_exprs["_last"] = F.max_by(F.struct(*last), sort_key)
    if not agg_exprs:
        return df.select(*keys).distinct()
    deduplicated = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return deduplicated.select(*keys, *(f"{name}.*" for name in agg_exprs))


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    value_columns: Columns | None = None,
) -> DataFrame:
    """Return the keys and ``value_columns`` (default: all others) of the first row per key."""
    return first_and_last(
        df, keys, order_by, first=_resolve_value_columns(df, keys, value_columns)
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Columns,
    value_columns: Columns | None = None,
) -> DataFrame:
    """Return the keys and ``value_columns`` (default: all others) of the last row per key."""
    return first_and_last(
        df, keys, order_by, last=_resolve_value_columns(df, keys, value_columns)
    )


def nulls_last(*columns: str) -> list[Column]:
    """Build a nulls-last sort order for the deduplication operators above."""
    return [expr for name in columns for expr in (F.col(name).isNull(), F.col(name))]


def _resolve_value_columns(
    df: DataFrame, keys: Sequence[str], value_columns: Columns | None
) -> Columns:
    return (
        [name for name in df.columns if name not in keys]
        if value_columns is None
        else value_columns
    )
