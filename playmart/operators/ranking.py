"""Top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows per key, with their 1-based rank in ``rank_col``.

    Spark optimizes this pattern into a window group limit, for ``k`` up to 1,000 by default: each
    task shuffles at most ``k`` rows per key, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)
