"""Surrogate key generation and row counts for validating key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.rows import union_by_name


def highest_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 if there is none."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def with_unique_id(df: DataFrame, id_column: str, offset: int = 0) -> DataFrame:
    """Prepend a column of unique ids greater than ``offset``, without a shuffle.

    The ids have gaps and depend on the partitioning, so write them before relying on them.
    ``ordered.with_consecutive_id`` gives consecutive, deterministic ids at the cost of a shuffle.
    """
    return df.select(
        (F.monotonically_increasing_id() + offset + 1).alias(id_column), "*"
    )


def count_rows_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count the rows in each named table for every value of ``key``, including null.

    The tables are unioned and counted in one aggregation, which avoids join skew and fan-out.
    """
    tagged_df = union_by_name(
        df.select(key, F.lit(name).alias("_table")) for name, df in tables.items()
    )
    return tagged_df.groupBy(key).agg(
        *(F.count_if(F.col("_table") == name).alias(name) for name in tables)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total (``copies``) and distinct (``versions``) row counts."""
    versions = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        versions.groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )
