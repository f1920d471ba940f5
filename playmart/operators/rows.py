"""Row-level helpers that do not require a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Supports Parquet predicate pushdown."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))


def find_incomplete_rows(
    df: DataFrame, *required: str, **required_if: Column
) -> DataFrame:
    """Return rows with nulls in required columns, adding a ``reason`` that lists those columns.

    A column passed by keyword is required only in rows that meet its condition.
    """
    conditions = {**dict.fromkeys(required, F.lit(True)), **required_if}
    missing_cols = F.concat_ws(
        ", ",
        *(
            F.when(cond & F.col(name).isNull(), name)
            for name, cond in conditions.items()
        ),
    )
    return df.filter(missing_cols != "").withColumn(
        "reason", F.concat(F.lit("missing "), missing_cols)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that Spark does not inline it into downstream filters."""
    return F.explode(F.array(expression))
