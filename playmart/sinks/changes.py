"""Table write operations. ``Warehouse.commit`` applies multiple changes atomically."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from playmart.schemas import Table

PartitionFilter = Callable[[int | None], bool]


@dataclass(frozen=True)
class Change:
    """A pending write to a table, created by ``overwrite``, ``append`` or ``upsert``."""

    mode: Literal["overwrite", "append", "upsert"]
    table: Table
    rows: DataFrame
    partitions: PartitionFilter | None = None
    rejects: Table | None = None
    highest_id: int | None = None
    replaces_layers_from: int | None = None
    sort_across_files: bool = True


def overwrite(
    table: Table,
    rows: DataFrame,
    partitions: PartitionFilter | None = None,
    rejects: Table | None = None,
    sort_across_files: bool = True,
) -> Change:
    """Build a change that overwrites the table, or the selected ``partitions``, with ``rows``.

    If ``rejects`` is set, rows with a non-null ``reason`` are routed there in the same pass.
    If ``sort_across_files`` is False, sorting applies only within each file, avoiding a shuffle.
    """
    return Change(
        "overwrite",
        table,
        rows,
        partitions,
        rejects,
        sort_across_files=sort_across_files,
    )


def append(
    table: Table,
    rows: DataFrame,
    rejects: Table | None = None,
    highest_id: int | None = None,
) -> Change:
    """Build a change that appends ``rows`` to the table. See ``overwrite`` for ``rejects``.

    Pass the table's new ``highest_id`` so the next append does not have to scan for it.
    """
    return Change("append", table, rows, rejects=rejects, highest_id=highest_id)


def upsert(table: Table, rows: DataFrame) -> Change:
    """Build a change that inserts or replaces rows by key. Keys must be unique in ``rows``."""
    return Change("upsert", table, rows)


def build_partition_filter(table: Table, rows: DataFrame) -> PartitionFilter:
    """Return a predicate that matches the partitions of ``table`` present in ``rows``."""
    values = rows.selectExpr(table.partition_by.expression).distinct().collect()
    return {value for (value,) in values}.__contains__
