"""Parquet tables with atomic commits.

Plain Parquet has no transactions, and a job cannot overwrite a table it is reading. Each write
therefore goes to a new folder under ``data``, and a small manifest under ``_commits`` then lists
the folders in each table. Readers use the latest manifest, so they never see output from failed
or in-progress jobs, and existing DataFrames remain valid. This module never deletes files.

A warehouse supports one writer application at a time. Within that application, jobs that modify
different tables may run concurrently.
"""

from __future__ import annotations

import json
import logging
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import filesystem
from playmart.operators.dedup import keep_last
from playmart.operators.joins import semi_join
from playmart.operators.rows import union_by_name
from playmart.schemas import Partitioning, Table
from playmart.session import side_by_side
from playmart.sinks.changes import Change, PartitionFilter, overwrite

log = logging.getLogger(__name__)

# Upserts are merge-on-read: each writes a layer whose rows supersede older ones. At this limit, the
# newest layers are compacted, stopping before one much larger than all newer layers combined.
MAX_UPSERT_LAYERS = 16
COMPACTION_SIZE_RATIO = 2

# Appends to a partition are compacted the same way, so the manifest does not grow with each batch.
MAX_APPENDED_FOLDERS = 16

_BY_REJECTION = Partitioning("rejected", "int(reason IS NOT NULL)")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_publish_lock = threading.Lock()


class ConcurrentChangeError(RuntimeError):
    """Another job modified the same table first. No part of this commit was published."""


class _Folder(NamedTuple):
    """A folder of table data files. ``path`` is relative to the warehouse root unless external."""

    path: str
    layer: int = 0

    @property
    def partition(self) -> int | None:
        value = self.path.rpartition("=")[2]
        return None if value == _NULL_PARTITION else int(value)

    def follows(self, partitioning: Partitioning) -> bool:
        return self.path.rpartition("/")[2].startswith(f"{partitioning.name}=")

    def is_among(
        self, partitions: PartitionFilter | None, partitioning: Partitioning | None
    ) -> bool:
        """Return whether this folder matches the partition filter.

        A folder written with a different partitioning matches only when there is no filter.
        """
        return partitions is None or (
            self.follows(partitioning) and partitions(self.partition)
        )


@dataclass
class _Manifest:
    number: int = 0
    tables: dict[str, list[_Folder]] = field(default_factory=dict)
    highest_ids: dict[str, int | None] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)

    def put(
        self, name: str, folders: list[_Folder], highest_id: int | None = None
    ) -> None:
        self.tables[name], self.highest_ids[name] = folders, highest_id


class Warehouse:
    """A set of tables under one root directory. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._last_seen = 0

    def exists(self) -> bool:
        return filesystem.exists(self.spark, f"{self.root}/_commits")

    def read(
        self,
        table: Table,
        partitions: PartitionFilter | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Read the committed rows, pruning partitions before any files are listed.

        ``only`` holds a subset of the key columns and filters each layer before they are merged.
        """
        layers = self._layers(table, partitions)
        layer_dfs = [self._scan(table, folders) for folders in layers.values() or [[]]]
        if only is not None:
            layer_dfs = [semi_join(df, only, only.columns) for df in layer_dfs]
        return _exclude_deleted(table, _get_latest_rows(table, layer_dfs))

    def as_stored(self, table: Table) -> Table:
        """Return ``table`` with any extra columns in its files, which a rewrite must preserve."""
        if not (folders := self.folders(table)):
            return table
        return table.with_columns(
            **{**dict(self._all_columns(folders).dtypes), **table.columns}
        )

    def folders(
        self, table: Table, partitions: PartitionFilter | None = None
    ) -> list[str]:
        """Return the paths of the table's current data folders."""
        return [self._locate(folder) for folder in self._folders(table, partitions)]

    def partitions(self, table: Table) -> Counter[int | None]:
        """Return the folder count for each stored partition of a partitioned table."""
        return Counter(
            f.partition for f in self._folders(table) if f.follows(table.partition_by)
        )

    def progress(self, job: str) -> int:
        """Return the number of committed steps or batches for ``job``."""
        return self._latest().progress.get(job, 0)

    def highest_id(self, table: Table) -> int | None:
        """Return the maximum surrogate key, scanning the table unless an append recorded it."""
        cached_id = self._latest().highest_ids.get(table.name)
        if cached_id is None and self._folders(table):
            return self.read(table).agg(F.max(*table.key)).first()[0]
        return cached_id

    def commit(
        self, *changes: Change, progress: Mapping[str, int] | None = None
    ) -> None:
        """Write the changes concurrently, then publish them and ``progress`` atomically."""
        snapshot = self._latest().tables
        append_tables = (
            t for c in changes if c.mode == "append" for t in (c.table, c.rejects) if t
        )
        compacted = {
            t.name: self._merge_appends(t, snapshot.get(t.name, []))
            for t in append_tables
        }
        changes = [self._merged(c) if c.mode == "upsert" else c for c in changes]
        write_results = side_by_side(
            self.spark, (partial(self._write, change) for change in changes)
        )
        names = [name for paths_by_table in write_results for name in paths_by_table]
        with self._next_record() as manifest:
            if conflicts := [
                name
                for name in names
                if manifest.tables.get(name) != snapshot.get(name)
            ]:
                raise ConcurrentChangeError(
                    f"{conflicts} in {self.root} changed during this commit."
                )
            manifest.tables.update(compacted)
            for change, paths_by_table in zip(changes, write_results):
                for name, paths in paths_by_table.items():
                    folders = _folders_after_change(
                        change, manifest.tables.get(name, []), paths
                    )
                    manifest.put(name, folders, change.highest_id)
            manifest.progress.update(progress or {})
        log.info("Commit %d of %s changed %s", manifest.number, self.root, names)

    def adopt(self, locations: Mapping[str, str]) -> None:
        """Initialize the named tables from external Parquet data, which is never modified."""
        with self._next_record() as manifest:
            for name, location in locations.items():
                manifest.put(
                    name, [_Folder(filesystem.qualify_path(self.spark, location))]
                )

    def clone_from(self, source: Warehouse, tables: Iterable[Table]) -> None:
        """Shallow-clone the current state of tables in ``source``, sharing its data files."""

        def qualify_folder(folder: _Folder) -> _Folder:
            return folder._replace(
                path=filesystem.qualify_path(self.spark, source._locate(folder))
            )

        source_tables = source._latest().tables
        with self._next_record() as manifest:
            for table in tables:
                manifest.put(
                    table.name,
                    [qualify_folder(f) for f in source_tables.get(table.name, [])],
                )

    def drop(self, *tables: Table) -> None:
        """Truncate the tables. Their folders are then reported by ``obsolete_folders``."""
        with self._next_record() as manifest:
            for table in tables:
                manifest.put(table.name, [])

    def clear(self) -> None:
        """Truncate all tables and reset the progress of all jobs."""
        with self._next_record() as manifest:
            manifest.tables, manifest.highest_ids, manifest.progress = {}, {}, {}

    def obsolete_folders(self) -> list[str]:
        """List folders of superseded or failed writes, removable once no job or clone uses them."""
        paths = (
            folder.path
            for folders in self._latest().tables.values()
            for folder in folders
        )
        in_use = {path.split("/")[1] for path in paths if path.startswith("data/")}
        names = filesystem.list_names(self.spark, f"{self.root}/data")
        return [f"{self.root}/data/{name}" for name in names if name not in in_use]

    def _layers(
        self, table: Table, partitions: PartitionFilter | None = None
    ) -> dict[int, list]:
        """Return folder locations grouped by layer, oldest layer first."""
        layers: dict[int, list[str]] = {}
        for folder in sorted(
            self._folders(table, partitions), key=lambda folder: folder.layer
        ):
            layers.setdefault(folder.layer, []).append(self._locate(folder))
        return layers

    def _scan(self, table: Table, locations: list[str]) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(*locations)

    def _all_columns(self, locations: Iterable[str]) -> DataFrame:
        return self.spark.read.parquet(
            *locations, mergeSchema=True, recursiveFileLookup=True
        )

    def _first_to_merge(self, segments: Sequence[list[str]], at_least: int) -> int:
        """Return the index of the first segment to compact.

        Takes the newest ``at_least`` segments, then adds older ones, stopping before one that is
        more than ``COMPACTION_SIZE_RATIO`` times the size of all newer segments combined.
        """
        newer_bytes = 0
        for newer_count, locations in enumerate(reversed(segments)):
            size = sum(
                filesystem.total_bytes(self.spark, location) for location in locations
            )
            if newer_count >= at_least and COMPACTION_SIZE_RATIO * newer_bytes < size:
                return len(segments) - newer_count
            newer_bytes += size
        return 0

    def _merged(self, upsert: Change) -> Change:
        """Return the upsert, merged with the newest layers if compaction is due."""
        table = upsert.table
        layers = self._layers(upsert.table)
        if len(layers) < MAX_UPSERT_LAYERS:
            return upsert
        layer_ids, segments = zip(*layers.items())
        start = self._first_to_merge(segments, at_least=1)
        merged_df = _get_latest_rows(
            table,
            [*(self._scan(table, paths) for paths in segments[start:]), upsert.rows],
        )
        if start == 0:
            return overwrite(table, _exclude_deleted(table, merged_df))
        return replace(upsert, rows=merged_df, replaces_layers_from=layer_ids[start])

    def _merge_appends(
        self, table: Table, current_folders: list[_Folder]
    ) -> list[_Folder]:
        """Compact recent appends in partitions at the folder limit; return the new folder list."""
        folder_groups: dict[tuple[int, str], list[_Folder]] = {}
        for folder in current_folders:
            if folder.path.startswith("data/"):
                subfolder = "".join(folder.path.split("/")[2:])
                folder_groups.setdefault((folder.layer, subfolder), []).append(folder)
        for (layer, subfolder), folders in folder_groups.items():
            if len(folders) >= MAX_APPENDED_FOLDERS:
                segments = [[self._locate(folder)] for folder in folders]
                to_compact = folders[self._first_to_merge(segments, at_least=2) :]
                path = (
                    f"data/{table.name}-{filesystem.unique_name()}/{subfolder}".rstrip(
                        "/"
                    )
                )
                df = self._all_columns(map(self._locate, to_compact))
                compacted_df = (
                    df.orderBy(*table.sort_by)
                    if table.sort_by
                    else df.hint("rebalance")
                )
                compacted_df.write.parquet(
                    f"{self.root}/{path}", compression=table.compression
                )
                current_folders = [
                    *(f for f in current_folders if f not in to_compact),
                    _Folder(path, layer),
                ]
        return current_folders

    def _write(self, change: Change) -> dict[str, list[str]]:
        """Write a change's rows and return the new folder paths by table name."""
        table, rejects = change.table, change.rejects
        if rejects and table.partition_by:
            raise ValueError(
                f"{table.name} is partitioned: write its rejects as a second change."
            )
        columns = {**table.columns, **(rejects.columns if rejects else {})}
        partitioning = _BY_REJECTION if rejects else table.partition_by
        path = f"data/{table.name}-{filesystem.unique_name()}"

        df = change.rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
        )
        if partitioning:
            df = df.withColumn(partitioning.name, F.expr(partitioning.expression))
        if table.sort_by:
            sort_cols = (
                [partitioning.name, *table.sort_by] if partitioning else table.sort_by
            )
            if change.sort_across_files:
                # Unlike hashing, range partitioning can spread a large partition or hot key
                # across many files.
                df = df.repartitionByRange(*sort_cols)
            df = df.sortWithinPartitions(*sort_cols)
        df.write.parquet(
            f"{self.root}/{path}",
            partitionBy=partitioning.name if partitioning else None,
            compression=table.compression,
        )

        if not partitioning:
            return {table.name: [path]}
        names = filesystem.list_names(self.spark, f"{self.root}/{path}")
        paths = [
            f"{path}/{name}"
            for name in names
            if name.startswith(f"{partitioning.name}=")
        ]
        if not rejects:
            return {table.name: paths}
        return {
            table.name: [path for path in paths if path.endswith("=0")],
            rejects.name: [path for path in paths if path.endswith("=1")],
        }

    def _folders(
        self, table: Table, partitions: PartitionFilter | None = None
    ) -> list[_Folder]:
        folders = self._latest().tables.get(table.name, [])
        return [
            folder
            for folder in folders
            if folder.is_among(partitions, table.partition_by)
        ]

    def _locate(self, folder: _Folder) -> str:
        return (
            f"{self.root}/{folder.path}"
            if folder.path.startswith("data/")
            else folder.path
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def _latest(self) -> _Manifest:
        """Load the latest manifest.

        Commit numbers are contiguous, so an exponential search avoids a directory listing.
        """
        version, step = self._last_seen, 1
        while step:
            if filesystem.exists(self.spark, self._commit_file(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        self._last_seen = version
        if not version:
            return _Manifest()
        manifest = _Manifest(
            **json.loads(filesystem.read_text(self.spark, self._commit_file(version)))
        )
        for name, folders in manifest.tables.items():
            manifest.tables[name] = [_Folder(*folder) for folder in folders]
        return manifest

    @contextmanager
    def _next_record(self) -> Iterator[_Manifest]:
        """Yield the latest manifest for modification, then publish it as the next commit."""
        with _publish_lock:
            manifest = self._latest()
            manifest.number += 1
            yield manifest
            location = self._commit_file(manifest.number)
            filesystem.write_text_atomically(
                self.spark, location, json.dumps(vars(manifest))
            )


def _folders_after_change(
    change: Change, folders: list[_Folder], new_paths: list[str]
) -> list[_Folder]:
    if change.mode == "overwrite":
        folders = [
            f
            for f in folders
            if not f.is_among(change.partitions, change.table.partition_by)
        ]
    if change.replaces_layers_from is not None:
        folders = [
            folder for folder in folders if folder.layer < change.replaces_layers_from
        ]
    layer = max(
        (folder.layer + (change.mode == "upsert") for folder in folders), default=0
    )
    return folders + [_Folder(path, layer) for path in new_paths]


def _exclude_deleted(table: Table, df: DataFrame) -> DataFrame:
    return df.filter(f"NOT ({table.deleted_if})") if table.deleted_if else df


def _get_latest_rows(table: Table, layer_dfs: list[DataFrame]) -> DataFrame:
    if len(layer_dfs) == 1:
        return layer_dfs[0]
    versions_df = union_by_name(
        df.withColumn("_layer", F.lit(n)) for n, df in enumerate(layer_dfs)
    )
    value_cols = [name for name in table.columns if name not in table.key]
    return keep_last(versions_df, table.key, ["_layer"], value_cols).select(
        *table.columns
    )
