"""Readers for stored input tables."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from playmart.filesystem import exists
from playmart.operators.ordered import with_consecutive_id
from playmart.schemas import (
    EVENT_EXPORT,
    EXPORT_FILES,
    LOG_LINES,
    SONG_FILES,
    STAR,
    Table,
)
from playmart.scratch import materialize, scratch_folder
from playmart.sinks.database import open_warehouse, warehouse_exists
from playmart.sinks.warehouse import Warehouse
from playmart.sources.csv_records import read_export
from playmart.sources.files import (
    inbox_reader,
    read_files,
    read_numbered_lines,
    read_tiny_files,
)

_STAR_NAMES = {table.name for table in STAR}


def _read_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    records = materialize(read_export(spark, folder), "export")
    return with_consecutive_id(records, "row_id", ["path", "position"])


# Maps each raw feed's table name to its source subfolder and reader function.
_FEEDS = {
    LOG_LINES.name: ("log_data", read_numbered_lines),
    SONG_FILES.name: ("song_data", read_tiny_files),
    EXPORT_FILES.name: ("event_data", read_files),
    EVENT_EXPORT.name: ("event_data", _read_export_rows),
}


def dump_location(data_dir: str, table: Table) -> str:
    """Return the path of a table's ``<name>.parquet`` dump; star schema tables get a ``dw_`` prefix."""
    prefix = "dw_" if table.name in _STAR_NAMES else ""
    return f"{data_dir}/{prefix}{table.name}.parquet"


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    """Check whether ``data_dir`` is a warehouse; otherwise it is treated as a folder of dumps."""
    return warehouse_exists(spark, data_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a warehouse or from a folder of Parquet dumps.

    A raw feed can also be read from a delivery: a folder containing ``log_data``, ``song_data`` or
    ``event_data``. A missing feed raises ``FileNotFoundError`` rather than returning no rows.
    """
    subfolder, read_feed = _FEEDS.get(table.name, (None, None))
    if is_warehouse(spark, data_dir):
        warehouse = open_warehouse(spark, data_dir)
        if not subfolder or warehouse.folders(table):
            return warehouse.read(table)
    elif exists(spark, dump_path := dump_location(data_dir, table)):
        return spark.read.schema(table.ddl).parquet(dump_path)
    elif subfolder and exists(spark, f"{data_dir}/{subfolder}"):
        return read_feed(spark, f"{data_dir}/{subfolder}").select(*table.columns)
    hint = f" Name a delivery with a folder {subfolder} instead." if subfolder else ""
    raise FileNotFoundError(f"{data_dir} has no table {table.name}.{hint}")


def create_views(spark: SparkSession, data_dir: str, tables: Iterable[Table]) -> None:
    """Register each table as a temporary view of the same name, skipping missing tables."""
    for table in tables:
        with suppress(FileNotFoundError):
            read_table(spark, data_dir, table).createOrReplaceTempView(table.name)


def stream_table(
    spark: SparkSession, folder: str, table: Table, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files of a table as they land in a folder or its subfolders."""
    reader = inbox_reader(spark, max_files_per_batch)
    return reader.schema(table.ddl).parquet(folder, recursiveFileLookup=True)


def create_working_copy(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse with shallow clones of the given tables from ``data_dir``.

    Files are shared until a table is rewritten, so no data is copied and the source is not modified.
    """
    working_copy = Warehouse(spark, scratch_folder(spark, "warehouse"))
    if is_warehouse(spark, data_dir):
        working_copy.clone_from(open_warehouse(spark, data_dir), tables)
    else:
        working_copy.adopt(
            {table.name: dump_location(data_dir, table) for table in tables}
        )
    return working_copy
