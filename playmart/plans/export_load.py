"""Jobs that load the CSV export into the quoted event file and the three query tables."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from playmart.model import query_tables
from playmart.model.query_tables import QUERY_TABLES, REJECTED_EXPORT_ROWS
from playmart.operators.rows import all_not_null
from playmart.schemas import REJECTED_CSV_RECORDS, Table
from playmart.sinks.changes import overwrite
from playmart.sinks.database import Database
from playmart.sinks.event_file import (
    EVENT_FILE_COLUMNS,
    read_event_file,
    write_event_file,
)
from playmart.sinks.warehouse import Warehouse
from playmart.sources.csv_records import read_export

log = logging.getLogger(__name__)

FILE_ORDER = ("path", "position")
STAGING_PLAYS = Table(
    "staging_plays",
    {
        "path": "string",
        "position": "bigint",
        **dict.fromkeys(EVENT_FILE_COLUMNS, "string"),
    },
)


def build_event_file(source: str, event_file: str, warehouse: Warehouse) -> int:
    """Merge plays from all CSV files into a new ``event_file`` directory and return the row count.

    The files are parsed once: plays are staged in ``warehouse``, and records with too few fields
    are quarantined there. The count comes from reading the written files back.
    """
    _stage_and_write(source, event_file, warehouse)
    row_count = read_event_file(warehouse.spark, event_file).count()
    log.info("Wrote %d plays to %s", row_count, event_file)
    return row_count


def load_query_tables(source: str, event_file: str, database: Database) -> None:
    """Build the event file and rebuild the three query tables from the CSV files in ``source``.

    Deduplication keeps the last record per key, ordered by path and then by position in the file.
    """
    database.create_tables(*QUERY_TABLES)
    _stage_and_write(source, event_file, database)
    plays_df = database.read(STAGING_PLAYS)
    database.commit(
        *(
            overwrite(t, query_tables.build_query_table(plays_df, t, FILE_ORDER))
            for t in QUERY_TABLES
        ),
        overwrite(
            REJECTED_EXPORT_ROWS, query_tables.get_rejected_rows(plays_df, FILE_ORDER)
        ),
    )


def drop_query_tables(database: Database) -> None:
    """Drop the three query tables, keeping the database and its quarantine tables."""
    database.drop(*QUERY_TABLES)


def _stage_and_write(source: str, event_file: str, warehouse: Warehouse) -> None:
    records = read_export(warehouse.spark, source)
    plays_and_rejects_df = records.filter(
        all_not_null("reason") | (F.col("artist") != "")
    )
    warehouse.commit(
        overwrite(STAGING_PLAYS, plays_and_rejects_df, rejects=REJECTED_CSV_RECORDS)
    )
    write_event_file(warehouse.read(STAGING_PLAYS), event_file)
