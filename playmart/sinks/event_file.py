"""Read and write the event file: exported plays as fully quoted, eleven-column UTF-8 CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import source_name

EVENT_FILE_COLUMNS = (
    "artist",
    "first_name",
    "gender",
    "item_in_session",
    "last_name",
    "length",
    "level",
    "location",
    "session_id",
    "song",
    "user_id",
)

# Multiline CSV is not splittable across tasks, so cap the size of each part file.
MAX_RECORDS_PER_PART = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which makes the reader drop NUL characters adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_event_file(plays_df: DataFrame, path: str) -> None:
    """Write plays as CSV part files in a new directory, using the source column names."""
    renamed_df = plays_df.select(
        *(F.col(name).alias(source_name(name)) for name in EVENT_FILE_COLUMNS)
    )
    writer = renamed_df.write.options(
        quoteAll=True, maxRecordsPerFile=MAX_RECORDS_PER_PART, **_CSV_OPTIONS
    )
    writer.csv(path)


def read_event_file(spark: SparkSession, path: str) -> DataFrame:
    """Read an event file with all columns as strings. Empty fields are '' rather than null."""
    schema = ", ".join(f"{source_name(name)} string" for name in EVENT_FILE_COLUMNS)
    records_df = (
        spark.read.schema(schema).options(multiLine=True, **_CSV_OPTIONS).csv(path)
    )
    return records_df.toDF(*EVENT_FILE_COLUMNS).fillna("")
