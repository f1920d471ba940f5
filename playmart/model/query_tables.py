"""Three tables built from the CSV export, each keyed and sorted for one access pattern.

Each key consists of partition key columns followed by sort columns, so a lookup reads only the
files whose range contains its key. A later row with the same key overwrites an earlier one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.numbers import parse_float, parse_whole_number
from playmart.operators.dedup import keep_last
from playmart.operators.rows import union_by_name
from playmart.schemas import Table

EXPORT_ORDER = ("row_id",)

NUMBER_PARSERS = {
    "user_id": parse_whole_number,
    "session_id": parse_whole_number,
    "item_in_session": parse_whole_number,
    "length": parse_float,
}
COLUMN_TYPES = {
    "user_id": "bigint",
    "session_id": "bigint",
    "item_in_session": "bigint",
    "song": "string",
    "artist": "string",
    "length": "float",
    "first_name": "string",
    "last_name": "string",
}


def _define_query_table(
    name: str, key: tuple[str, ...], values: tuple[str, ...]
) -> Table:
    columns = {column: COLUMN_TYPES[column] for column in key + values}
    return Table(name, columns, key=key, sort_by=key)


SONGS_PER_SESSION = _define_query_table(
    "songs_per_session",
    key=("session_id", "item_in_session", "song"),
    values=("artist", "length"),
)
USER_SONGS_PER_SESSION = _define_query_table(
    "user_songs_per_session",
    key=("user_id", "session_id", "item_in_session"),
    values=("artist", "song", "first_name", "last_name"),
)
USERS_PER_SONG = _define_query_table(
    "users_per_song", key=("song", "user_id"), values=("first_name", "last_name")
)
QUERY_TABLES = (SONGS_PER_SESSION, USER_SONGS_PER_SESSION, USERS_PER_SONG)

# The key prefix that every lookup filters on.
PARTITION_KEYS = {
    SONGS_PER_SESSION.name: ("session_id",),
    USER_SONGS_PER_SESSION.name: ("user_id", "session_id"),
    USERS_PER_SONG.name: ("song",),
}

REJECTED_EXPORT_ROWS = Table(
    "rejected_export_rows", dict.fromkeys(["origin", "reason", *COLUMN_TYPES], "string")
)


def filter_exported_plays(export_df: DataFrame) -> DataFrame:
    """Filter the export to plays, which are the only CSV rows with a non-empty artist."""
    return export_df.filter(F.col("artist") != "")


def get_valid_rows(
    export_df: DataFrame,
    table: Table,
    columns: Iterable[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the parsed ``columns`` of plays with no invalid number or empty key among them."""
    validated_columns = [
        name for name in columns if name in table.key or name in NUMBER_PARSERS
    ]
    valid_df = filter_exported_plays(export_df).filter(
        reduce(and_, (_parse_field(c).isNotNull() for c in validated_columns))
    )
    parsed_numbers = {
        name: _parse_field(name) for name in validated_columns if name in NUMBER_PARSERS
    }
    return valid_df.withColumns(parsed_numbers).select(*columns, *passthrough_columns)


def build_query_table(
    export_df: DataFrame, table: Table, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Build a query table from the last valid row per key, ordered by ``order_by``."""
    value_columns = [name for name in table.columns if name not in table.key]
    return keep_last(
        get_valid_rows(export_df, table, table.columns, order_by),
        table.key,
        order_by,
        value_columns,
    )


def get_rejected_rows(
    export_df: DataFrame, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Return the plays rejected by at least one query table, listing their invalid fields."""
    invalid_fields = F.concat_ws(
        ", ",
        *(
            F.when(_parse_field(name).isNull(), name)
            for name in [*NUMBER_PARSERS, "song"]
        ),
    )
    return (
        filter_exported_plays(export_df)
        .filter(invalid_fields != "")
        .select(
            F.to_json(F.struct(*order_by)).alias("origin"),
            F.concat(F.lit("unusable "), invalid_fields).alias("reason"),
            *COLUMN_TYPES,
        )
    )


def union_query_tables(read_table: Callable[[Table], DataFrame]) -> DataFrame:
    """Union the three query tables, filling missing columns with null."""
    tagged_dfs = (
        read_table(table).withColumn("table_name", F.lit(table.name))
        for table in QUERY_TABLES
    )
    return union_by_name(tagged_dfs).select("table_name", *COLUMN_TYPES)


def get_song_by_session_item(
    songs_per_session: DataFrame, session_id: int, item_in_session: int
) -> DataFrame:
    """Return the artist, song and length played at one item of a session."""
    predicate = (F.col("session_id") == session_id) & (
        F.col("item_in_session") == item_in_session
    )
    return songs_per_session.filter(predicate).select("artist", "song", "length")


def get_session_playlist(
    user_songs_per_session: DataFrame, user_id: int, session_id: int
) -> DataFrame:
    """Return the songs a user played in a session, in play order."""
    predicate = (F.col("user_id") == user_id) & (F.col("session_id") == session_id)
    session_plays = user_songs_per_session.filter(predicate).drop(
        "user_id", "session_id"
    )
    return session_plays.orderBy("item_in_session")


def get_song_listeners(users_per_song: DataFrame, title: str) -> DataFrame:
    """Return the users who played a song title, ordered by user id."""
    return users_per_song.filter(F.col("song") == title).drop("song").orderBy("user_id")


def _parse_field(name: str) -> Column:
    """Parse a field to its table type, returning null for an invalid number or empty string."""
    if name in NUMBER_PARSERS:
        return NUMBER_PARSERS[name](F.col(name))
    return F.nullif(F.col(name), F.lit(""))
