"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from playmart.registry import Query, equivalent_sql
from playmart.schemas import SECONDS, Table, source_name

_SQL_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp with time zone": "timestamp",
}


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame from dicts using the table's schema. Omitted columns are null."""

    def get_value(row: Mapping, name: str):
        value = row.get(name)
        is_decimal = table.columns[name] == SECONDS and value is not None
        return Decimal(str(value)) if is_decimal else value

    return spark.createDataFrame(
        [[get_value(row, c) for c in table.columns] for row in rows], table.ddl
    )


def make_play_event(event_id: int, **values) -> dict:
    """Build a play event, by default for user 1 with consecutive IDs one millisecond apart."""
    return {
        "event_id": event_id,
        "ts": 1_541_106_106_000 + event_id,
        "page": "NextSong",
        "user_id": "1",
        "first_name": "Ann",
        "last_name": "Lee",
        "gender": "F",
        "level": "free",
        "session_id": 10,
        "item_in_session": event_id,
        "artist": "Nova",
        "song": "Echo",
        "length": 200.5,
    } | values


def song(stage_song_id: int, **values) -> dict:
    """Build a song record whose defaults match the song in ``make_play_event``."""
    return {
        "stage_song_id": stage_song_id,
        "song_id": "S1",
        "title": "Echo",
        "artist_id": "A1",
        "artist_name": "Nova",
        "duration": 200.5,
        "year": 2001,
    } | values


def to_log_text(events: Iterable[Mapping]) -> str:
    """Serialise events as JSON Lines using the source field names."""
    source_events = (
        {source_name(name): value for name, value in event.items()} for event in events
    )
    return "".join(json.dumps(event) + "\n" for event in source_events)


def write_files(base_dir: Path, files: Mapping[str, str]) -> str:
    for path, text in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(text.encode("utf-8"))
    return str(base_dir)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(collect_tuples(df, *columns))


def spy_input_row_counts(
    monkeypatch: pytest.MonkeyPatch, module, function_name: str
) -> list[int]:
    """Spy on a function and return a list that records its first argument's row count per call."""
    row_counts = []
    original = getattr(module, function_name)

    def spy(df: DataFrame, *args, **kwargs):
        row_counts.append(df.count())
        return original(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return row_counts


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
    return connection


def assert_matches_sql(spark: SparkSession, query: Query, data_dir: str) -> None:
    """Assert that a query returns the same schema and rows as its equivalent SQL.

    Row order is only checked if the SQL ends in an ORDER BY clause.
    """
    sql = equivalent_sql(query)
    result = query(spark, data_dir)
    relation = connect_duckdb(data_dir).sql(sql)
    types = (str(data_type).lower().replace(", ", ",") for data_type in relation.types)
    assert result.dtypes == [
        (c, _SQL_TYPES.get(t, t)) for c, t in zip(relation.columns, types)
    ]

    actual = collect_tuples(result)
    expected = relation.fetchall()
    if "ORDER BY" not in sql[sql.rfind(")") + 1 :]:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_values = (
            pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(approx_values), (
            actual_row,
            expected_row,
        )


def power_iteration(
    num_nodes: int, weights: Mapping[tuple[int, int], int], iterations: int
):
    """Compute PageRank by power iteration on a dense transition matrix."""
    matrix = np.zeros((num_nodes, num_nodes))
    for (source, target), weight in weights.items():
        matrix[source, target] = weight
    matrix[matrix.sum(axis=1) == 0] = 1
    matrix /= matrix.sum(axis=1, keepdims=True)
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(iterations):
        scores = 0.15 / num_nodes + 0.85 * scores @ matrix
    return scores


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]
