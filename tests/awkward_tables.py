"""Small edge-case tables with low cardinality, many nulls, ties and skew toward one hot key.

All values, including the malformed JSON and CSV, are synthetic.
"""

from __future__ import annotations

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from playmart import schemas
from playmart.schemas import Table, source_name
from playmart.sources.tables import dump_location

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    schemas.SECONDS: pa.decimal128(10, 5),
}

_NEW_YEAR_MS = 1_735_689_600_000
_DAY_MS = 86_400_000
_TIMESTAMPS = [
    _NEW_YEAR_MS + day * _DAY_MS + offset
    for day in (0, -1, -2, 1, 4, 5, -7, -8, -27, -28, -29, -40)
    for offset in (0, -1, 1_800_000, 3_600_001, 45_000_000)
] + [-1, 0]
_NAMES = ["Nova", "nova", " Nova  ", "", "Nové", "Nové", "Ｎova", "🎵", 'A, "B" \\ C']
_TITLES = [
    "Echo",
    "ECHO ",
    "Paper Clocks Of Velmora",
    "",
    "1999",
    "Two\nLines",
    "🎵",
    "￮",
]
_DURATIONS = [
    Decimal(text)
    for text in ("200", "200.00001", "198", "202", "202.00001", "0", "199")
]
_LOCATIONS = ["Oslo", "Rome, IT", "", "oslo"]
_COORDINATES = [59.9, 0.0, -0.0, -12.5]

# Sampling is skewed toward the first value in each list.
_VALUES_BY_COLUMN = {
    **dict.fromkeys(["artist", "artist_name", "name"], _NAMES),
    **dict.fromkeys(["song", "title"], _TITLES),
    **dict.fromkeys(["length", "duration"], _DURATIONS),
    **dict.fromkeys(["ts", "start_time"], _TIMESTAMPS),
    **dict.fromkeys(["location", "artist_location"], _LOCATIONS),
    **dict.fromkeys(
        ["artist_latitude", "artist_longitude", "latitude", "longitude"], _COORDINATES
    ),
    "auth": ["Logged In"],
    "first_name": ["Ann", "Anna", ""],
    "last_name": ["Lee", "Ray", ""],
    "gender": ["F", "M"],
    "item_in_session": [4, *range(12), -1, 4_095, 4_096, 70_000, 2**31 - 1, -(2**31)],
    "level": ["free", "paid", "paid", "", "Paid"],
    "method": ["PUT"],
    "page": [*["NextSong"] * 5, "Home", "Upgrade", "Submit Upgrade", "nextsong"],
    "registration": [1.5e12],
    "session_id": [338, 182, 5_000_000_000, *range(20)],
    "status": [200],
    "user_agent": ["agent"],
    "user_id": ["7", "", "", "10", "010", *map(str, range(20, 45))],
    "num_songs": [1],
    "artist_id": ["A0", "", *(f"A{n}" for n in range(1, 25))],
    "song_id": ["SOJWVWMY7E5D0C052F", "", "🎵", "￮", *(f"S{n}" for n in range(40))],
    "year": [0, 1999, 2000, 2009, -5],
}
_EXPORT_VALUES_BY_COLUMN = {
    "item_in_session": ["4", "04", "5", "10", "9", "", "12.0", "4\n", "-1"],
    "session_id": ["338", "182", "0182", "9" * 18, "9" * 19, "#N/A", " 338"],
    "user_id": ["10", "010", "7", "", "٣", "11"],
    "length": ["495.3073", "200", "245,3", "1.", ".5", "1e3", "", "16777217"],
}
_REQUIRED_COLUMNS = {
    "songplays": {"session_id", "start_time"},
    "users": {"user_id"},
    "songs": {"song_id", "title", "artist_id"},
    "artists": {"artist_id", "name"},
}
_MALFORMED_JSON = [
    "",
    " \t",
    "[]",
    "null",
    "7",
    '{"cut',
    '{"a":1} x',
    '{"a":1}{"a":2}',
    "{'a':1}",
]
_INVALID_NUMBERS = ["12", True, "", [1], {"n": 1}, 10**20, 1.5e5]


def write_table(folder: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), dump_location(str(folder), table)
    )


def write_edge_case_tables(folder: Path, rows: int, seed: int = 1) -> str:
    """Write every input table to ``folder``, with ``rows`` rows in the largest ones."""
    rng = random.Random(seed)

    def sample_value(values: list, nullable: bool = True):
        if nullable and rng.random() < 0.08:
            return None
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def make_row(table: Table) -> dict:
        required = _REQUIRED_COLUMNS.get(table.name, ())
        return {
            c: sample_value(_VALUES_BY_COLUMN[c], c not in required)
            for c in table.columns
            if c in _VALUES_BY_COLUMN
        }

    def make_export_row() -> dict:
        row = make_row(schemas.STAGING_EVENTS)
        row = {
            c: None if row[c] is None else str(row[c]) for c in schemas.EXPORT_FIELDS
        }
        return row | {
            name: sample_value(values)
            for name, values in _EXPORT_VALUES_BY_COLUMN.items()
        }

    def make_rows(table: Table, count: int, row_factory=None) -> list[dict]:
        records = [
            row_factory() if row_factory else make_row(table) for _ in range(count)
        ]
        records += [dict(row) for row in rng.sample(records, count // 10)]
        first_column = next(iter(table.columns))
        if first_column not in _VALUES_BY_COLUMN:
            for row, row_id in zip(
                records, rng.sample(range(10 * len(records)), len(records))
            ):
                row[first_column] = row_id
        return records

    def make_json(table: Table, to_json_key, indent=None) -> str:
        if rng.random() < 0.1:
            return rng.choice(_MALFORMED_JSON)
        values = {
            name: value
            for name, value in make_row(table).items()
            if rng.random() > 0.02
        }
        if rng.random() < 0.1:
            numeric_columns = [
                name for name in values if table.columns[name] != "string"
            ]
            values[rng.choice(numeric_columns)] = rng.choice(_INVALID_NUMBERS)
        document = {to_json_key(name): value for name, value in values.items()}
        document |= rng.choice(
            [{}, {}, {}, {"Page": "Home", "x": {"ts": "?"}}, {"userId": 7}]
        )
        return json.dumps(
            document, default=float, ensure_ascii=rng.random() < 0.5, indent=indent
        )

    def make_csv(record_count: int) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(map(source_name, schemas.EXPORT_FIELDS))
        for _ in range(record_count):
            writer.writerow(
                [*make_export_row().values(), "extra"][
                    : sample_value([17, 17, 17, 18, 16, 0], False)
                ]
            )
        return (
            buffer.getvalue().rstrip("\r\n")
            if rng.random() < 0.5
            else buffer.getvalue()
        )

    events = make_rows(schemas.STAGING_EVENTS, rows)
    for event in events:
        day = date(1970, 1, 1) + timedelta(
            days=max(event["ts"] or 0, _TIMESTAMPS[-3]) // _DAY_MS
        )
        event["file_date"] = day + timedelta(
            days=sample_value([0, 0, -1, 1, 2, 3, 30], False)
        )
    write_table(folder, schemas.DELIVERED_EVENTS, events)
    write_table(
        folder,
        schemas.EVENT_EXPORT,
        make_rows(schemas.EVENT_EXPORT, rows // 2, make_export_row),
    )
    for table, divisor in [
        (schemas.STAGING_SONGS, 8),
        (schemas.SONGPLAYS, 3),
        (schemas.KEYED_USERS, 30),
        (schemas.SONGS, 20),
        (schemas.KEYED_ARTISTS, 40),
    ]:
        write_table(folder, table, make_rows(table, rows // divisor))
    write_table(
        folder,
        schemas.TIME,
        [_make_time_row(sample_value(_TIMESTAMPS, False)) for _ in range(rows // 10)],
    )

    log_paths = [
        "log/1/a.json",
        "log/1/b.json",
        "log/2/a.json",
        "log/a.json.tmp",
        "c.json",
        "d.JSON",
    ]
    log_lines = [
        {
            "path": path,
            "line_no": n + 1,
            "line": make_json(schemas.STAGING_EVENTS, source_name),
        }
        for path in log_paths
        for n in range(rows // 12)
    ]
    write_table(folder, schemas.LOG_LINES, log_lines)
    song_files = [
        {
            "path": sample_value(["song/A/", "song/A/B/", "song/B/", ""], False)
            + f"t{n}"
            + sample_value([".json", ".json", ".JSON", ".txt"], False),
            "modified_at": datetime.fromtimestamp(
                1_700_000_000 + rng.randrange(10**6), UTC
            ),
            "body": make_json(schemas.STAGING_SONGS, str, indent=rng.choice([None, 2])),
        }
        for n in range(rows // 8)
    ]
    write_table(folder, schemas.SONG_FILES, song_files)
    csv_bodies = (
        [make_csv(rows // 10) for _ in range(4)] + ["", "\n", make_csv(0)]
        if rows
        else []
    )
    export_files = [
        {"path": f"csv/{n % 2}/{n}.csv", "body": body}
        for n, body in enumerate(csv_bodies)
    ]
    write_table(folder, schemas.EXPORT_FILES, export_files)
    json_paths = [
        {"ordinal": n, "json_path": f"$['{source_name(name)}']"}
        for n, name in enumerate(schemas.EVENT_FIELDS, start=1)
    ]
    write_table(folder, schemas.LOG_JSON_PATHS, json_paths if rows else [])
    return str(folder)


def _make_time_row(start_time: int) -> dict:
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=start_time)
    return {
        "start_time": start_time,
        "hour": timestamp.hour,
        "day": timestamp.day,
        "week": timestamp.isocalendar().week,
        "month": timestamp.month,
        "year": timestamp.year,
        "weekday": timestamp.isoweekday() % 7,
    }
