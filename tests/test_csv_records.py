import random
from collections import Counter

import pytest

from playmart.schemas import EXPORT_FIELDS, EXPORT_FILES
from playmart.sinks.event_file import (
    EVENT_FILE_COLUMNS,
    read_event_file,
    write_event_file,
)
from playmart.sources.csv_records import read_export
from playmart.sources.queries import export_file_counts
from playmart.sources.tables import read_table
from tests.plain_parsers import parse_csv
from tests.support import collect_multiset, collect_tuples, write_files


def generate_fuzzed_csv_files(count):
    """Generate synthetic CSV files from random delimiters, quotes, line breaks and text."""
    rng = random.Random(1)
    tokens = [
        ",",
        ",",
        "," * 8,
        '"',
        '"',
        '""',
        ',"',
        "\n",
        "\n",
        "\r\n",
        "a",
        "é",
        " ",
        "\\",
    ]
    return {
        f"{n % 3}/{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(120)))
        for n in range(count)
    }


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"max_whole_bytes": 0, "chunk_lines": 1},
        {"max_whole_bytes": 60, "chunk_lines": 3},
    ],
    ids=["whole", "by the line", "mixed"],
)
def test_records_match_stdlib_csv_parser(spark, tmp_path, settings, limits):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    files = generate_fuzzed_csv_files(120)
    records = read_export(spark, write_files(tmp_path, files), **limits)

    expected = [
        (
            path,
            position,
            "short_record" if len(fields) < 17 else None,
            *(fields + [None] * 17)[:17],
        )
        for path, body in files.items()
        for position, fields in enumerate(parse_csv(body), start=1)
    ]
    assert collect_multiset(
        records, "path", "position", "reason", *EXPORT_FIELDS
    ) == Counter(expected)


def test_preserves_bare_carriage_returns_and_large_fields(spark, tmp_path):
    body = 'header\na\rb,"' + 'x""\n' * 200_000 + '"\r\n'
    records = read_export(spark, write_files(tmp_path, {"a.csv": body}))
    assert collect_tuples(records, "artist", "auth") == [("a\rb", 'x"\n' * 200_000)]


def test_event_file_is_fully_quoted_and_round_trips(spark, tmp_path):
    rng = random.Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "\0",
        "#",
        "é🎵",
        "null",
        "a",
    ]
    rows = [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(4))) for _ in EVENT_FILE_COLUMNS
        )
        for _ in range(400)
    ] + [("",) * len(EVENT_FILE_COLUMNS)] * 2
    output_dir = tmp_path / "event_file"
    write_event_file(
        spark.createDataFrame(rows, list(EVENT_FILE_COLUMNS)), str(output_dir)
    )

    parts = [part.read_bytes().decode("utf-8") for part in output_dir.glob("*.csv")]
    assert all(
        part.startswith('"artist","firstName","gender","itemInSession",')
        for part in parts
    )
    for part in parts:
        quoted_lines = (
            ",".join('"' + f.replace('"', '""') + '"' for f in r)
            for r in parse_csv(part)
        )
        assert part.split("\n", 1)[1] == "".join(line + "\n" for line in quoted_lines)
    assert Counter(
        tuple(record) for part in parts for record in parse_csv(part)
    ) == Counter(rows)
    assert collect_multiset(read_event_file(spark, str(output_dir))) == Counter(rows)


def test_export_file_counts_match_reference_parser(spark, data_dir):
    expected = []
    for path, body in read_table(spark, data_dir, EXPORT_FILES).collect():
        records = parse_csv(body)
        line_count = body.count("\n") + (body != "" and not body.endswith("\n"))
        short_record_count = sum(len(record) < 17 for record in records)
        play_count = sum(len(record) >= 17 and record[0] != "" for record in records)
        expected.append(
            (path, line_count, len(records), short_record_count, play_count)
        )
    assert collect_multiset(export_file_counts(spark, data_dir)) == Counter(expected)
