import json
from decimal import Decimal

import pytest

from playmart.schemas import EVENT_FIELDS, LOG_LINES, SONG_FIELDS, SONG_FILES
from playmart.sources.json_records import (
    LOG_KEYS,
    SONG_KEYS,
    parse_log_lines,
    parse_song_files,
    read_log_keys,
)
from playmart.sources.tables import read_table
from tests.plain_parsers import parse_json

# Synthetic records mapped to their expected reject reason (None if valid).
EXPECTED_REJECT_REASONS = {
    "": "blank",
    " \t\r": "blank",
    "{}": None,
    ' {"ts": null}\r': None,
    '{"TS": "other case", "extra": {"ts": "nested"}}': None,
    '{"status": -2147483648, "ts": 9223372036854775807, "length": -99999.99999}': None,
    "null": "not_object",
    "[]": "not_object",
    '[{"ts": 1}]': "not_object",
    '"text"': "not_object",
    '{"ts": 1': "not_object",
    '{"ts": 1} trailing': "not_object",
    '{"ts": 1}{"ts": 2}': "not_object",
    '{"ts": 1},{"ts": 2}': "not_object",
    '{"ts": 1},{}]}': "not_object",
    '{"page":"NextSong"},{"_playmart_envelope":true}]} junk': "not_object",
    '{"song": 01}': "not_object",
    '{"song": 1.}': "not_object",
    '{"ts": 1,}': "not_object",
    "{'ts': 1}": "not_object",
    '{"length": NaN}': "not_object",
    '{"ts": true, "song": "cut': "not_object",
    r'{"song": "\u00e"}': "not_object",
    r'{"song": "\x}': "not_object",
    '{"ts": "1"}': "bad_number",
    '{"ts": ""}': "bad_number",
    '{"ts": 1.5}': "bad_number",
    '{"ts": 9223372036854775808}': "bad_number",
    '{"status": 2147483648}': "bad_number",
    '{"status": [200]}': "bad_number",
    '{"length": "200.5"}': "bad_number",
    '{"length": 100000}': "bad_number",
    '{"registration": "NaN"}': "bad_number",
    '{"registration": 1e999}': "bad_number",
    '{"registration": false}': "bad_number",
}


def parse_lines(spark, lines, keys=LOG_KEYS):
    df = spark.createDataFrame(
        [(line, line) for line in lines], "original string, line string"
    )
    return {
        row.original: row
        for row in parse_log_lines(df, keys, keep_blank=True).collect()
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_lines_get_expected_reject_reason(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    parsed = parse_lines(spark, EXPECTED_REJECT_REASONS)
    assert {line: row.reason for line, row in parsed.items()} == EXPECTED_REJECT_REASONS
    assert all(
        row.raw_text == (line if row.reason else None) for line, row in parsed.items()
    )


def test_truncated_lines_are_rejected_as_not_object(spark):
    line = r'{"song": "Caf\u00e9 \"A\/B\"", "x": {"ts": [1, {}]}, "length": 1.5e2, "userId": "7"}'
    parsed = parse_lines(spark, [line[:end] for end in range(1, len(line))])
    assert {row.reason for row in parsed.values()} == {"not_object"}


def test_values_are_decoded_and_otherwise_unchanged(spark):
    line = r'{"userId": 8, "song": " A\/B é🎵 ", "artist": "", "length": 1.000005}'
    row = parse_lines(spark, [line])[line]
    assert (row.user_id, row.song, row.artist, row.level) == (
        "8",
        " A/B é🎵 ",
        "",
        None,
    )
    assert row.length == Decimal("1.00001")


def test_jsonpaths_map_keys_to_columns_by_position(spark, tmp_path):
    paths = [
        "$['Level']",
        "$.auth",
        "$['a.b `c']",
        "$['level']",
        "$['n']",
        "$['n']",
        "$['a']['b']",
    ]
    (tmp_path / "paths.json").write_text(json.dumps({"jsonpaths": paths}))
    keys = read_log_keys(spark, str(tmp_path / "paths.json"))
    line = '{"Level": "up", "level": "low", "auth": "in", "a.b `c": "odd", "n": 3, "ts": "unread"}'
    row = parse_lines(spark, [line], keys)[line]
    assert row.reason is None
    assert [row[name] for name in EVENT_FIELDS] == [
        "up",
        None,
        "odd",
        "low",
        3,
        "3",
    ] + [None] * 12


def get_reason_or_values(row, columns):
    return row.reason or {name: row[name] for name in columns}


def test_log_line_parsing_matches_python_reference(spark, data_dir):
    lines_df = read_table(spark, data_dir, LOG_LINES).selectExpr(
        "line", "line AS original"
    )
    parsed = parse_log_lines(lines_df, keep_blank=True).collect()
    assert len(parsed) == lines_df.count()
    for row in parsed:
        assert get_reason_or_values(row, EVENT_FIELDS) == parse_json(
            row.original, EVENT_FIELDS, LOG_KEYS
        )


def test_song_file_parsing_matches_python_reference(spark, data_dir):
    files_df = read_table(spark, data_dir, SONG_FILES)
    parsed = {
        row.path: get_reason_or_values(row, SONG_FIELDS)
        for row in parse_song_files(files_df).collect()
    }
    for path, _, body in files_df.collect():
        assert parsed.get(path, "blank") == parse_json(body, SONG_FIELDS, SONG_KEYS)


def test_numbers_in_string_fields_keep_original_formatting(spark):
    numbers = ["12345678.5", "0.0001", "12.50", "-1e3", "7"]
    lines = {f'{{"song" : {n} , "length": 1.5, "userId":{n}}}': n for n in numbers}
    for line, row in parse_lines(spark, lines).items():
        assert row.song == row.user_id == lines[line]
        assert get_reason_or_values(row, EVENT_FIELDS) == parse_json(
            line, EVENT_FIELDS, LOG_KEYS
        )
    title = '{"song": 1.50}'
    assert [
        row.song for row in parse_lines(spark, [json.dumps({"song": title})]).values()
    ] == [title]
