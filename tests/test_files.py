from collections import Counter

import pytest

from playmart.plans.staging import stage_events_and_songs
from playmart.quality.queries import json_load_rejects
from playmart.schemas import REJECTED_LOG_LINES, REJECTED_SONG_FILES
from playmart.sources import files
from playmart.sources.inventory import files_by_prefix
from tests.support import collect_multiset, write_files

FILE_TREE = {
    "a.json": "one\ntwo\r\n\nlast",
    "deep/er/b 100% +é.json": "three\n",
    "deep/c.JSON": "other case\n",
    "day=1/d.json.tmp": "halted\n",
}


def test_reads_directories_recursively_with_relative_paths(spark, tmp_path):
    input_dir = write_files(tmp_path / "in box", FILE_TREE)
    assert collect_multiset(
        files.read_files(spark, input_dir), "path", "body"
    ) == Counter(FILE_TREE.items())
    assert collect_multiset(
        files.read_lines(spark, input_dir + "/", ".json")
    ) == Counter(
        [("a.json", line) for line in ("one", "two\r", "", "last")]
        + [("deep/er/b 100% +é.json", "three")]
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.json": 500, "short.json": 3}
    tree = {
        path: "".join(f"{n + 1}\n" for n in range(count))
        for path, count in line_counts.items()
    }
    numbered_lines = files.read_numbered_lines(spark, write_files(tmp_path, tree))
    expected = [
        (path, n + 1, str(n + 1))
        for path, count in line_counts.items()
        for n in range(count)
    ]
    assert collect_multiset(numbered_lines) == Counter(expected)


def test_archive_contents_match_source_directory(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", FILE_TREE)
    file_archive = str(tmp_path / "files.parquet")
    line_archive = str(tmp_path / "lines.parquet")
    files.pack_files(spark, input_dir, file_archive)
    files.pack_lines(spark, input_dir, line_archive)
    for read, archive in [
        (files.read_files, file_archive),
        (files.read_lines, line_archive),
    ]:
        assert collect_multiset(read(spark, archive, ".json")) == collect_multiset(
            read(spark, input_dir, ".json")
        )


HIDDEN_FILE_TREE = {
    "A/a.json": "plain\n",
    "A/_b.json": "\N{BYTE ORDER MARK}one\r\n\ntwo",
    "_late/c.json": "late\n",
    ".dot/d.json": "dot\n",
    "_metadata/e.json": "seen by Spark\n",
    "_day=1/f.json": "seen too\n",
    "A/empty.json": "",
}


def test_hidden_and_regular_files_are_read_exactly_once(spark, tmp_path):
    input_dir = write_files(tmp_path, HIDDEN_FILE_TREE)
    assert collect_multiset(
        files.read_files(spark, input_dir), "path", "body"
    ) == Counter(HIDDEN_FILE_TREE.items())
    lines = [
        (path, line_number, line)
        for path, body in HIDDEN_FILE_TREE.items()
        for line_number, line in enumerate(
            body.strip("\N{BYTE ORDER MARK}\n").split("\n"), 1
        )
        if body
    ]
    assert collect_multiset(files.read_numbered_lines(spark, input_dir)) == Counter(
        lines
    )
    assert collect_multiset(files.read_lines(spark, input_dir)) == Counter(
        (path, line) for path, _, line in lines
    )


def test_prefix_filter_matches_paths_literally(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("playmart.sources.listing.TOP_ENTRIES", 10)
    tree = FILE_TREE | HIDDEN_FILE_TREE
    prefixes = ["", "A/", "A/_", "a", "deep/e", "deep/er/b 100%", "d*", "_"]
    input_dir = write_files(tmp_path, tree)
    assert collect_multiset(files_by_prefix(spark, input_dir, prefixes)) == Counter(
        (prefix, path, len(body.encode()), body)
        for prefix in prefixes
        for path, body in tree.items()
        if path.startswith(prefix)
    )
    for prefix, path in [("deep/e", "deep/er/b 100% +é.json"), ("_l", "_late/c.json")]:
        assert collect_multiset(
            files.read_lines(spark, input_dir, prefix=prefix), "path"
        ) == {(path,): 1}


def test_json_load_rejects_matches_quarantine_and_raises_on_missing_input(
    spark, warehouse, tmp_path
):
    # The malformed records are synthetic test data.
    tree = {
        "log_data/_a.json": '{}\n{"ts": "x"}\n',
        "song_data/b.json": "[",
        "song_data/c": "{}",
    }
    input_dir = write_files(tmp_path / "delivery", tree)
    warehouse.commit(
        *stage_events_and_songs(
            spark, f"{input_dir}/log_data", f"{input_dir}/song_data"
        )
    )
    quarantined = warehouse.read(REJECTED_LOG_LINES).union(
        warehouse.read(REJECTED_SONG_FILES)
    )
    assert quarantined.count() == 2
    assert collect_multiset(
        json_load_rejects(spark, input_dir), *quarantined.columns
    ) == collect_multiset(quarantined)
    for invalid_source in (warehouse.root, str(tmp_path / "nowhere"), "db:mistyped"):
        with pytest.raises(FileNotFoundError):
            json_load_rejects(spark, invalid_source)
    assert not spark.catalog.databaseExists("mistyped")
