import json
from pathlib import Path

import pytest

from playmart import cli
from playmart.filesystem import unique_name
from playmart.registry import all_queries
from tests.support import (
    to_log_text,
    make_play_event,
    song,
    collect_tuples,
    write_files,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.fixture
def songs(tmp_path):
    return write_files(tmp_path / "songs", {"t.json": json.dumps(song(1))})


@pytest.fixture
def logs(tmp_path):
    return write_files(
        tmp_path / "logs",
        {"a.json": to_log_text([make_play_event(1), make_play_event(2, song="Tide")])},
    )


def test_load_append_and_query_directory(spark, run, songs, logs, tmp_path, capsys):
    star_dir, staging_dir, output_dir = (
        tmp_path / name for name in ("star", "staged", "result")
    )
    assert run("load-exact", songs, logs, star_dir) == 0
    assert run("stage", songs, logs, staging_dir) == 0
    assert (
        run("append", staging_dir, star_dir, "second day", "--first-weekday", "monday")
        == 0
    )
    assert (
        run("status", star_dir) == 0 and "songplays: 4 rows" in capsys.readouterr().out
    )
    assert (
        run(
            "query",
            "song_drilldown",
            star_dir,
            "--song-id",
            "S1",
            "--output",
            output_dir,
        )
        == 0
    )
    assert (
        collect_tuples(spark.read.parquet(str(output_dir)), "title", "artist_name")
        == [("Echo", "Nova")] * 2
    )


def test_reset_and_load_database_from_config(spark, run, songs, logs, tmp_path):
    database = f"d{unique_name()}"
    config_path = tmp_path / "load.toml"
    config = {
        "song_source": songs,
        "log_source": logs,
        "target": f"db:{database}",
        "load_id": "1",
    }
    config_path.write_text(
        "".join(f'{name} = "{value}"\n' for name, value in config.items())
    )
    assert run("reset", database) == 0
    assert run("load-staged", config_path) == 0
    assert run("audit", f"db:{database}") == 0
    assert spark.sql(f"SELECT * FROM {database}.songplays").count() == 2


def test_failed_audit_returns_nonzero_exit_code(run, awkward_dir):
    assert run("audit", awkward_dir) == 1


def test_stream_compact_and_run_sql(spark, run, songs, logs, tmp_path):
    star_dir = tmp_path / "star"
    output_dir = tmp_path / "result"
    assert run("stream", "song-files", songs, star_dir) == 0
    assert run("stream", "log-files", logs, star_dir) == 0
    assert run("compact", "log-files", star_dir) == 0
    sql = "SELECT title, weekday FROM songplays NATURAL JOIN songs JOIN time USING (start_time)"
    assert run("sql", star_dir, sql, "--output", output_dir) == 0
    assert collect_tuples(spark.read.parquet(str(output_dir))) == [("Echo", 3)]


def test_delivery_loaded_twice_is_deduplicated(run, songs, logs, tmp_path, capsys):
    star_dir, staging_dir, packed_path = (
        tmp_path / name for name in ("star", "staged", "songs.parquet")
    )
    commands = [
        ("pack-files", songs, packed_path),
        ("stage", packed_path, logs, staging_dir),
        ("archive", staging_dir, tmp_path / "archive"),
        ("append", staging_dir, star_dir, "first"),
        ("append", staging_dir, star_dir, "by mistake"),
        ("rematch", staging_dir, star_dir),
        ("remove-repeated-plays", star_dir),
        ("remove-duplicates", star_dir),
        ("repair", staging_dir, star_dir),
        ("layout", star_dir, "--slices", 2),
        ("obsolete", star_dir),
        ("status", star_dir),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert "songplays: 2 rows" in stdout and f"{star_dir}/data/songplays-" in stdout


def test_delivered_files_can_be_listed_and_searched(run, songs, capsys):
    assert run("list-files", Path(songs).parent) == 0
    assert "songs/" in capsys.readouterr().out
    for search_term, should_match in [("Echo", True), ("echo", False)]:
        assert run("search-files", songs, search_term) == 0
        assert ("t.json" in capsys.readouterr().out) is should_match


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in all_queries() if f"`{name}`" not in query_docs] == []
