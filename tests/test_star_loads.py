"""Tests for the exact and staged star schema loads, with hand-computed expected results."""

import json
from collections import Counter
from datetime import date

import pytest

from playmart import schemas
from playmart.plans import staged_load
from playmart.plans.exact_load import TIME_PER_PLAY, load_exact
from playmart.plans.staged_load import StagedLoadConfig, load_staged
from playmart.plans.staging import stage_events
from playmart.reports.queries import played_song_ids, plays_by_location_level
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, STAR, TIME, USERS
from tests.support import (
    collect_multiset,
    to_log_text,
    make_play_event,
    song,
    collect_tuples,
    write_files,
)

THURSDAY = 1_541_106_106_796
FRIDAY = 1_541_190_000_000
SATURDAY = 1_541_210_000_000
NEW_YEARS_EVE_MS = 1_546_217_999_999

USER_BO = {
    "user_id": "2",
    "first_name": "Bo",
    "last_name": "Ray",
    "level": "paid",
    "location": "Rome",
}
USER_ANN_RENAMED = {
    "ts": FRIDAY,
    "first_name": "Anna",
    "level": "paid",
    "location": "Oslo",
}
EVENTS = [
    make_play_event(1, ts=THURSDAY, location="Oslo"),
    make_play_event(2, ts=THURSDAY, song="Tide", length=180.5, **USER_BO),
    make_play_event(3, song="Tide", length=181.0, **USER_ANN_RENAMED),
    make_play_event(3, song="Tide", length=181.0, **USER_ANN_RENAMED),
    make_play_event(4, ts=SATURDAY, artist="Nobody", song="Unknown", **USER_BO),
    make_play_event(
        5, ts=NEW_YEARS_EVE_MS, page="Home", user_id="", first_name=None, last_name=None
    ),
    make_play_event(6, ts=None),
]
SONG_RECORDS = [
    song(1, artist_location="Oslo"),
    song(2, song_id="S2", artist_id="A2", artist_location="", year=0),
    song(
        3,
        song_id="S3",
        artist_id="A2",
        artist_location="Bergen",
        title="Tide",
        duration=180.5,
    ),
    song(4, title="Echo (again)", artist_location="Oslo"),
]


@pytest.fixture
def sources(tmp_path):
    song_files = {
        f"A/{n}/t.json": json.dumps(record, indent=1)
        for n, record in enumerate(SONG_RECORDS)
    }
    # The two malformed records are synthetic.
    song_files["A/cut.json"] = '{"song_id": "S'
    log_files = {
        "2018/11/a.json": to_log_text(EVENTS) + '\n{"ts": "soon"}\n',
        "2018/11/a.json.tmp": to_log_text(EVENTS[:2]),
    }
    return write_files(tmp_path / "songs", song_files), write_files(
        tmp_path / "logs", log_files
    )


@pytest.fixture
def config(sources, warehouse):
    return StagedLoadConfig(
        song_source=sources[0],
        log_source=sources[1],
        target=warehouse.root,
        load_id="first",
    )


def test_stage_events_parses_file_date_from_file_name(spark, warehouse, tmp_path):
    paths = ["2018-11-03-events.json", "2018-11-04/events.json", "2018-13-45.json"]
    log_dir = write_files(
        tmp_path / "logs", {path: to_log_text([make_play_event(1)]) for path in paths}
    )
    warehouse.commit(stage_events(spark, log_dir))
    dates = collect_multiset(warehouse.read(schemas.DELIVERED_EVENTS), "file_date")
    assert dates == {(date(2018, 11, 3),): 1, (None,): 2}


def test_exact_load(spark, sources, warehouse):
    assert load_exact(*sources, warehouse).passed

    read = warehouse.read
    titles = collect_tuples(read(SONGS), "song_id", "title")
    assert sorted(titles) == [("S1", "Echo"), ("S2", "Echo"), ("S3", "Tide")]
    assert sorted(collect_tuples(read(ARTISTS), "artist_id", "location")) == [
        ("A1", "Oslo"),
        ("A2", ""),
    ]
    assert sorted(collect_tuples(read(USERS), "first_name", "level")) == [
        ("Ann", "paid"),
        ("Bo", "paid"),
    ]
    assert collect_multiset(read(TIME)) == {
        (THURSDAY, 21, 1, 44, 11, 2018, 3): 2,
        (FRIDAY, 20, 2, 44, 11, 2018, 4): 2,
        (SATURDAY, 1, 3, 44, 11, 2018, 5): 1,
    }
    assert collect_multiset(read(SONGPLAYS), "start_time", "song_id", "artist_id") == {
        (THURSDAY, "S1", "A1"): 1,
        (THURSDAY, "S3", "A2"): 1,
        (FRIDAY, None, None): 2,
        (SATURDAY, None, None): 1,
    }
    assert (
        len(collect_multiset(read(SONGPLAYS), "songplay_id"))
        == len(collect_multiset(read(TIME_PER_PLAY), "time_id"))
        == 5
    )

    assert collect_tuples(read(schemas.REJECTED_LOG_LINES)) == [
        ("2018/11/a.json", "bad_number", '{"ts": "soon"}')
    ]
    assert collect_tuples(read(schemas.REJECTED_SONG_FILES), "path") == [
        ("A/cut.json",)
    ]
    assert collect_tuples(read(schemas.REJECTED_EVENTS), "reason") == [("missing ts",)]

    assert collect_tuples(played_song_ids(spark, warehouse.root)) == [
        ("S1",),
        ("S3",),
        (None,),
    ]
    assert collect_tuples(plays_by_location_level(spark, warehouse.root)) == [
        ("Oslo", "paid", 2),
        ("Rome", "paid", 2),
        ("Oslo", "free", 1),
    ]


def test_exact_load_fails_validation_when_no_play_matches_a_song(
    sources, warehouse, tmp_path
):
    other_song_dir = write_files(
        tmp_path / "other", {"t.json": json.dumps(song(1, title="echo"))}
    )
    result = load_exact(other_song_dir, sources[1], warehouse)
    assert not result.passed
    assert collect_tuples(result.findings, "plays", "resolved") == [(5, 0)]


def test_staged_load(spark, config, warehouse):
    result = load_staged(spark, config)

    read = warehouse.read
    assert read(schemas.STAGING_EVENTS).count() == len(EVENTS) + 2
    assert collect_multiset(read(SONGS), "song_id") == {
        ("S1",): 2,
        ("S2",): 1,
        ("S3",): 1,
    }
    assert dict(collect_tuples(read(ARTISTS), "artist_id", "location")) == {
        "A1": "Oslo",
        "A2": "Bergen",
    }
    users_df = spark.read.parquet(*warehouse.folders(USERS))
    assert users_df.columns == list(USERS.columns)
    names = collect_tuples(users_df, "user_id", "first_name")
    assert sorted(names) == [("", None), ("1", "Anna"), ("2", "Bo")]
    assert sorted(
        collect_tuples(read(TIME), "start_time", "week", "year", "weekday")
    ) == [
        (THURSDAY, 44, 2018, 4),
        (FRIDAY, 44, 2018, 5),
        (SATURDAY, 44, 2018, 6),
        (NEW_YEARS_EVE_MS, 1, 2018, 1),
    ]
    matched = [(THURSDAY, "S1"), (THURSDAY, "S2"), (THURSDAY, "S3"), (FRIDAY, "S3")]
    assert collect_multiset(
        read(SONGPLAYS), "start_time", "song_id", "artist_id"
    ) == Counter(
        [(*pair, artist_id) for pair in matched for artist_id in ("A1", "A2")]
        + [(SATURDAY, None, None)]
    )

    assert not result.passed
    failed_checks = collect_tuples(
        result.findings.filter("NOT passed"), "check_name", "subject"
    )
    assert sorted(failed_checks) == [
        ("completeness", "songs"),
        ("no_duplicates", "songs"),
    ]


def test_staged_load_resumes_after_crash_and_skips_completed_steps(
    spark, config, warehouse
):
    def raise_connection_error(*_):
        raise ConnectionError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(staged_load.facts, "loose_songplays", raise_connection_error)
        load_staged(spark, config)
    assert warehouse.read(SONGPLAYS).isEmpty()
    committed_folders = warehouse.folders(TIME), warehouse.folders(USERS)

    load_staged(spark, config)
    assert (warehouse.folders(TIME), warehouse.folders(USERS)) == committed_folders
    assert warehouse.read(SONGPLAYS).count() == 9

    final_folders = [warehouse.folders(table) for table in STAR]
    load_staged(spark, config)
    assert [warehouse.folders(table) for table in STAR] == final_folders
