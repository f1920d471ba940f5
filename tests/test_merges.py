"""Tests that jobs modifying stored tables write the expected changes and preserve other data."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playmart import schemas
from playmart.plans import (
    append_load,
    archive,
    maintenance,
    queries,
    songplays,
    staging,
)
from playmart.plans.exact_load import load_exact
from playmart.schemas import (
    KEYED_ARTISTS,
    KEYED_USERS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR,
    TIME,
    USERS,
)
from playmart.sinks.changes import overwrite
from playmart.sources.tables import read_table, create_working_copy
from tests.support import (
    collect_multiset,
    spy_input_row_counts,
    make_df,
    to_log_text,
    make_play_event,
    song,
    collect_tuples,
    write_files,
)


@pytest.fixture
def stored(spark, warehouse):
    rows_by_table = {
        "songplays": [{"songplay_id": 40, "start_time": 1, "session_id": 1}],
        "users": [
            {"user_key": 1, "user_id": "1", "first_name": "Old", "level": "free"},
            {"user_key": 2, "user_id": "1", "first_name": "Stored", "level": "paid"},
        ],
        "songs": [song(0)],
        "artists": [
            {"artist_key": 1, "artist_id": "A1", "name": "Nova"},
            {"artist_key": 5, "artist_id": "A1", "name": "Nova & Co."},
        ],
        "time": [],
    }
    warehouse.commit(
        *(overwrite(t, make_df(spark, t, rows_by_table[t.name])) for t in STAR)
    )
    return warehouse


@pytest.fixture
def events(spark):
    rows = [
        make_play_event(1),
        make_play_event(2, song="Tide", artist="Reed", user_id="2"),
        make_play_event(3, song="Unknown"),
    ]
    return make_df(
        spark,
        STAGING_EVENTS,
        [*rows, make_play_event(4, user_id=None), make_play_event(5, page="Home")],
    )


@pytest.fixture
def records(spark):
    new_song = song(2, song_id="S2", title="Tide", artist_id="A2", artist_name="Reed")
    return make_df(
        spark,
        STAGING_SONGS,
        [song(1, title="Changed"), new_song, song(3, song_id=None)],
    )


def test_append_load_resolves_against_merged_catalog_and_is_idempotent(
    stored, events, records
):
    report_df = append_load.append_load(stored, events, records, "monday's")
    assert sorted(collect_tuples(report_df)) == [
        ("artists", 2, 1, 0, 3),
        ("songplays", 1, 3, 0, 4),
        ("songs", 1, 1, 0, 2),
        ("time", 0, 3, 0, 3),
        ("users", 1, 1, 1, 2),
    ]
    song_ids = dict(collect_tuples(stored.read(SONGPLAYS), "songplay_id", "song_id"))
    assert song_ids == {40: None, 41: "S1", 42: "S2", 43: None}
    assert collect_multiset(stored.read(TIME), "weekday") == {(4,): 3}
    assert (
        dict(collect_tuples(stored.read(KEYED_ARTISTS), "name", "artist_key"))["Reed"]
        > 5
    )
    assert collect_tuples(stored.read(schemas.REJECTED_EVENTS), "event_id") == [(4,)]
    assert collect_tuples(stored.read(schemas.REJECTED_SONGS), "reason") == [
        ("missing song_id",)
    ]

    rerun_df = append_load.append_load(stored, events, records, "monday's")
    assert collect_multiset(rerun_df, "rows_added", "rows_changed") == {(0, 0): 5}


def test_merge_users_is_idempotent(stored, events):
    merged_df = append_load.merge_users(stored, events)
    assert sorted(collect_tuples(merged_df, "first_name", "level", "action")) == [
        ("Ann", "free", "inserted"),
        ("Stored", "free", "updated"),
    ]
    assert collect_multiset(append_load.merge_users(stored, events), "action") == {
        ("unchanged",): 2
    }
    assert collect_multiset(stored.read(USERS)) == collect_multiset(
        merged_df.drop("action")
    )


def test_merge_catalog_is_idempotent(stored, records):
    merged_df = append_load.merge_catalog(stored, records)
    assert sorted(
        collect_tuples(
            merged_df, "title", "song_inserted", "artist_name", "artist_inserted"
        )
    ) == [
        ("Echo", False, "Nova & Co.", False),
        ("Tide", True, "Reed", True),
    ]
    rerun_df = append_load.merge_catalog(stored, records)
    assert collect_multiset(rerun_df, "song_inserted", "artist_inserted") == {
        (False, False): 2
    }


def test_remove_duplicates_drops_surrogate_keys_and_is_idempotent(spark, stored):
    for _ in range(2):
        maintenance.remove_duplicates(stored)
        users_df, artists_df = (
            spark.read.parquet(*stored.folders(table))
            for table in (KEYED_USERS, KEYED_ARTISTS)
        )
        assert collect_tuples(users_df) == [("1", "Stored", None, None, "paid")]
        assert collect_tuples(artists_df) == [("A1", "Nova & Co.", None, None, None)]


def test_rematch_does_not_rewrite_files_of_resolved_plays(stored, events, records):
    fact = songplays.REMATCHABLE_SONGPLAYS
    stored.drop(fact)
    stored.commit(songplays.new_songplays(stored, events))
    resolved_file = collect_tuples(
        stored.read(fact).filter("song_id = 'S1'"), "_metadata.file_path"
    )

    for _ in range(2):
        assert collect_tuples(
            songplays.rematch(stored, records), "event_id", "song_id"
        ) == [(2, "S2")]
    song_ids = collect_tuples(stored.read(fact), "event_id", "song_id")
    assert sorted(song_ids) == [(1, "S1"), (2, "S2"), (3, None)]
    assert (
        collect_tuples(
            stored.read(fact).filter("song_id = 'S1'"), "_metadata.file_path"
        )
        == resolved_file
    )


def test_rematch_after_layout_change_preserves_resolved_plays(spark, stored, records):
    events = make_df(
        spark,
        STAGING_EVENTS,
        [make_play_event(n, location=f"Town {n}") for n in range(12)],
    )
    stored.drop(SONGPLAYS)
    stored.commit(songplays.new_songplays(stored, events))
    maintenance.apply_layout(stored, slices=2)
    songplays.rematch(stored, records)
    assert collect_multiset(stored.read(SONGPLAYS), "song_id") == {("S1",): 12}


@pytest.mark.parametrize("event_ids", [[], [-5, 0, 70], [-(2**63), 0, 2**63 - 1]])
def test_new_plays_get_consecutive_ids_for_any_event_id_range(spark, stored, event_ids):
    events = make_df(
        spark, STAGING_EVENTS, [make_play_event(1) | {"event_id": n} for n in event_ids]
    )
    stored.commit(songplays.new_songplays(stored, events))
    ids = collect_tuples(
        stored.read(songplays.REMATCHABLE_SONGPLAYS), "songplay_id", "event_id"
    )
    assert sorted(ids) == list(enumerate([None, *event_ids], 40))
    assert stored.highest_id(SONGPLAYS) == 40 + len(event_ids)


def test_play_without_last_name_is_quarantined_but_kept_in_fact_table(
    spark, stored, records
):
    events = make_df(
        spark, STAGING_EVENTS, [make_play_event(1, user_id="9", last_name=None)]
    )
    append_load.append_load(stored, events, records, "one")
    assert collect_tuples(stored.read(schemas.REJECTED_EVENTS), "reason") == [
        ("missing last_name",)
    ]
    assert collect_multiset(stored.read(SONGPLAYS), "user_id")[("9",)] == 1


def test_song_index_is_reused_until_catalog_changes(stored, records):
    first_files, second_files = (
        songplays.song_index(stored).spelled_out.inputFiles() for _ in range(2)
    )
    assert first_files == second_files
    append_load.merge_catalog(stored, records)
    assert ("Tide",) in collect_multiset(
        songplays.song_index(stored).spelled_out, "song"
    )


def test_rematch_rewrites_only_month_partitions_with_a_match(spark, stored, records):
    fact = songplays.REMATCHABLE_SONGPLAYS
    unresolved_events = [
        make_play_event(1, song="Unknown", ts=0),
        make_play_event(2, song="Tide", artist="Reed"),
    ]
    stored.commit(
        songplays.new_songplays(
            stored, make_df(spark, STAGING_EVENTS, unresolved_events)
        )
    )
    unmatched_dirs = stored.folders(fact, lambda month: month == -197001)
    assert collect_tuples(songplays.rematch(stored, records), "event_id") == [(2,)]
    assert unmatched_dirs == stored.folders(fact, lambda month: month < 0) != []


def test_maintenance_steps_preserve_data_needed_by_later_steps(
    spark, warehouse, records, tmp_path
):
    fact = songplays.REMATCHABLE_SONGPLAYS
    same_ts_events = [
        make_play_event(1),
        make_play_event(1, song="Tide", artist="Reed"),
        make_play_event(1, song="Unknown"),
    ]
    songs_dir = write_files(tmp_path / "songs", {"a.json": json.dumps(song(1))})
    logs_dir = write_files(tmp_path / "logs", {"a.json": to_log_text(same_ts_events)})
    load_exact(songs_dir, logs_dir, warehouse)
    loaded_rows = collect_multiset(
        warehouse.read(fact), "songplay_id", "event_id", "song"
    )
    append_load.append_load(
        warehouse, warehouse.read(STAGING_EVENTS), records.limit(0), "again"
    )

    for _ in range(2):
        maintenance.maintain_fact_table(warehouse, records, slices=2)
        assert (
            collect_multiset(warehouse.read(fact), "songplay_id", "event_id", "song")
            == loaded_rows
        )
        song_ids = dict(collect_tuples(warehouse.read(fact), "song", "song_id"))
        assert song_ids == {"Echo": "S1", "Tide": "S2", "Unknown": None}
        assert all("/slice=" in folder for folder in warehouse.folders(fact))


def test_append_delivery_is_idempotent(warehouse, events, tmp_path):
    warehouse.commit(overwrite(STAGING_EVENTS, events))
    (existing_dir,) = warehouse.folders(STAGING_EVENTS)
    # The truncated line is synthetic test data.
    files = {
        "logs/day-1": to_log_text([make_play_event(8)]),
        "logs/day-2": to_log_text([make_play_event(9)]) + "{",
        "s/1": "{}",
    }
    source_dir = write_files(tmp_path / "store", files)
    prefixes = ("logs/day-2", "s/")
    for _ in range(2):
        staging.append_delivery(
            warehouse, source_dir, source_dir, "day 2", None, *prefixes
        )
    appended_df = warehouse.read(STAGING_EVENTS).filter("event_id > 5")
    assert collect_tuples(appended_df, "item_in_session") == [(9,)]
    assert warehouse.folders(STAGING_EVENTS)[0] == existing_dir
    assert collect_tuples(warehouse.read(schemas.STAGED_SONG_FILES), "path") == [
        ("s/1",)
    ]
    assert collect_tuples(warehouse.read(schemas.REJECTED_LOG_LINES), "path") == [
        ("logs/day-2",)
    ]


def test_repair_dimensions_inserts_known_rows_without_placeholders(
    spark, stored, events, records
):
    orphans = [
        {"start_time": 1, "user_id": "2", "song_id": "S2", "artist_id": "A2"},
        {"start_time": 1, "user_id": "1", "song_id": "S9"},
    ]
    stored.commit(overwrite(SONGPLAYS, make_df(spark, SONGPLAYS, orphans)))
    report_df, rerun_df = (
        maintenance.repair_dimensions(stored, events, records) for _ in range(2)
    )
    assert sorted(
        key for _, key, repaired in collect_tuples(report_df) if repaired
    ) == ["1", "2", "A2", "S2"]
    assert collect_tuples(rerun_df) == [("songs", "S9", False)]

    assert collect_tuples(stored.read(TIME)) == [(1, 0, 1, 1, 1, 1970, 4)]
    assert sorted(collect_tuples(stored.read(SONGS), "title")) == [("Echo",), ("Tide",)]
    assert max(collect_tuples(stored.read(KEYED_USERS)))[1:] == (
        "2",
        "Ann",
        "Lee",
        "F",
        "free",
    )
    assert max(collect_tuples(stored.read(KEYED_ARTISTS)))[1:3] == ("A2", "Reed")


def test_backfill_writes_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    day_ms = 86_400_000
    on_time_events = [
        make_play_event(1, ts=0),
        make_play_event(2, ts=day_ms),
        make_play_event(3, ts=None),
    ]
    late_events = [make_play_event(4, ts=day_ms + 1), make_play_event(5, ts=-1)]

    def get_first_day_mtimes():
        return {
            f: f.stat().st_mtime_ns
            for f in tmp_path.glob("events/event_date=1970-01-01/*")
        }

    archive.add_to_archive(
        make_df(spark, schemas.DELIVERED_EVENTS, on_time_events), str(tmp_path)
    )
    mtimes_before = get_first_day_mtimes()
    for batch in (late_events, late_events + on_time_events):
        archive.add_to_archive(
            make_df(spark, schemas.DELIVERED_EVENTS, batch), str(tmp_path)
        )

    assert mtimes_before and get_first_day_mtimes() == mtimes_before
    archived = collect_tuples(
        archive.read_archive(spark, str(tmp_path)), "event_id", "event_date"
    )
    assert [(n, str(date)) for n, date in sorted(archived)] == [
        (1, "1970-01-01"),
        (2, "1970-01-02"),
        (4, "1970-01-02"),
        (5, "1969-12-31"),
    ]
    assert collect_tuples(
        archive.read_quarantine(spark, str(tmp_path)), "event_id"
    ) == [(3,)]


def test_events_with_extreme_timestamps_are_archived_once(spark, tmp_path):
    events = make_df(
        spark,
        schemas.DELIVERED_EVENTS,
        [make_play_event(1, ts=-6 * 10**13), make_play_event(2, ts=10**15)],
    )
    for _ in range(2):
        archive.add_to_archive(events, str(tmp_path))
    assert collect_multiset(archive.read_archive(spark, str(tmp_path)), "event_id") == {
        (1,): 1,
        (2,): 1,
    }


def test_layout_partitions_by_location_and_sorts_by_level(spark, data_dir):
    layout_df = queries.songplays_layout_write(spark, data_dir)
    assert collect_multiset(layout_df, *SONGPLAYS.columns) == collect_multiset(
        read_table(spark, data_dir, SONGPLAYS)
    )

    for column in ("location", "file_name"):
        assert len(collect_multiset(layout_df, column, "slice_id")) == len(
            collect_multiset(layout_df, column)
        )
    levels_by_file = defaultdict(list)
    for file_name, _, level in sorted(
        collect_tuples(layout_df, "file_name", "row_in_file", "level")
    ):
        levels_by_file[file_name].append((level is not None, level))
    assert all(levels == sorted(levels) for levels in levels_by_file.values())


def test_layout_splits_skewed_slice_and_sorts_dimensions(spark, awkward_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    warehouse = create_working_copy(spark, awkward_dir, *STAR)
    maintenance.apply_layout(warehouse)

    hot_key_df = maintenance.describe_fact_layout(warehouse).filter("location = 'Oslo'")
    assert len(collect_multiset(hot_key_df, "file_name")) > 2
    for table in schemas.DIMENSIONS:
        assert collect_multiset(warehouse.read(table)) == collect_multiset(
            read_table(spark, awkward_dir, table)
        )
        files = list(Path(*warehouse.folders(table)).glob("*.parquet"))
        keys_per_file = [
            pq.read_table(file).column(*table.key).to_pylist() for file in files
        ]
        assert files and all(keys == sorted(keys) for keys in keys_per_file)


@pytest.mark.parametrize(
    ("most_hashes", "compared", "joined"), [(1, 2, 1), (0, 13, 12)]
)
def test_maintenance_prefilters_plays_before_deduplication_and_join(
    spark, stored, records, monkeypatch, most_hashes, compared, joined
):
    fact = songplays.REMATCHABLE_SONGPLAYS
    new_song_event = make_play_event(11, song="Tide", artist="Reed", level=None)
    unmatched_events = [make_play_event(n, song="Unknown") for n in range(10)]
    events = [
        *unmatched_events,
        make_play_event(10),
        new_song_event,
        new_song_event | {"event_id": 12},
    ]
    stored.drop(fact)
    stored.commit(
        songplays.new_songplays(stored, make_df(spark, STAGING_EVENTS, events))
    )

    monkeypatch.setattr("playmart.operators.joins.MAX_BROADCAST_HASHES", most_hashes)
    dedup_input_counts = spy_input_row_counts(monkeypatch, maintenance, "keep_first")
    join_input_counts = spy_input_row_counts(monkeypatch, songplays, "lookup_join")
    maintenance.maintain_fact_table(stored, records, slices=2)

    assert (max(dedup_input_counts), max(join_input_counts)) == (compared, joined)
    song_ids = sorted(collect_tuples(stored.read(fact), "event_id", "song_id"))
    assert song_ids == list(enumerate([*[None] * 10, "S1", "S2"]))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != "16m"


def test_rematch_preserves_fact_table_layout(spark, stored, records):
    layout_fields = [
        {"location": f"Town {n % 5}", "level": ("paid", "free")[n % 2]}
        for n in range(30)
    ]
    new_song_fields = {"song": "Tide", "artist": "Reed"}
    events = [
        make_play_event(n, **fields, **({} if n % 3 else new_song_fields))
        for n, fields in enumerate(layout_fields)
    ]
    stored.drop(SONGPLAYS)
    stored.commit(
        songplays.new_songplays(stored, make_df(spark, STAGING_EVENTS, events))
    )
    maintenance.maintain_fact_table(stored, records, slices=2)

    layout_df = maintenance.describe_fact_layout(stored)
    assert collect_multiset(layout_df, "song_id") == {("S1",): 20, ("S2",): 10}
    assert len(collect_multiset(layout_df, "location", "slice_id")) == 5
    rows_in_file_order = sorted(
        collect_tuples(layout_df, "file_name", "row_in_file", "level")
    )
    levels = [(file_name, level) for file_name, _, level in rows_in_file_order]
    assert levels == sorted(levels)


def test_large_song_index_is_joined_only_to_candidate_plays(spark, stored, monkeypatch):
    unmatched_events = [
        make_play_event(1, song="Unknown"),
        make_play_event(2, artist="Reed"),
        make_play_event(3, song=None),
    ]
    monkeypatch.setattr(songplays, "SMALL_INDEX_ROWS", 0)
    resolve_input_counts = spy_input_row_counts(monkeypatch, songplays.facts, "resolve")
    change = songplays.new_songplays(
        stored, make_df(spark, STAGING_EVENTS, [make_play_event(1), *unmatched_events])
    )
    result_df = change.rows.selectExpr(
        "songplay_id", "event_id", "song_id", "start_time = ts", "artist"
    )
    assert resolve_input_counts == [2]
    assert sorted(result_df.collect()) == [
        (41, 1, "S1", True, "Nova"),
        (42, 1, None, True, "Nova"),
        (43, 2, None, True, "Reed"),
        (44, 3, None, True, "Nova"),
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "_slice" in line for line in plan.splitlines()
    )
