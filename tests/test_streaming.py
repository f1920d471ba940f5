"""Streaming tests that stop after each micro-batch and replay it to simulate crash recovery."""

import json
import os
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playmart import schemas
from playmart.model import dimensions, query_tables
from playmart.plans.songplays import REMATCHABLE_SONGPLAYS
from playmart.schemas import (
    ARTISTS,
    DELIVERED_EVENTS,
    SONGS,
    STAGING_EVENTS,
    TIME,
    USERS,
)
from playmart.sinks.changes import overwrite
from playmart.sinks.warehouse import Warehouse
from playmart.sources.tables import read_table, stream_table
from playmart.streaming import activity, ingest, star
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

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


def simulate_crash_after_last_batch(warehouse):
    """Delete the latest checkpoint commit file so that Spark replays the batch on restart."""
    (commits_dir,) = Path(warehouse.root).glob("_checkpoints/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run_batches(job, table, *batches):
        input_dir = str(tmp_path / "inbox")
        for batch in batches:
            batch_df = (
                make_df(spark, table, batch) if isinstance(batch, list) else batch
            )
            batch_df.coalesce(1).write.parquet(input_dir, mode="append")
            job(stream_table(spark, input_dir, table), warehouse).awaitTermination()
            simulate_crash_after_last_batch(warehouse)

    return run_batches


def test_each_log_file_is_ingested_once(warehouse, tmp_path):
    # The blank line and the truncated line are synthetic.
    file_batches = [
        {
            "2024/b.json": to_log_text(
                [make_play_event(1), make_play_event(2, page="Home")]
            )
            + ' \n{"ts": 1\n'
        },
        {
            "2024/11/a.json": to_log_text([make_play_event(3)]),
            "2024/11/a.json.tmp": to_log_text([make_play_event(3)]),
        },
    ]
    for files in file_batches:
        ingest.ingest_log_files(
            write_files(tmp_path / "logs", files), warehouse
        ).awaitTermination()
        simulate_crash_after_last_batch(warehouse)

    assert sorted(collect_tuples(warehouse.read(ingest.FILE_LEDGER))) == [
        ("2024/11/a.json", 1, 0, 0, 1, 1),
        ("2024/b.json", 4, 1, 1, 2, 1),
    ]
    ingested_df = warehouse.read(ingest.INGESTED_EVENTS)
    assert sorted(collect_tuples(ingested_df, "item_in_session")) == [(1,), (2,), (3,)]
    assert collect_tuples(warehouse.read(schemas.REJECTED_LOG_LINES), "raw_text") == [
        ('{"ts": 1',)
    ]


def test_late_file_with_old_modification_time_is_ingested(warehouse, tmp_path):
    input_dir = write_files(
        tmp_path / "logs", {"new.json": to_log_text([make_play_event(1)])}
    )
    ingest.ingest_log_files(input_dir, warehouse).awaitTermination()
    write_files(Path(input_dir), {"old.json": to_log_text([make_play_event(2)])})
    os.utime(f"{input_dir}/old.json", (10**9, 10**9))
    ingest.ingest_log_files(input_dir, warehouse).awaitTermination()
    assert warehouse.read(ingest.FILE_LEDGER).count() == 2


def test_plays_are_loaded_once_and_existing_user_names_are_preserved(
    spark, warehouse, deliver
):
    warehouse.commit(
        overwrite(
            SONGS, make_df(spark, SONGS, [song(0), song(0), song(0, song_id="S9")])
        ),
        overwrite(
            ARTISTS, make_df(spark, ARTISTS, [{"artist_id": "A1", "name": "Nova"}] * 2)
        ),
        overwrite(
            USERS, make_df(spark, USERS, [{"user_id": "2", "first_name": "Stored"}])
        ),
    )
    deliver(
        star.load_plays,
        STAGING_EVENTS,
        [
            make_play_event(1, ts=50, level="paid"),
            make_play_event(2, user_id="2", song="Unknown"),
        ],
        [make_play_event(3, ts=10, first_name="Earlier"), make_play_event(4, ts=None)],
    )
    songplays_df = warehouse.read(REMATCHABLE_SONGPLAYS)
    assert sorted(collect_tuples(songplays_df, "event_id", "song_id")) == [
        (1, "S1"),
        (2, None),
        (3, "S1"),
    ]
    assert (
        len(collect_multiset(songplays_df, "songplay_id"))
        == warehouse.read(TIME).count()
        == 3
    )
    assert sorted(collect_tuples(warehouse.read(USERS), "first_name", "level")) == [
        ("Earlier", "paid"),
        ("Stored", "free"),
    ]
    assert collect_tuples(warehouse.read(schemas.REJECTED_EVENTS), "event_id") == [(4,)]


def test_streamed_plays_do_not_reuse_existing_songplay_ids(spark, warehouse, deliver):
    fact_table = schemas.SONGPLAYS
    warehouse.commit(
        overwrite(
            fact_table,
            make_df(spark, fact_table, [{"songplay_id": 1}, {"songplay_id": 3}]),
        )
    )
    deliver(
        star.load_plays,
        STAGING_EVENTS,
        [make_play_event(3), make_play_event(4)],
        [make_play_event(1), make_play_event(2)],
    )
    assert (
        list(collect_multiset(warehouse.read(fact_table), "songplay_id").values())
        == [1] * 6
    )


def test_raw_files_are_loaded_into_star_schema_incrementally(warehouse, tmp_path):
    tide_song = song(2, song_id="S2", title="Tide")
    # The two truncated records are synthetic.
    daily_batches = [
        (
            {"A/1.json": json.dumps(song(1))},
            {
                "1.json": to_log_text(
                    [make_play_event(1), make_play_event(2, song="Tide")]
                )
            },
        ),
        (
            {
                "A/0.json": json.dumps(song(1, year=1)),
                "B/2.json": json.dumps(tide_song),
                "3.json": "{",
            },
            {
                "2.json": to_log_text([make_play_event(3, song="Tide", level="paid")])
                + "{"
            },
        ),
    ]
    for song_files, log_files in daily_batches:
        star.load_song_files(
            write_files(tmp_path / "songs", song_files), warehouse
        ).awaitTermination()
        star.load_log_files(
            write_files(tmp_path / "logs", log_files), warehouse
        ).awaitTermination()

    sorted_songplays = sorted(
        collect_tuples(warehouse.read(schemas.SONGPLAYS), "songplay_id", "song_id")
    )
    assert [song_id for _, song_id in sorted_songplays] == ["S1", None, "S2"]
    assert sorted(collect_tuples(warehouse.read(SONGS), "song_id", "year")) == [
        ("S1", 1),
        ("S2", 2001),
    ]
    assert collect_tuples(warehouse.read(USERS), "level") == [("paid",)]
    assert collect_tuples(warehouse.read(schemas.REJECTED_SONG_FILES), "path") == [
        ("3.json",)
    ]
    assert collect_tuples(warehouse.read(schemas.REJECTED_LOG_LINES), "path") == [
        ("2.json",)
    ]


def test_streamed_catalog_is_independent_of_file_batching(spark, tmp_path):
    paths = ["c.json", "A/_a.json", "b.json"]
    song_files = {
        path: json.dumps(song(1, title=path, artist_name=path)) for path in paths
    }
    for scenario, batches in {
        "at once": [paths],
        "one by one": [[path] for path in paths],
    }.items():
        warehouse = Warehouse(spark, str(tmp_path / scenario / "star"))
        for batch in batches:
            input_dir = write_files(
                tmp_path / scenario / "inbox",
                {path: song_files[path] for path in batch},
            )
            star.load_song_files(input_dir, warehouse).awaitTermination()
        assert collect_tuples(warehouse.read(SONGS), "title") == [("A/_a.json",)]
        assert collect_tuples(warehouse.read(ARTISTS), "name") == [("A/_a.json",)]


def test_files_with_hidden_names_are_ingested_once(warehouse, tmp_path):
    paths = ["A/_b.json", "A/a.json", "_late/c.json"]
    for path in paths:
        input_dir = write_files(
            tmp_path / "logs",
            {path: to_log_text([make_play_event(1), make_play_event(2)])},
        )
        ingest.ingest_log_files(input_dir, warehouse).awaitTermination()
    ledger_df = warehouse.read(ingest.FILE_LEDGER)
    assert sorted(collect_tuples(ledger_df, "path", "plays")) == [
        (path, 2) for path in paths
    ]
    with pytest.raises(ValueError):
        ingest.ingest_log_files(str(tmp_path / "packed.parquet"), warehouse)


def split_into_range_batches(df):
    """Split by the first column into three consecutive ranges, with an empty batch after the first."""
    split_col = df[df.columns[0]]
    low, high = df.approxQuantile(df.columns[0], [0.3, 0.7], 0)
    conditions = [
        split_col < low,
        split_col < 0,
        split_col.between(low, high),
        split_col > high,
    ]
    return [df.filter(condition) for condition in conditions]


def test_streamed_users_match_batch_result_with_out_of_order_input(
    spark, awkward_dir, warehouse, deliver
):
    events_df = read_table(spark, awkward_dir, STAGING_EVENTS)
    deliver(
        star.load_users, STAGING_EVENTS, *reversed(split_into_range_batches(events_df))
    )
    assert collect_multiset(warehouse.read(USERS)) == collect_multiset(
        dimensions.build_users_from_plays(events_df)
    )


def test_streamed_catalog_matches_batch_result(spark, awkward_dir, warehouse, deliver):
    songs_df = read_table(spark, awkward_dir, schemas.STAGING_SONGS)
    deliver(
        star.load_catalog, schemas.STAGING_SONGS, *split_into_range_batches(songs_df)
    )
    assert collect_multiset(warehouse.read(SONGS)) == collect_multiset(
        dimensions.get_first_song_records(songs_df)
    )
    assert collect_multiset(warehouse.read(ARTISTS)) == collect_multiset(
        dimensions.get_first_artist_records(songs_df)
    )


def test_streamed_query_tables_match_batch_result(
    spark, awkward_dir, warehouse, deliver
):
    export_df = read_table(spark, awkward_dir, schemas.EVENT_EXPORT)
    deliver(
        star.load_query_tables,
        schemas.EVENT_EXPORT,
        *split_into_range_batches(export_df),
    )
    for table in query_tables.QUERY_TABLES:
        assert collect_multiset(warehouse.read(table)) == collect_multiset(
            query_tables.build_query_table(export_df, table)
        )


def test_duplicates_are_removed_regardless_of_lateness(warehouse, deliver):
    def make_duplicate(event_id, original):
        return original | {"event_id": event_id}

    old_event = make_play_event(1, ts=0)
    null_ts_event = make_play_event(2, ts=None)
    deliver(
        ingest.deduplicate_events,
        STAGING_EVENTS,
        [old_event, null_ts_event, make_duplicate(3, old_event)],
        [make_play_event(4, ts=400 * DAY)],
        [
            make_duplicate(5, old_event),
            make_duplicate(6, null_ts_event),
            make_duplicate(7, old_event | {"level": None}),
        ],
    )
    deduplicated_df = warehouse.read(ingest.UNIQUE_EVENTS)
    assert sorted(collect_tuples(deduplicated_df, "event_id")) == [
        (1,),
        (2,),
        (4,),
        (7,),
    ]


def test_hourly_counts_include_late_plays_and_quarantine_those_past_cutoff(
    warehouse, deliver
):
    deliver(
        activity.count_hourly_plays,
        DELIVERED_EVENTS,
        [
            make_play_event(1, ts=0, file_date=date(1970, 1, 1)),
            make_play_event(2, ts=DAY, file_date=date(1970, 1, 2)),
        ],
        [make_play_event(3, ts=HOUR - 1, file_date=date(1970, 1, 3), length=None)],
        [make_play_event(4, ts=5, file_date=date(1970, 1, 4))],
    )
    assert sorted(collect_tuples(warehouse.read(activity.HOURLY_PLAYS))) == [
        (0, None, "free", 2, Decimal("200.5")),
        (DAY, None, "free", 1, Decimal("200.5")),
    ]
    assert collect_tuples(warehouse.read(activity.LATE_PLAYS), "event_id") == [(4,)]


def test_late_play_merges_two_sessions_across_midnight(warehouse, deliver):
    evening_ts = DAY - 10 * MINUTE
    night_ts = DAY + 50 * MINUTE
    deliver(
        activity.track_listening_spells,
        STAGING_EVENTS,
        [
            make_play_event(1, ts=evening_ts),
            make_play_event(2, ts=night_ts),
            make_play_event(3, ts=night_ts + 30 * MINUTE + 1),
        ],
        [make_play_event(4, ts=9 * DAY), make_play_event(5, ts=9 * DAY, user_id="")],
        [make_play_event(6, page="Home")],
        [make_play_event(7, ts=DAY + 20 * MINUTE)],
    )
    sessions_df = warehouse.read(activity.LISTENING_SESSIONS)
    assert sorted(collect_tuples(sessions_df, "start_ts", "end_ts", "plays")) == [
        (evening_ts, night_ts, 3),
        (night_ts + 30 * MINUTE + 1, night_ts + 30 * MINUTE + 1, 1),
        (9 * DAY, 9 * DAY, 1),
    ]


def test_late_play_updates_multi_day_session_without_rewriting_later_partitions(
    warehouse, deliver
):
    table = activity.LISTENING_SESSIONS
    job = activity.track_listening_spells
    multi_day_plays = [make_play_event(n, ts=n * 30 * MINUTE) for n in range(200)]
    deliver(job, STAGING_EVENTS, [*multi_day_plays, make_play_event(200, ts=9 * DAY)])
    later_day_folders = warehouse.folders(table, lambda day: day == 9)
    deliver(job, STAGING_EVENTS, [make_play_event(201, ts=DAY + 1)])
    assert (
        later_day_folders
        and warehouse.folders(table, lambda day: day == 9) == later_day_folders
    )
    assert sorted(collect_tuples(warehouse.read(table), "start_ts", "plays")) == [
        (0, 201),
        (9 * DAY, 1),
    ]


def test_late_play_does_not_rewrite_other_users_sessions(spark, warehouse, deliver):
    table = activity.LISTENING_SESSIONS
    job = activity.track_listening_spells
    deliver(
        job,
        STAGING_EVENTS,
        [make_play_event(n, ts=0, user_id=str(n)) for n in range(50)],
    )
    folders_before = warehouse.folders(table)
    deliver(job, STAGING_EVENTS, [make_play_event(50, ts=MINUTE, user_id="7")])
    written_df = spark.read.parquet(
        *set(warehouse.folders(table)).difference(folders_before)
    )
    assert sorted(collect_tuples(written_df, "user_id", "end_ts", "plays")) == [
        ("7", 0, 0),
        ("7", MINUTE, 2),
    ]
    assert warehouse.read(table).count() == 50


def test_duplicates_are_detected_using_only_stored_digests(warehouse, deliver):
    deliver(ingest.deduplicate_events, STAGING_EVENTS, [make_play_event(1)])
    (folder,) = map(Path, warehouse.folders(ingest.UNIQUE_EVENTS))
    for file in folder.glob("*.parquet"):
        pq.write_table(pq.ParquetFile(file).read(["event_id", "digest"]), file)
        file.with_name(f".{file.name}.crc").unlink()
    deliver(
        ingest.deduplicate_events,
        STAGING_EVENTS,
        [make_play_event(1) | {"event_id": 2}, make_play_event(3)],
    )
    assert sorted(collect_tuples(warehouse.read(ingest.UNIQUE_EVENTS), "event_id")) == [
        (1,),
        (3,),
    ]


def test_checkpoint_out_of_sync_with_warehouse_raises(warehouse, deliver):
    warehouse.commit(progress={"stream/listening_spells": 5})
    with pytest.raises(StreamingQueryException, match="holds 5 batches"):
        deliver(activity.track_listening_spells, STAGING_EVENTS, [make_play_event(1)])


@pytest.mark.parametrize(
    ("changes", "compared"),
    [
        ({}, [1, 1]),
        ({"playmart.operators.joins.MAX_BROADCAST_HASHES": 0}, [9, 2]),
        (
            {
                "playmart.streaming.ingest._prefix": lambda digest: F.length(
                    digest
                ).cast("bigint")
            },
            [9, 2],
        ),
    ],
    ids=["few repeats", "too many to broadcast", "all prefixes equal"],
)
def test_only_candidate_duplicates_are_compared_in_full(
    warehouse, deliver, monkeypatch, changes, compared
):
    for target, value in changes.items():
        monkeypatch.setattr(target, value)
    row_counts = spy_input_row_counts(monkeypatch, ingest, "unknown_to")
    events = [make_play_event(n, registration=0.0) for n in range(9)]
    deliver(
        ingest.deduplicate_events,
        STAGING_EVENTS,
        [*events, events[0] | {"event_id": 9, "registration": -0.0}],
        [events[1] | {"event_id": 10}, make_play_event(11)],
    )
    assert row_counts == compared
    assert collect_multiset(warehouse.read(ingest.UNIQUE_EVENTS), "event_id") == {
        (n,): 1 for n in [*range(9), 11]
    }
