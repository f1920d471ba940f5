import numpy as np
import pytest

from playmart.filesystem import unique_name
from playmart.model import query_tables
from playmart.model.queries import song_listeners
from playmart.plans import export_load
from playmart.schemas import EXPORT_FIELDS, REJECTED_CSV_RECORDS, source_name
from playmart.sinks.database import Database
from tests.support import make_play_event, collect_tuples, write_files


def to_csv_text(*events):
    lines = [map(source_name, EXPORT_FIELDS)]
    lines += [[str(event.get(name, "")) for name in EXPORT_FIELDS] for event in events]
    return "".join(",".join(line) + "\r\n" for line in lines)


@pytest.fixture
def source(tmp_path):
    corrected_event = make_play_event(
        2, item_in_session="02", length="495.3073", first_name="Anna"
    )
    # The malformed length and the truncated record are synthetic test data.
    files = {
        "a.csv": to_csv_text(
            make_play_event(10, song="Tide"),
            make_play_event(2, length="1.5"),
            make_play_event(2, length="2.5"),
            make_play_event(3, artist=""),
            make_play_event(9, song="Reed", length='"245,3"'),
        ),
        "resent/a.csv": to_csv_text(corrected_event) + "Nova,Logged",
    }
    return write_files(tmp_path / "export", files)


def test_event_file_keeps_plays_and_quarantines_short_records(
    source, warehouse, tmp_path
):
    assert export_load.build_event_file(source, str(tmp_path / "plays"), warehouse) == 5
    assert collect_tuples(warehouse.read(REJECTED_CSV_RECORDS)) == [
        ("resent/a.csv", "short_record", "Nova,Logged", 2)
    ]


def test_query_tables_serve_lookups_and_can_be_dropped(spark, source, tmp_path):
    database = Database(spark, f"d{unique_name()}")
    for run in ("first", "second"):
        export_load.load_query_tables(source, str(tmp_path / run), database)

    played_song = query_tables.get_song_by_session_item(
        database.table("songs_per_session"), 10, 2
    )
    assert collect_tuples(played_song) == [("Nova", "Echo", np.float32(495.3073))]
    playlist = query_tables.get_session_playlist(
        database.table("user_songs_per_session"), 1, 10
    )
    assert collect_tuples(playlist, "item_in_session", "song") == [
        (2, "Echo"),
        (9, "Reed"),
        (10, "Tide"),
    ]
    listeners = query_tables.get_song_listeners(
        database.table("users_per_song"), "Echo"
    )
    assert collect_tuples(listeners) == [(1, "Anna", "Lee")]
    assert collect_tuples(
        song_listeners(spark, f"db:{database.name}", "Echo")
    ) == collect_tuples(listeners)
    assert collect_tuples(
        database.table("rejected_export_rows"), "origin", "reason"
    ) == [('{"path":"a.csv","position":5}', "unusable length")]

    export_load.drop_query_tables(database)
    assert not {table.name for table in query_tables.QUERY_TABLES} & set(
        database.table_names()
    )
