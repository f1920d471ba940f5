from contextlib import nullcontext
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playmart.filesystem import write_text_atomically, unique_name
from playmart.plans.maintenance import compact, reset_warehouse
from playmart.schemas import KEYED_USERS, USERS, WAREHOUSE_TABLES, Partitioning, Table
from playmart.scratch import scratch_folder
from playmart.sinks.changes import append, overwrite, build_partition_filter, upsert
from playmart.sinks.database import Database
from playmart.sinks.warehouse import ConcurrentChangeError, Warehouse
from tests.support import collect_multiset, make_df, collect_tuples

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))
COPIES_TABLE = replace(NOTES_TABLE, name="copies")
PARTITIONED_NOTES_TABLE = replace(
    NOTES_TABLE, partition_by=Partitioning("tens", "id div 10")
)


@pytest.fixture
def notes(spark):
    return lambda text, *ids: spark.createDataFrame(
        [(n, text) for n in ids], NOTES_TABLE.ddl
    )


def test_unwritten_table_is_empty(warehouse):
    assert warehouse.read(NOTES_TABLE).dtypes == list(NOTES_TABLE.columns.items())
    assert warehouse.read(NOTES_TABLE).isEmpty()


def test_overwriting_table_from_itself_preserves_reader_snapshot(warehouse, notes):
    warehouse.commit(append(NOTES_TABLE, notes("a", 1)))
    warehouse.commit(append(NOTES_TABLE, notes("b", 2)))
    snapshot_df = warehouse.read(NOTES_TABLE)
    warehouse.commit(
        overwrite(NOTES_TABLE, snapshot_df.withColumn("text", F.upper("text")))
    )
    assert dict(collect_tuples(warehouse.read(NOTES_TABLE))) == {1: "A", 2: "B"}
    assert dict(collect_tuples(snapshot_df)) == {1: "a", 2: "b"}
    assert len(warehouse.obsolete_folders()) == 2
    assert not set(warehouse.obsolete_folders()) & set(warehouse.folders(NOTES_TABLE))


def test_failed_write_commits_nothing(warehouse, notes):
    warehouse.commit(append(NOTES_TABLE, notes("a", 1)))
    failing_append = append(
        COPIES_TABLE, notes("b", 2).withColumn("text", F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.commit(
            overwrite(NOTES_TABLE, notes("b", 2)), failing_append, progress={"j": 1}
        )
    assert collect_tuples(warehouse.read(NOTES_TABLE)) == [(1, "a")]
    assert warehouse.progress("j") == 0


@pytest.mark.parametrize(
    "their_table", [NOTES_TABLE, COPIES_TABLE], ids=["same table", "other table"]
)
def test_concurrent_commit_is_never_lost(spark, warehouse, notes, their_table):
    def write_with_concurrent_commit(session, writes):
        results = [write() for write in writes]
        patch.undo()
        Warehouse(spark, warehouse.root).commit(append(their_table, notes("theirs", 1)))
        return results

    expectation = (
        pytest.raises(ConcurrentChangeError)
        if their_table is NOTES_TABLE
        else nullcontext()
    )
    with pytest.MonkeyPatch.context() as patch, expectation:
        patch.setattr(
            "playmart.sinks.warehouse.side_by_side", write_with_concurrent_commit
        )
        warehouse.commit(overwrite(NOTES_TABLE, notes("ours", 2)))
        assert collect_tuples(warehouse.read(NOTES_TABLE)) == [(2, "ours")]
    assert collect_tuples(warehouse.read(their_table)) == [(1, "theirs")]


def test_compaction_merges_files_and_preserves_rows(warehouse, notes):
    for n in range(3):
        warehouse.commit(
            append(COPIES_TABLE, notes("a", n, 9)),
            upsert(NOTES_TABLE, notes(str(n), n, 9)),
        )
    rows_before = [
        collect_multiset(warehouse.read(table)) for table in (NOTES_TABLE, COPIES_TABLE)
    ]
    compact(warehouse, NOTES_TABLE, COPIES_TABLE)
    assert [
        collect_multiset(warehouse.read(table)) for table in (NOTES_TABLE, COPIES_TABLE)
    ] == rows_before
    assert [
        len(warehouse.read(table).inputFiles()) for table in (NOTES_TABLE, COPIES_TABLE)
    ] == [1, 1]


def test_compaction_skips_already_compact_partitions(warehouse, notes):
    warehouse.commit(append(PARTITIONED_NOTES_TABLE, notes("a", 1, 11)))
    warehouse.commit(append(PARTITIONED_NOTES_TABLE, notes("b", 12)))
    compact_folder, *_ = warehouse.folders(PARTITIONED_NOTES_TABLE)
    compact(warehouse, PARTITIONED_NOTES_TABLE)
    assert warehouse.partitions(PARTITIONED_NOTES_TABLE) == {
        0: 1,
        1: 1,
    } and compact_folder in warehouse.folders(PARTITIONED_NOTES_TABLE)
    assert sorted(collect_tuples(warehouse.read(PARTITIONED_NOTES_TABLE))) == [
        (1, "a"),
        (11, "a"),
        (12, "b"),
    ]


def test_atomic_write_does_not_overwrite_existing_file(spark, tmp_path):
    write_text_atomically(spark, str(tmp_path / "record"), "first")
    with pytest.raises(FileExistsError):
        write_text_atomically(spark, str(tmp_path / "record"), "second")
    assert (tmp_path / "record").read_text() == "first"


def test_overwrite_replaces_only_selected_partitions(warehouse, notes):
    table = PARTITIONED_NOTES_TABLE
    warehouse.commit(append(table, notes("old", 1, 2, 11, -11, None)))
    folders_before = set(warehouse.folders(table))
    new_df = notes("new", 3, None)
    warehouse.commit(overwrite(table, new_df, build_partition_filter(table, new_df)))
    assert dict(collect_tuples(warehouse.read(table))) == {
        3: "new",
        None: "new",
        11: "old",
        -11: "old",
    }
    assert len(folders_before & set(warehouse.folders(table))) == 2


def test_upserts_supersede_older_rows_and_are_compacted_at_layer_limit(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr("playmart.sinks.warehouse.MAX_UPSERT_LAYERS", 3)
    expected = {}
    for n, text in enumerate(["a", "b", None, "d", "e"]):
        warehouse.commit(upsert(NOTES_TABLE, notes(text, n, n + 1)))
        expected |= {n: text, n + 1: text}
        assert sorted(collect_tuples(warehouse.read(NOTES_TABLE))) == sorted(
            expected.items()
        )
        assert len(warehouse.folders(NOTES_TABLE)) <= 3


def test_small_upserts_are_compacted_without_rewriting_large_base_layer(
    spark, warehouse, notes, monkeypatch
):
    monkeypatch.setattr("playmart.sinks.warehouse.MAX_UPSERT_LAYERS", 3)
    large_df = (
        spark.range(20_000)
        .selectExpr("id", "sha1(string(id))")
        .toDF(*NOTES_TABLE.columns)
    )
    warehouse.commit(append(NOTES_TABLE, large_df))
    (base_folder,) = warehouse.folders(NOTES_TABLE)
    for n, text in enumerate("abcde"):
        warehouse.commit(upsert(NOTES_TABLE, notes(text, n, n + 1)))
        assert (
            warehouse.folders(NOTES_TABLE)[0] == base_folder
            and len(warehouse.folders(NOTES_TABLE)) <= 3
        )
    stored_rows = sorted(collect_tuples(warehouse.read(NOTES_TABLE)))
    assert len(stored_rows) == 20_000 and stored_rows[:6] == list(enumerate("abcdee"))


@pytest.mark.parametrize(
    "table", [NOTES_TABLE, replace(PARTITIONED_NOTES_TABLE, sort_by=("id",))]
)
def test_small_appends_are_compacted_together_and_preserve_all_columns(
    spark, warehouse, notes, monkeypatch, table
):
    monkeypatch.setattr("playmart.sinks.warehouse.MAX_APPENDED_FOLDERS", 3)
    extended_table = table.with_columns(author="string")
    large_df = (
        spark.range(20_000)
        .selectExpr("0", "sha1(string(id))")
        .toDF(*NOTES_TABLE.columns)
    )
    warehouse.commit(append(table, large_df))
    (base_folder,) = warehouse.folders(table)
    warehouse.commit(
        append(extended_table, notes("signed", 1).withColumn("author", F.lit("me")))
    )
    for _ in range(5):
        warehouse.commit(append(table, notes("again", 2, None)))
    assert base_folder in warehouse.folders(table)
    assert len(warehouse.folders(table)) <= (6 if table.partition_by else 3)
    appended_rows = collect_multiset(
        warehouse.read(extended_table).filter("id IS DISTINCT FROM 0")
    )
    assert appended_rows == {
        (1, "signed", "me"): 1,
        (2, "again", None): 5,
        (None, "again", None): 5,
    }
    if table.partition_by:
        assert warehouse.read(table, lambda partition: partition is None).count() == 5


def test_compaction_keeps_rejected_rows_separate_from_valid_rows(
    warehouse, notes, monkeypatch
):
    monkeypatch.setattr("playmart.sinks.warehouse.MAX_APPENDED_FOLDERS", 2)
    rejects_table = COPIES_TABLE.with_columns(reason="string")
    for n in range(1, 4):
        df = notes("a", n, -n).withColumn("reason", F.when(F.col("id") < 0, "negative"))
        warehouse.commit(append(NOTES_TABLE, df, rejects=rejects_table))
    assert sorted(collect_tuples(warehouse.read(NOTES_TABLE), "id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert sorted(collect_tuples(warehouse.read(rejects_table), "id")) == [
        (-3,),
        (-2,),
        (-1,),
    ]
    assert (
        len(warehouse.folders(NOTES_TABLE))
        == len(warehouse.folders(rejects_table))
        == 2
    )


def test_new_warehouse_instance_finds_latest_commit(spark, warehouse):
    for commit_number in range(1, 20):
        warehouse.commit(progress={"job": commit_number})
        assert Warehouse(spark, warehouse.root).progress("job") == commit_number


def test_writes_to_clone_do_not_affect_source(spark, warehouse, notes, tmp_path):
    warehouse.commit(append(NOTES_TABLE, notes("a", 1)))
    clone = Warehouse(spark, str(tmp_path / "clone"))
    clone.clone_from(warehouse, [NOTES_TABLE])
    clone.commit(append(NOTES_TABLE, notes("b", 2)))
    assert (warehouse.read(NOTES_TABLE).count(), clone.read(NOTES_TABLE).count()) == (
        1,
        2,
    )


def test_every_database_commit_is_visible_in_sql(spark, tmp_path):
    database = reset_warehouse(spark, f"d{unique_name()}", str(tmp_path / "with space"))
    users_df = make_df(spark, KEYED_USERS, [{"user_key": 1, "user_id": "7"}])
    for expected_count in (1, 2):
        database.commit(append(KEYED_USERS, users_df))
        assert (
            spark.sql(f"SELECT * FROM {database.name}.users").count() == expected_count
        )
    database.commit(overwrite(USERS, users_df))
    assert collect_tuples(spark.table(f"{database.name}.users")) == [
        ("7", None, None, None, None)
    ]


def test_sql_returns_live_partitions_without_partition_column(spark, notes):
    database = Database(spark, f"d{unique_name()}")
    database.commit(append(PARTITIONED_NOTES_TABLE, notes("old", 1, 11, 21)))
    assert sorted(collect_tuples(database.table("notes"))) == [
        (1, "old"),
        (11, "old"),
        (21, "old"),
    ]
    database.commit(
        overwrite(
            PARTITIONED_NOTES_TABLE, notes("none"), lambda partition: partition == 1
        )
    )
    assert sorted(collect_tuples(database.table("notes"))) == [(1, "old"), (21, "old")]


def test_sql_excludes_rows_superseded_by_upsert(spark, notes):
    database = Database(spark, f"d{unique_name()}")
    database.commit(upsert(NOTES_TABLE, notes("old", 1, 2)))
    database.commit(upsert(NOTES_TABLE, notes("new", 2)))
    assert sorted(collect_tuples(database.table("notes"))) == [(1, "old"), (2, "new")]


def test_database_upserts_do_not_rewrite_base_files(
    spark, notes, tmp_path, monkeypatch
):
    monkeypatch.setattr("playmart.sinks.warehouse.MAX_UPSERT_LAYERS", 3)
    database = Database(
        spark, f"d{unique_name()}", str(tmp_path / "data" / "with space")
    )
    table = replace(NOTES_TABLE, deleted_if="text = 'gone'")
    large_df = (
        spark.range(20_000)
        .selectExpr("id", "sha1(string(id))")
        .toDF(*NOTES_TABLE.columns)
    )
    database.commit(append(NOTES_TABLE, large_df))
    (base_folder,) = database.folders(table)
    for n, text in enumerate(["a", "gone", "c", "d"]):
        database.commit(upsert(table, notes(text, n, n + 1)))
    assert database.folders(table)[0] == base_folder and database.table_names() == [
        "notes"
    ]

    filtered_df = spark.sql(f"SELECT * FROM {database.name}.notes WHERE id < 5")
    assert sorted(collect_tuples(filtered_df)) == [
        (0, "a"),
        (2, "c"),
        (3, "d"),
        (4, "d"),
    ]
    assert (
        "LessThan(id,5)" in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    database.commit(overwrite(NOTES_TABLE, notes("anew", 1)))
    assert collect_tuples(database.table("notes")) == [(1, "anew")]
    database.drop(table)
    assert (
        spark.sql(f"SHOW TABLES IN {database.name}").filter("NOT isTemporary").isEmpty()
    )


def test_reset_clears_only_target_database(spark, notes):
    target_db, other_db = (Database(spark, f"d{unique_name()}") for _ in range(2))
    for database in (target_db, other_db):
        users_df = make_df(spark, USERS, [{"user_id": "7"}])
        database.commit(
            append(NOTES_TABLE, notes("a", 1)),
            append(USERS, users_df),
            progress={"load": 1},
        )

    for _ in range(2):
        target_db = reset_warehouse(spark, target_db.name)
        assert sorted(collect_tuples(target_db.describe())) == sorted(
            (table.name, column, ordinal, data_type, 0)
            for table in WAREHOUSE_TABLES
            for ordinal, (column, data_type) in enumerate(
                table.columns.items(), start=1
            )
        )
    assert target_db.progress("load") == 0
    assert not list(Path(target_db.root.removeprefix("file:")).rglob("*.parquet"))
    assert other_db.table("notes").count() == 1


def test_reset_clears_database_missing_from_catalog(spark):
    name = f"d{unique_name()}"
    orphaned_warehouse = Warehouse(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/{name}.db"
    )
    orphaned_warehouse.commit(
        append(USERS, make_df(spark, USERS, [{"user_id": "7"}])), progress={"load": 1}
    )
    database = reset_warehouse(spark, name)
    assert (database.table("users").count(), database.progress("load")) == (0, 0)


def make_stub_session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch_folder(configured_session, "x").startswith(
        "hdfs:///shared/playmart-x-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn"), "x")
