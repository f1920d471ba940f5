"""Check physical plan properties that only matter at data volumes too large to test directly."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.model import facts
from playmart.model import queries as model
from playmart.operators import cooccurrence, ordered
from playmart.operators.joins import lookup_join
from playmart.registry import all_queries
from playmart.reports import queries as reports
from playmart.sources.csv_records import read_export
from tests.support import collect_multiset, collect_tuples, write_files

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0 and the same timestamp."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5_000)
    return spark.range(90_000, numPartitions=16).withColumns(
        {"key": key, "ts": key, "payload": F.sha1(F.col("id").cast("string"))}
    )


def test_skewed_join_is_split_even_between_aggregations_on_join_key(skewed, settings):
    settings(NO_BROADCAST_CONF | SMALL_PARTITION_CONF)
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max("payload"), F.max("count"))
    result_df.collect()
    assert "skew=true" in get_executed_plan(result_df)


def test_scan_distributes_skewed_group_across_tasks(skewed, settings):
    settings(SMALL_PARTITION_CONF)
    scanned_df = ordered.scan(
        skewed, ["key"], ["ts", "id"], earlier=ordered.rows_before()
    )
    partition_stats_df = scanned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max("earlier")
    )
    assert (
        max(row_count for _, row_count, _ in collect_tuples(partition_stats_df))
        < 0.1 * 90_000
    )


def test_large_baskets_are_not_expanded_into_pairs(spark):
    """Expanding all pairs would yield about 10^10 rows, so this only finishes if that is avoided."""
    items_df = spark.range(100_000).toDF("item")
    baskets = [
        F.lit(-1),
        F.when(F.col("item") % 2 == 1, -2),
        F.floor(F.col("item") / 4),
    ]
    memberships_df = items_df.withColumn(
        "basket", F.explode(F.array(*baskets))
    ).dropna()
    result_df = cooccurrence.top_cooccurring_items(memberships_df, k=4).filter(
        "item = 99999"
    )
    assert sorted(collect_tuples(result_df, "rank", "other", "shared")) == [
        (1, 99_997, 3),
        (2, 1, 2),
        (3, 3, 2),
        (4, 5, 2),
    ]


def test_overlapping_large_baskets_yield_few_candidate_pairs_and_exact_top_k(
    spark, monkeypatch
):
    is_member = np.random.default_rng(0).random((600, 30)) < 0.5
    memberships_df = spark.createDataFrame(
        np.argwhere(is_member).tolist(), "item int, basket int"
    )
    pair_counts = []
    original_fn = cooccurrence._meet_contenders

    def record_pair_count(*args):
        pair_counts.append((pairs_df := original_fn(*args)).count())
        return pairs_df

    monkeypatch.setattr(cooccurrence, "_meet_contenders", record_pair_count)
    result_df = cooccurrence.top_cooccurring_items(memberships_df, k=10)
    cooccurrence_counts = (
        is_member.astype(int) @ is_member.T * (1 - np.eye(600, dtype=int))
    )
    expected_top_k = np.argsort(-cooccurrence_counts, axis=1, kind="stable")[:, :10]
    assert [
        row[2] for row in sorted(collect_tuples(result_df))
    ] == expected_top_k.ravel().tolist()
    assert pair_counts[0] < cooccurrence_counts.sum() / 100


def test_song_index_grows_linearly_with_shared_titles_and_artist_aliases(spark):
    """Index 20,000 artists sharing one song title, plus one with 3,000 aliases and 3,000 songs."""
    credits_df = spark.range(23_000).selectExpr(
        "string(least(id, 20000)) AS artist_id",
        "concat('name ', id) AS name",
        "string(id) AS song_id",
        "if(id < 20000, 'Intro', concat('song ', id)) AS title",
        "30 AS duration",
    )
    index = facts.build_alias_aware_index(
        credits_df.drop("name"), credits_df.select("artist_id", "name")
    )
    assert [part.count() for part in index] == [20_000, 3_000, 3_000]
    plays_df = credits_df.select("name", "title", "duration").toDF(*facts.LOOKUP_KEY)
    result_df = facts.build_played_track_index(plays_df, index)
    assert collect_multiset(result_df, "artist", "song_id") == collect_multiset(
        credits_df, "name", "song_id"
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(model.time_per_play(spark, sample_dir))
    assert "EqualTo(page,NextSong)" in plan
    assert (
        "ReadSchema: struct<event_id:bigint,page:string,ts:bigint,user_id:string>"
        in plan
    )
    assert "Exchange" not in plan
    listeners_df = model.song_listeners(spark, sample_dir)
    assert "EqualTo(song,Paper Clocks Of Velmora)" in get_executed_plan(listeners_df)


def test_plays_are_shuffled_only_if_song_index_is_too_large_to_broadcast(
    spark, sample_dir, settings
):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        model.songplays_exact(spark, sample_dir)
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    assert "Broadcast" not in get_executed_plan(
        model.songplays_exact(spark, sample_dir)
    )


def test_large_csv_file_is_parsed_in_parallel(spark, tmp_path):
    sizes = {"large.csv": 30_000, **{f"{n}.csv": 100 for n in range(20)}}
    file_contents = {
        path: "header\n" + ("field," * 16 + "\n") * size for path, size in sizes.items()
    }
    records_df = read_export(spark, write_files(tmp_path, file_contents))
    partition_counts = collect_multiset(records_df.select(F.spark_partition_id()))
    assert (
        len(collect_multiset(records_df, "path", "position"))
        == partition_counts.total()
        == 32_000
    )
    assert (
        max(partition_counts.values())
        < 1.2 * 32_000 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "query", [model.songs_first_wins, model.users_level_upsert, model.users_last_wins]
)
def test_dimension_query_uses_one_shuffle_with_partial_aggregation(
    spark, sample_dir, query
):
    plan = get_executed_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1 and re.search("partial_m(in|ax)_by", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.top_songs_weekly,
        reports.top_artists_by_location,
        reports.songs_played_together,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, sample_dir, monkeypatch, query
):
    # Skip materializing the weekly chart, which would remove its ranking from the final plan.
    monkeypatch.setattr("playmart.reports.trends.materialize", lambda df, purpose: df)
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize("package", ["sources", "model", "quality", "reports"])
def test_queries_avoid_cross_joins_and_python_udfs(
    spark, awkward_dir, settings, package
):
    settings(NO_BROADCAST_CONF)
    for name, query in all_queries().items():
        if query.__module__ == f"playmart.{package}.queries":
            plan = get_executed_plan(query(spark, awkward_dir))
            assert not re.search("Cartesian|NestedLoop|EvalPython", plan), name
