"""Compare approximate aggregations and PageRank scores with exact reference results."""

import pytest
from pyspark.sql import functions as F

from playmart.reports import estimates, queries
from tests.support import connect_duckdb, power_iteration, collect_tuples

PLAYS_SUBQUERY = "(SELECT *, make_timestamp(ts * 1000) AS t FROM staging_events WHERE page = 'NextSong')"


def assert_counts_close(estimated, exact):
    """Compare ``(*key, count, estimate)`` rows: counts must match exactly, estimates within 5%."""
    exact = {row[:-2]: row[-2:] for row in exact}
    assert len(estimated) == len(exact)
    for *key, count, estimate in estimated:
        assert count == exact[tuple(key)][0]
        assert estimate == pytest.approx(exact[tuple(key)][1], rel=0.05)


@pytest.mark.parametrize("folder", ["large_sample_dir", "awkward_dir", "empty_dir"])
def test_approx_key_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    key_columns = {
        "users": ("staging_events", "user_id"),
        "sessions": ("staging_events", "session_id"),
        "times": ("staging_events", "ts"),
        "songs": ("staging_songs", "song_id"),
        "artists": ("staging_songs", "artist_id"),
    }
    sql = " UNION ALL ".join(
        f"SELECT '{entity}', count({column}), count(DISTINCT {column}) FROM {table}"
        for entity, (table, column) in key_columns.items()
    )
    exact = connect_duckdb(data_dir).sql(sql).fetchall()
    assert_counts_close(
        collect_tuples(queries.approx_key_counts(spark, data_dir)), exact
    )


def test_approx_listeners_by_period(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT grain, date_trunc(grain, t)::DATE, location, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM {PLAYS_SUBQUERY})
        WHERE ts IS NOT NULL AND user_id <> '' GROUP BY ALL
    """)
    estimated = queries.approx_listeners_by_period(spark, data_dir)
    assert_counts_close(collect_tuples(estimated), exact.fetchall())


def test_approx_play_length_quantiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT date_trunc('month', t)::DATE, level, list(length ORDER BY length)
        FROM {PLAYS_SUBQUERY} WHERE ts IS NOT NULL AND length IS NOT NULL GROUP BY ALL
    """)
    lengths = {(month, level): values for month, level, values in groups.fetchall()}
    rows = collect_tuples(queries.approx_play_length_quantiles(spark, data_dir))
    assert len(rows) == len(lengths)
    for month, level, play_count, *values in rows:
        assert play_count == len(lengths[month, level]) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            ranks = [
                rank
                for rank, length in enumerate(lengths[month, level], 1)
                if length == value
            ]
            assert any(
                abs(rank - quantile * play_count) <= 0.002 * play_count + 1
                for rank in ranks
            )


def assert_heavy_hitters(rows, exact_counts, min_share):
    total = sum(exact_counts.values())
    heavy_hitters = {
        (artist, title): (estimate, total_plays)
        for artist, title, estimate, total_plays in rows
    }
    assert len(heavy_hitters) == len(rows)
    assert {
        track for track, count in exact_counts.items() if count >= min_share * total
    } <= set(heavy_hitters)
    for track, (estimate, total_plays) in heavy_hitters.items():
        assert total_plays == total and exact_counts[track] >= min_share / 2 * total
        assert abs(estimate - exact_counts[track]) <= min_share / 2 * total


def test_heavy_hitters_are_within_error_bounds(spark, data_dir):
    relation = connect_duckdb(data_dir).sql(f"""
        SELECT artist, song, count(*) FROM {PLAYS_SUBQUERY}
        WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
    """)
    exact_counts = {
        (artist, title): count for artist, title, count in relation.fetchall()
    }
    assert_heavy_hitters(
        collect_tuples(queries.approx_heavy_songs(spark, data_dir)), exact_counts, 0.001
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    title = F.when(F.col("id") % 2 == 0, F.floor(F.sqrt(F.col("id") / 80))).otherwise(
        F.col("id")
    )
    events = spark.range(200_000, numPartitions=5).withColumns(
        {"page": F.lit("NextSong"), "artist": F.lit("é"), "song": title.cast("string")}
    )
    exact_counts = {
        row[:2]: row[2]
        for row in collect_tuples(events.groupBy("artist", "song").count())
    }
    rows = collect_tuples(estimates.find_frequent_tracks(events, share=0.01))
    assert rows
    assert_heavy_hitters(rows, exact_counts, 0.01)


def test_artist_pagerank_matches_dense_power_iteration(spark, data_dir):
    transitions = connect_duckdb(data_dir).sql(f"""
        SELECT artist, lead(artist) OVER (PARTITION BY session_id ORDER BY item_in_session)
        FROM (
            SELECT session_id, item_in_session, first(artist ORDER BY event_id) AS artist
            FROM {PLAYS_SUBQUERY} WHERE session_id IS NOT NULL AND item_in_session IS NOT NULL
             AND artist IS NOT NULL GROUP BY ALL
        )
    """).fetchall()
    node_ids = {
        artist: n for n, artist in enumerate({artist for artist, _ in transitions})
    }
    weights = {}
    for artist, next_artist in transitions:
        if next_artist not in (None, artist):
            edge = node_ids[artist], node_ids[next_artist]
            weights[edge] = weights.get(edge, 0) + 1
    expected = (
        dict(zip(node_ids, power_iteration(len(node_ids), weights, 20)))
        if node_ids
        else {}
    )
    scores = collect_tuples(queries.artist_flow_rank(spark, data_dir))
    assert len(scores) == len(expected)
    assert dict(scores) == pytest.approx(expected, rel=1e-10)
