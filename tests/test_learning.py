"""Tests for the machine learning models, evaluated on held-out data."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from playmart.functions.calendar import start_of_day
from playmart.learning import queries
from playmart.learning import recommendations
from playmart.learning.linking import (
    RULES,
    estimate_link_probabilities,
    link_unresolved,
)
from playmart.learning.propensity import predict_upgrade_probabilities
from playmart.learning.recommendations import recommend
from playmart.learning.segments import segment_listeners
from playmart.quality.queries import unmatched_play_reasons
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.tables import read_table
from tests.support import (
    collect_multiset,
    connect_duckdb,
    make_df,
    make_play_event,
    song,
    collect_tuples,
)

CUTOFF_DAY = date(2024, 12, 20)
CUTOFF_TS = start_of_day(CUTOFF_DAY)


def split_listens_at_cutoff(data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    plays = connect_duckdb(data_dir).sql("""
        SELECT user_id, artist, song, ts FROM staging_events
        WHERE page = 'NextSong' AND user_id <> '' AND artist || song || ts IS NOT NULL
    """)
    for user, artist, title, ts in plays.fetchall():
        (train if ts < CUTOFF_TS else holdout)[user].add((artist, title))
    return train, holdout


def assert_valid_recommendations(rows, train):
    tracks = set().union(*train.values())
    recs_by_user = defaultdict(list)
    for user, position, artist, title, score in sorted(rows):
        recs_by_user[user].append((position, (artist, title), score))
    assert set(recs_by_user) <= set(train)
    for user, played_tracks in train.items():
        expected_count = min(10, len(tracks) - len(played_tracks))
        assert [position for position, _, _ in recs_by_user[user]] == list(
            range(1, expected_count + 1)
        )
        assert (
            len({track for _, track, _ in recs_by_user[user]} & tracks - played_tracks)
            == expected_count
        )
        scores = [score for _, _, score in recs_by_user[user]]
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def test_recommendations_are_full_lists_of_unplayed_tracks(spark, data_dir):
    train, _ = split_listens_at_cutoff(data_dir)
    assert_valid_recommendations(
        collect_tuples(queries.song_recommendations(spark, data_dir)), train
    )


@pytest.mark.parametrize(
    ("folder", "options"),
    [("sample_dir", {}), ("sample_dir", {"shard_size": 60}), ("large_sample_dir", {})],
    ids=["whole", "sharded", "large"],
)
def test_recommendations_beat_popularity_baseline_on_holdout(
    spark, request, folder, options
):
    data_dir = request.getfixturevalue(folder)
    train, holdout = split_listens_at_cutoff(data_dir)
    rows = collect_tuples(
        recommend(read_table(spark, data_dir, STAGING_EVENTS), CUTOFF_DAY, **options)
    )
    assert_valid_recommendations(rows, train)

    listener_counts = Counter(
        track for played_tracks in train.values() for track in played_tracks
    )
    popular_tracks = sorted(
        listener_counts, key=lambda track: (-listener_counts[track], track)
    )
    baseline_hits = sum(
        len(
            holdout[user]
            & set(
                islice(
                    (track for track in popular_tracks if track not in played_tracks),
                    10,
                )
            )
        )
        for user, played_tracks in train.items()
    )
    hits = sum((artist, title) in holdout[user] for user, _, artist, title, _ in rows)
    assert hits >= 1.4 * baseline_hits


def test_propensity_covers_exactly_the_free_users(spark, data_dir):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT user_id, count(*) FILTER (
            page = 'Submit Upgrade' AND ts >= {CUTOFF_TS} AND ts < {CUTOFF_TS + 21 * 86_400_000}) > 0
        FROM staging_events WHERE user_id <> '' GROUP BY user_id
        HAVING last(level ORDER BY ts, event_id) FILTER (ts < {CUTOFF_TS}) = 'free'
    """)
    rows = collect_tuples(queries.upgrade_propensity(spark, data_dir))
    assert sorted((user, upgraded) for user, _, upgraded in rows) == sorted(
        expected.fetchall()
    )
    assert all(0 <= probability <= 1 for _, probability, _ in rows)


def test_propensity_meets_auc_threshold_without_data_leakage(spark, large_sample_dir):
    events = read_table(spark, large_sample_dir, STAGING_EVENTS)
    rows = collect_tuples(predict_upgrade_probabilities(events, CUTOFF_DAY))
    positives, negatives = (
        np.array([p for _, p, upgraded in rows if upgraded is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives[None, :]).mean() + 1) / 2
    assert auc >= 0.68

    pre_cutoff_scores_df = predict_upgrade_probabilities(
        events.filter(events.ts < CUTOFF_TS), CUTOFF_DAY
    )
    probabilities = {user: probability for user, probability, _ in rows}
    assert dict(
        collect_tuples(pre_cutoff_scores_df, "user_id", "probability")
    ) == pytest.approx(probabilities)


def test_segment_shares_match_sql_and_determine_the_segment(spark, data_dir):
    share_exprs = ", ".join(
        f"count(*) FILTER (part = {part}) / count(*)" for part in range(4)
    )
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT user_id, {share_exprs}
        FROM (SELECT *, hour(make_timestamp(ts * 1000)) // 6 AS part FROM staging_events)
        WHERE page = 'NextSong' AND user_id <> '' AND ts IS NOT NULL GROUP BY user_id
    """)
    rows = collect_tuples(queries.listener_segments(spark, data_dir))
    assert sorted(row[:5] for row in rows) == sorted(expected.fetchall())
    assert len({row[1:] for row in rows}) == len({row[1:5] for row in rows})


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    rows = np.array(
        [
            row[1:]
            for row in collect_tuples(queries.listener_segments(spark, sample_dir))
        ]
    )
    shares, segments = rows[:, :4], rows[:, 4]

    def sum_of_squares(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert set(segments) == {0, 1, 2, 3}
    assert sum(
        sum_of_squares(shares[segments == n]) for n in range(4)
    ) <= 0.2 * sum_of_squares(shares)


def test_models_handle_fewer_users_than_clusters(spark):
    events = make_df(
        spark,
        STAGING_EVENTS,
        [make_play_event(1), make_play_event(2, user_id="2", song="Tide")],
    )
    assert collect_multiset(segment_listeners(events), "segment") == {(0,): 2}
    recs_df = recommend(events, CUTOFF_DAY)
    assert sorted(collect_tuples(recs_df, "user_id", "song")) == [
        ("1", "Tide"),
        ("2", "Echo"),
    ]


def test_linking_reports_every_unresolved_track_once(spark, data_dir):
    columns = ("artist", "song", "length", "plays")
    linked_df = queries.learned_play_linking(spark, data_dir)
    assert collect_multiset(linked_df, *columns) == collect_multiset(
        unmatched_play_reasons(spark, data_dir), *columns
    )


def test_linking_has_high_recall_and_precision_on_corrupted_plays(spark):
    rng = random.Random(1)

    def generate_name():
        syllables = (
            rng.choice("bdfgklmnprstv") + rng.choice("aeiouéøü") for _ in range(6)
        )
        return "{}{}{} {}{}{}".format(*syllables).title()

    artists = [generate_name() for _ in range(80)]
    songs = [
        song(
            n,
            song_id=f"S{n}",
            title=generate_name(),
            artist_name=artists[n % 80],
            duration=duration,
        )
        for n, duration in enumerate(
            round(rng.uniform(100, 400), 5) for _ in range(900)
        )
    ]
    # These synthetic corruptions differ from the ones the model is trained on.
    corruptions = [
        lambda a, t, s: (f"{a} ft. {generate_name()}", t, s),
        lambda a, t, s: (a, f"{t} - 2011 Remaster", s + 3),
        lambda a, t, s: (a.upper(), f"{t} [Live]", s - 1),
        lambda a, t, s: (a.encode().decode("latin-1"), t.encode().decode("latin-1"), s),
        lambda a, t, s: (unicodedata.normalize("NFD", a), f" {t}  ", s + 40),
        lambda a, t, s: (a, t[:-1], s),
    ]
    ground_truth = {}
    for record in songs:
        artist, title, seconds = rng.choice(corruptions)(
            record["artist_name"], record["title"], record["duration"]
        )
        ground_truth[artist, title, round(seconds, 5)] = record["song_id"]
    events = [
        make_play_event(n, artist=a, song=t, length=s)
        for n, (a, t, s) in enumerate(ground_truth)
    ]
    catalog = songs[:700]

    linked_df = link_unresolved(
        make_df(spark, STAGING_EVENTS, events), make_df(spark, STAGING_SONGS, catalog)
    )
    is_correct = [
        ground_truth[artist, title, float(seconds)] == song_id
        for artist, title, seconds, song_id in collect_tuples(
            linked_df, "artist", "song", "length", "song_id"
        )
        if song_id
    ]
    assert sum(is_correct) >= 0.97 * len(catalog)
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_linking_picks_closest_duration_among_candidates_for_the_rule(spark):
    rng = random.Random(2)

    def generate_track():
        artist = rng.choice(["Various", "Various", *"abcdef"]) + rng.choice(
            ["", "", " feat. g"]
        )
        title = f"t{rng.randrange(25)}" + rng.choice(["", "", " (Live)"])
        return artist, title, rng.randrange(100, 400)

    def get_matching_keys(left, right):
        left_keys, right_keys = (
            {
                ("credit", a),
                ("lead", a.split()[0]),
                ("title", t),
                ("core", t.split()[0]),
            }
            for a, t, _ in (left, right)
        )
        return {key_name for key_name, _ in left_keys & right_keys}

    catalog = [generate_track() for _ in range(150)]
    played_tracks = [generate_track() for _ in range(100)] + [
        (a, t, s + 1) for a, t, s in catalog[:60]
    ]
    records = [
        song(n, song_id=f"S{n}", artist_name=a, title=t, duration=s)
        for n, (a, t, s) in enumerate(catalog)
    ]
    events = [
        make_play_event(n, artist=a, song=t, length=s)
        for n, (a, t, s) in enumerate(played_tracks)
    ]
    linked_df = link_unresolved(
        make_df(spark, STAGING_EVENTS, events), make_df(spark, STAGING_SONGS, records)
    )
    rows = collect_tuples(linked_df, "artist", "song", "length", "rule", "length_gap")
    assert len(rows) == len(set(played_tracks) - set(catalog))
    for *track, rule, length_gap in rows:
        candidates = [
            entry
            for entry in catalog
            if get_matching_keys(track, entry) >= set(RULES[rule])
        ]
        assert length_gap == min(
            abs(seconds - track[2]) for _, _, seconds in candidates
        )


def test_link_probabilities_are_discounted_by_decoy_matches():
    same_names, _, _, artist_only, title_only = range(len(RULES))
    track_counts = {(artist_only, 0): 100, (artist_only, 3): 50, (same_names, 2): 20}
    decoy_counts = {(artist_only, 0): 1, (artist_only, 3): 120, (same_names, 2): 9}
    probabilities = estimate_link_probabilities(
        track_counts, decoy_counts, tracks_per_decoy=0.5
    )
    assert [probabilities[artist_only, band] for band in range(4)] == [0.99, 0, 0, 0]
    assert [probabilities[same_names, band] for band in range(4)] == [
        0.99,
        0.75,
        0.75,
        0,
    ]
    assert probabilities[title_only, 0] == 0


def test_shards_get_unique_ids_and_their_factors_are_summed_per_user(spark):
    listens_df = spark.range(300).selectExpr(
        "string(greatest(id, 289)) AS user_id", "id AS song"
    )
    sharded_df = recommendations._with_shard(
        listens_df, ["user_id"], ["song"], "user", shard_size=100
    )
    shard_users = sorted(collect_multiset(sharded_df, "user", "user_id"))
    assert shard_users == list(enumerate(["289", "289", *map(str, range(289, 300))]))

    ones_df = spark.range(13).selectExpr(
        "id", f"array_repeat(1F, {recommendations.ALS_RANK}) AS features"
    )
    factors = dict(
        collect_tuples(
            recommendations._sum_user_factors(sharded_df, ones_df), "user_id", "factor"
        )
    )
    assert (factors["289"][0], factors["290"][0]) == (3, 1)


def test_recommendations_do_not_broadcast_tables_that_grow_with_plays(spark):
    events = [
        make_play_event(n, user_id=str(n % 4), song=f"Song {n % 9}") for n in range(20)
    ]
    recs_df = recommend(make_df(spark, STAGING_EVENTS, events), CUTOFF_DAY)
    plan = recs_df._jdf.queryExecution().executedPlan().toString()
    broadcast_joins = [
        line for line in plan.splitlines() if "BroadcastHashJoin" in line
    ]
    assert not [
        join for join in broadcast_joins if "rank#" in join or "user_id#" in join
    ]
