"""Reports on activity within app sessions, designed to handle sessions of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.model.events import EVENT_ORDER, TRACK_KEY, is_play, listener, plays
from playmart.operators.dedup import keep_first
from playmart.operators.graph import page_rank
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import (
    first_after,
    last_before,
    pair_adjacent_rows,
    scan,
)
from playmart.operators.rows import all_not_null
from playmart.scratch import materialize

_ITEM_KEY = ("session_id", "item_in_session")


def session_summaries(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, plays, entry/exit pages, missing items and duplicates."""
    first_event = F.min_by(F.struct("page", "ts", "user_id"), "event_id")
    session_items = (
        events.filter(all_not_null(*_ITEM_KEY))
        .groupBy(*_ITEM_KEY)
        .agg(first_event.alias("kept"), F.count("*").alias("deliveries"))
        .select(*_ITEM_KEY, "kept.*", "deliveries")
    )
    item_index = F.col("item_in_session").cast("bigint")
    return session_items.groupBy("session_id").agg(
        F.count("*").alias("items"),
        (F.sum("deliveries") - F.count("*")).alias("repeated_rows"),
        (F.max(item_index) - F.min(item_index) + 1 - F.count("*")).alias(
            "missing_items"
        ),
        F.count_if(is_play()).alias("plays"),
        F.count_distinct(listener()).alias("users"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.min_by("page", item_index).alias("entry_page"),
        F.max_by("page", item_index).alias("exit_page"),
    )


def attribute_logged_out(events: DataFrame) -> DataFrame:
    """Attribute each anonymous event to the session's previous signed-in user, or else the next."""
    session_events = events.filter(all_not_null("session_id", "ts")).select(
        "session_id", *EVENT_ORDER, "page", listener().alias("listener")
    )
    user_id = F.col("listener")
    with_nearest_users = scan(
        session_events,
        ["session_id"],
        EVENT_ORDER,
        earlier=last_before(user_id),
        later=first_after(user_id),
    )
    basis = (
        F.when(all_not_null("earlier"), "earlier")
        .when(all_not_null("later"), "later")
        .otherwise("none")
    )
    return with_nearest_users.filter(user_id.isNull()).select(
        "event_id",
        "session_id",
        "page",
        F.coalesce("earlier", "later").alias("attributed_user_id"),
        basis.alias("basis"),
    )


def song_transitions(events: DataFrame) -> DataFrame:
    """Compute track-to-track transition counts and probabilities within sessions."""
    counts = (
        pair_adjacent_rows(
            _deduplicate_played_items(events, *TRACK_KEY),
            ["session_id"],
            "item_in_session",
        )
        .select(
            "current.*",
            *(F.col(f"following.{name}").alias(f"next_{name}") for name in TRACK_KEY),
        )
        .groupBy(*TRACK_KEY, "next_artist", "next_song")
        .agg(F.count("*").alias("transitions"))
    )
    totals = counts.groupBy(*TRACK_KEY).agg(F.sum("transitions").alias("total"))
    return lookup_join(counts, totals, TRACK_KEY, "inner").select(
        *counts.columns, (F.col("transitions") / F.col("total")).alias("probability")
    )


def artist_page_rank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute artist PageRank, with edges weighted by transitions between different artists."""
    played_items = materialize(
        _deduplicate_played_items(events, "artist"), "played-items"
    )
    edges = (
        pair_adjacent_rows(played_items, ["session_id"], "item_in_session")
        .select(
            F.col("current.artist").alias("source"),
            F.col("following.artist").alias("target"),
        )
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    nodes = played_items.select(F.col("artist").alias("node")).distinct()
    return page_rank(nodes, materialize(edges, "moves"), iterations).toDF(
        "artist", "score"
    )


def _deduplicate_played_items(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate plays by session and item number, keeping the lowest ``event_id``."""
    return keep_first(
        plays(events, *_ITEM_KEY, *columns), _ITEM_KEY, ["event_id"], columns
    )
