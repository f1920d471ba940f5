"""Collaborative filtering: recommend unplayed tracks that are popular among similar users.

ALS matrix factorization gives similar factors to users who play the same tracks, and k-means
clusters them. Tracks are ranked by popularity within each cluster. For a user who has played ``h``
tracks, the top ``k`` unplayed ones are within the cluster's top ``h + k``, so the results are exact
and the cost scales with the number of plays rather than users times tracks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import start_of_day
from playmart.learning.clustering import assign_clusters
from playmart.model.events import TRACK_KEY, plays, filter_signed_in
from playmart.operators.joins import lookup_join
from playmart.operators.ordered import rows_before, scan, sum_before
from playmart.operators.ranking import top_k
from playmart.operators.rows import union_by_name
from playmart.scratch import materialize

USER_KEY = ("user_id",)

# Maximum rows per user or track that a single task has to process.
SHARD_SIZE = 50_000

ALS_RANK = 12
ROWS_PER_BLOCK = 20_000_000
IDS_PER_BLOCK = 500_000
MIN_BLOCKS = 4


def recommend(
    events: DataFrame,
    before: date,
    k: int = 10,
    num_clusters: int = 16,
    seed: int = 1,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Recommend ``k`` unplayed tracks to each user, using only plays earlier than ``before``.

    ``score`` is the fraction of users in the same cluster who played the track. Ties are broken
    by overall listener count, highest first.
    """
    training_plays = filter_signed_in(plays(events, *TRACK_KEY)).filter(
        F.col("ts") < start_of_day(before)
    )
    interactions = materialize(
        training_plays.select(*USER_KEY, *TRACK_KEY).distinct(), "heard"
    )
    interactions = _with_shard(interactions, USER_KEY, TRACK_KEY, "user", shard_size)
    interactions = materialize(
        _with_shard(interactions, TRACK_KEY, USER_KEY, "item", shard_size), "heard"
    )
    if interactions.isEmpty():
        return interactions.selectExpr(
            *USER_KEY, "1 AS list_position", *TRACK_KEY, "0D AS score"
        )

    users = materialize(_cluster_users(interactions, num_clusters, seed), "tastes")
    user_ranks = _explode_top_ranks(users, F.col("user_rows") + k, shard_size)
    # Spark estimates the size of ``user_ranks`` from ``users`` and ``interactions`` from compressed
    # files. Both have a row per user and played track, so avoid broadcasting them via the driver.
    candidates = lookup_join(
        user_ranks.hint("merge"),
        _rank_tracks_by_cluster(interactions, users, k),
        ["taste", "rank"],
        "inner",
    )
    unplayed = candidates.join(
        interactions.hint("merge"), [*USER_KEY, *TRACK_KEY], "left_anti"
    )
    recommendations = top_k(unplayed, USER_KEY, ["rank"], k, "list_position")
    # Safe to broadcast: there is only one row per cluster.
    cluster_sizes = F.broadcast(
        users.groupBy("taste").agg(F.count("*").alias("members"))
    )
    score = (F.col("fans") / F.col("members")).alias("score")
    return recommendations.join(cluster_sizes, "taste").select(
        *USER_KEY, "list_position", *TRACK_KEY, score
    )


def _with_shard(
    interactions: DataFrame,
    key_cols: Sequence[str],
    salt_cols: Sequence[str],
    id_col: str,
    shard_size: int,
) -> DataFrame:
    """Add the integer id that ALS requires for each key, and its row count as ``<id_col>_rows``.

    Hot keys, such as shared accounts or popular tracks, are salted across several ids to spread
    their rows over multiple tasks. Ids are assigned consecutively, so keys never share one.
    """
    key_counts = materialize(
        interactions.groupBy(*key_cols).agg(F.count("*").alias(f"{id_col}_rows")),
        id_col,
    )
    num_shards = F.ceil(F.col(f"{id_col}_rows") / shard_size)
    id_offsets = scan(key_counts, [], key_cols, first_id=sum_before(num_shards))
    shard_id = F.col("first_id") + F.pmod(F.hash(*salt_cols), num_shards)
    return (
        lookup_join(interactions, id_offsets, key_cols, "inner")
        .withColumn(id_col, shard_id)
        .drop("first_id")
    )


def _cluster_users(interactions: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Assign each user a ``taste`` cluster, L2-normalizing factors so play volume has no effect."""
    num_rows, max_user_id, max_item_id = interactions.agg(
        F.count("*"), F.max("user"), F.max("item")
    ).first()
    min_blocks = max(num_rows // ROWS_PER_BLOCK, MIN_BLOCKS)
    als = ALS(
        rank=ALS_RANK,
        maxIter=5,
        regParam=0.05,
        alpha=4.0,
        implicitPrefs=True,
        numUserBlocks=max(max_user_id // IDS_PER_BLOCK, min_blocks),
        numItemBlocks=max(max_item_id // IDS_PER_BLOCK, min_blocks),
        seed=seed,
    )
    model = als.fit(interactions.withColumn("rating", F.lit(1)))
    factors = materialize(_sum_user_factors(interactions, model.userFactors), "factors")
    normalized_factors = Normalizer(inputCol="factor", outputCol="features").transform(
        factors.withColumn("factor", array_to_vector(F.col("factor")))
    )
    clustered_users = assign_clusters(
        normalized_factors, "taste", num_clusters, [seed], iterations=8
    )
    return clustered_users.select(*USER_KEY, "user_rows", "taste")


def _sum_user_factors(interactions: DataFrame, shard_factors: DataFrame) -> DataFrame:
    """Sum each user's shard factors into a single ``factor`` array."""
    shards = interactions.select(
        *USER_KEY, "user_rows", F.col("user").alias("id")
    ).distinct()
    factor_sum = F.array(*(F.sum(F.col("features")[dim]) for dim in range(ALS_RANK)))
    return (
        shards.join(shard_factors, "id")
        .groupBy(*USER_KEY, "user_rows")
        .agg(factor_sum.alias("factor"))
    )


def _rank_tracks_by_cluster(
    interactions: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Return each track's listener count (``fans``) and zero-based ``rank`` within each cluster.

    If a ranking would leave any member with fewer than ``k`` unplayed tracks, it is padded with
    tracks played only in other clusters.
    """
    track_counts = materialize(
        lookup_join(interactions, users.select(*USER_KEY, "taste"), USER_KEY, "inner")
        .groupBy("taste", *TRACK_KEY, "item_rows")
        .agg(F.count("*").alias("fans"), F.max("user_rows").alias("most_heard")),
        "charts",
    )
    min_unplayed = track_counts.groupBy("taste").agg(
        (F.count("*") - F.max("most_heard")).alias("spare")
    )
    if clusters_to_pad := [
        cluster for cluster, count in min_unplayed.collect() if count < k
    ]:
        fallback_tracks = (
            track_counts.select(*TRACK_KEY, "item_rows")
            .distinct()
            .withColumns({"taste": F.explode(F.lit(clusters_to_pad)), "fans": F.lit(0)})
            .join(track_counts, ["taste", *TRACK_KEY], "left_anti")
        )
        track_counts = materialize(
            union_by_name([track_counts, fallback_tracks]), "charts"
        )
    descending_keys = {
        "fewer_fans": -F.col("fans"),
        "fewer_listeners": -F.col("item_rows"),
    }
    order_by = [*descending_keys, *TRACK_KEY]
    ranked = scan(
        track_counts.withColumns(descending_keys),
        ["taste"],
        order_by,
        rank=rows_before(),
    )
    return ranked.select("taste", "rank", *TRACK_KEY, "fans")


def _explode_top_ranks(
    users: DataFrame, num_ranks: Column, shard_size: int
) -> DataFrame:
    """Emit one row per user and rank below ``num_ranks``, splitting long ranges across tasks."""
    chunk_starts = F.sequence(F.lit(0).cast("bigint"), num_ranks - 1, F.lit(shard_size))
    chunks = users.withColumn("start", F.explode(chunk_starts)).repartition(
        *USER_KEY, "start"
    )
    chunk_end = F.least(F.col("start") + shard_size, num_ranks) - 1
    return chunks.withColumn("rank", F.explode(F.sequence("start", chunk_end)))
