"""Queries that train and apply each model on the staging tables in a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playmart.learning.linking import link_unresolved
from playmart.learning.propensity import predict_upgrade_probabilities
from playmart.learning.recommendations import recommend
from playmart.learning.segments import segment_listeners
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
from playmart.sources.tables import read_table


def song_recommendations(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-12-20"
) -> DataFrame:
    """Recommend ten unplayed tracks to each listener, based on plays before the cutoff date.

    Later plays are held out for evaluating the recommendations.
    """
    return recommend(
        read_table(spark, data_dir, STAGING_EVENTS), date.fromisoformat(cutoff)
    )


def upgrade_propensity(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-12-20"
) -> DataFrame:
    """Estimate each free-tier user's probability of upgrading within three weeks of the cutoff.

    The model uses only events before the cutoff. The actual outcome is returned for evaluation.
    """
    return predict_upgrade_probabilities(
        read_table(spark, data_dir, STAGING_EVENTS), date.fromisoformat(cutoff)
    )


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into four segments by the time of day at which they play songs.

    Return one row per listener, with their shares of night, morning, afternoon and evening plays.
    """
    return segment_listeners(read_table(spark, data_dir, STAGING_EVENTS))


def learned_play_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match plays to songs despite featured artists, editions, mojibake and wrong durations.

    Return one row per unresolved artist, title and length, with the best candidate song, its
    estimated match probability, and the supporting evidence.
    """
    return link_unresolved(
        read_table(spark, data_dir, STAGING_EVENTS),
        read_table(spark, data_dir, STAGING_SONGS),
    )
