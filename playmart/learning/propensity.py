"""Upgrade propensity model for free-tier users."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import MILLIS_PER_DAY, start_of_day
from playmart.learning.classifier import fit_probability
from playmart.model.events import (
    EVENT_ORDER,
    SUBMIT_UPGRADE_PAGE,
    UPGRADE_PAGE,
    filter_signed_in,
)
from playmart.scratch import materialize

FEATURES = ("activity", "offer_visits", "idle_days")


def predict_upgrade_probabilities(
    events: DataFrame, cutoff: date, horizon_days: int = 21
) -> DataFrame:
    """Predict the ``probability`` that each free-tier user at ``cutoff`` upgrades within the horizon.

    The model is trained on a snapshot taken one horizon earlier, whose labels are known by the
    cutoff. The returned ``upgraded`` is the actual outcome, for evaluation; it is not trained on.
    """
    cutoff_ms = start_of_day(cutoff)
    horizon_ms = horizon_days * MILLIS_PER_DAY
    snapshots = materialize(
        _build_free_user_examples(
            events, [cutoff_ms - horizon_ms, cutoff_ms], horizon_ms
        ),
        "snapshots",
    )
    examples = snapshots.filter(F.col("as_of") < cutoff_ms)
    probability = fit_probability(examples, FEATURES, "upgraded", regularization=0.05)
    return snapshots.filter(F.col("as_of") == cutoff_ms).select(
        "user_id", probability.alias("probability"), "upgraded"
    )


def _build_free_user_examples(
    events: DataFrame, snapshot_times: list[int], horizon_ms: int
) -> DataFrame:
    """Build point-in-time features and upgrade labels for free-tier users at each snapshot time."""
    age_ms = F.col("as_of") - F.col("ts")
    is_past, page = age_ms > 0, F.col("page")
    in_horizon = ~is_past & (-age_ms < horizon_ms)
    return (
        filter_signed_in(events)
        .withColumn("as_of", F.explode(F.lit(snapshot_times)))
        .groupBy("as_of", "user_id")
        .agg(
            F.max_by("level", F.when(is_past, F.struct(*EVENT_ORDER))).alias("level"),
            F.log1p(F.count_if(is_past)).alias("activity"),
            F.log1p(F.count_if(is_past & (page == UPGRADE_PAGE))).alias("offer_visits"),
            F.log1p(F.min(F.when(is_past, age_ms)) / MILLIS_PER_DAY).alias("idle_days"),
            (F.count_if(in_horizon & (page == SUBMIT_UPGRADE_PAGE)) > 0).alias(
                "upgraded"
            ),
        )
        .filter(F.col("level") == "free")
    )
