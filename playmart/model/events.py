"""Filters and column expressions that identify plays and listeners in the activity log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import utc_date
from playmart.operators.rows import all_not_null
from playmart.schemas import TOTAL_SECONDS

PLAY_PAGE = "NextSong"
UPGRADE_PAGE = "Upgrade"
SUBMIT_UPGRADE_PAGE = "Submit Upgrade"

# Events are ordered by event time, regardless of how late they arrive.
EVENT_ORDER = ("ts", "event_id")

# The log has no song or artist ids, so artist name and title form a track's natural key.
TRACK_KEY = ("artist", "song")


def is_play() -> Column:
    return F.col("page") == PLAY_PAGE


def listener() -> Column:
    """Return the user id, or null for a logged-out visitor."""
    return F.nullif(F.col("user_id"), F.lit(""))


def days_late() -> Column:
    """Return the number of days from an event's UTC date to the date of its source file."""
    return F.datediff("file_date", utc_date(F.col("ts")))


def total_seconds(duration_col: str) -> Column:
    """Return the exact sum of a duration column, or 0 if all values are null."""
    return F.coalesce(F.sum(duration_col), F.lit(0)).cast(TOTAL_SECONDS)


def plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the song play events with no nulls in ``required_cols``."""
    return events.filter(is_play() & all_not_null(*required_cols))


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Return the events with a non-empty user id and a non-null timestamp."""
    return events.filter((F.col("user_id") != "") & all_not_null("ts"))
