"""Business rules shared by batch and streaming jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, floor, lit, when

from playtally.functions.numbers import clip, nan_to_null, ratio

UNKNOWN = "Unknown"

# Daily watch minutes a viewer must exceed to reach each engagement level.
ENGAGEMENT_LEVELS = {"Light": 0, "Medium": 30, "Heavy": 120}

MAX_PLAY_MINUTES = 1440.0


def fill_unknown(column: str) -> Column:
    """Replace nulls in the column with ``Unknown``."""
    return coalesce(col(column), lit(UNKNOWN))


def completion_ratio(minutes: Column, duration: Column) -> Column:
    """Return the fraction of a movie that was watched, clipped to [0, 1]."""
    return clip(ratio(minutes, duration), 0.0, 1.0)


def engagement_level(
    daily_minutes: Column, levels: Mapping[str, float] = ENGAGEMENT_LEVELS
) -> Column:
    """Return the highest level whose threshold ``daily_minutes`` exceeds, or null if none."""
    minutes = nan_to_null(daily_minutes)
    levels_desc = sorted(levels, key=levels.__getitem__, reverse=True)
    return coalesce(*(when(minutes > levels[name], name) for name in levels_desc))


def play_seconds(minutes: Column) -> Column:
    """Convert a play's duration to whole seconds, clipped between zero and one day."""
    return floor(clip(minutes, 0.0, MAX_PLAY_MINUTES) * 60)
