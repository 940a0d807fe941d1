"""Post metrics and sort keys shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.schemas import ENGAGEMENT_COUNTERS

# Scores with an absolute value below this threshold are neutral.
POLARITY_THRESHOLD = 0.05


def engagement() -> Column:
    """Sum a row's four engagement counters as a long, since each can be close to 2^31."""
    return sum(
        (F.col(counter) for counter in ENGAGEMENT_COUNTERS), F.lit(0).cast("long")
    )


def is_positive(score: Column) -> Column:
    """Return true for a score of 0.05 or more."""
    return score >= POLARITY_THRESHOLD


def is_negative(score: Column) -> Column:
    """Return true for a score of -0.05 or less."""
    return score <= -POLARITY_THRESHOLD


def sentiment_label(
    score: Column, threshold: Column | float = POLARITY_THRESHOLD
) -> Column:
    """Return `neutral` if abs(score) < threshold, else `positive` or `negative`; null if null."""
    return (
        F.when(score >= threshold, "positive")
        .when(score <= -threshold, "negative")
        .when(score.isNotNull(), "neutral")
    )


def id_sort_key(status_id: Column) -> Column:
    """Return a key that sorts digit-only IDs numerically, so `100` comes after `99`."""
    return F.struct(F.length(status_id).alias("length"), status_id.alias("id"))
