"""Numeric post features that are available at publication time."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_count(count: Column) -> Column:
    """Return ln(1 + count), treating null and hidden (negative) counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def post_features() -> dict[str, Column]:
    """Build non-null double features from an enriched row's text, tags, client and author stats."""
    text = F.col("clean_content")
    score = F.col("sentiment_score")
    followers = F.col("author_followers_count")
    features = {
        "followers": log_count(followers),
        "followers_shown": followers >= 0,
        "following": log_count(F.col("author_following_count")),
        "statuses": log_count(F.col("author_statuses_count")),
        "no_client": F.isnull("application_name"),
        "length": log_count(F.octet_length(text)),
        "has_link": text.contains("://"),
        "has_mention": text.contains("@"),
        "has_question": text.contains("?"),
        "tag_count": log_count(F.array_size("tags")),
        "praise": F.greatest(score, F.lit(0.0)),
        "complaint": F.greatest(-score, F.lit(0.0)),
    }
    return {
        name: F.coalesce(value.cast("double"), F.lit(0.0))
        for name, value in features.items()
    }
