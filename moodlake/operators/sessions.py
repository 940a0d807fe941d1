"""Sessionization of each author's posts: a session ends when inactivity exceeds the session gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.times import MINUTE, seconds_between, time_bucket

SESSION_GAP_SECONDS = 30 * MINUTE


def session_fragments(
    posts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each author's rows into gap-sized time buckets, which cannot span sessions.

    This reduces even the most active account to a few dozen rows a day before any sorting.
    """
    valid_posts = posts.filter(
        F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    )
    bucket = time_bucket(F.col("created_at"), gap_seconds).alias("period")
    fragments = valid_posts.groupBy("author_id", bucket).agg(
        F.min("created_at").alias("first_post_at"),
        F.max("created_at").alias("last_post_at"),
        F.count("*").alias("row_count"),
        F.sum("sentiment_score").alias("score_sum"),
    )
    return fragments.drop("period")


def merge_fragments(
    fragments: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge an author's fragments or sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("author_id").orderBy("first_post_at", "last_post_at")
    previous_end = F.max("last_post_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between(previous_end, F.col("first_post_at")) > gap_seconds
    return (
        fragments.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(window))
        .groupBy("author_id", "session")
        .agg(
            F.min("first_post_at").alias("first_post_at"),
            F.max("last_post_at").alias("last_post_at"),
            F.sum("row_count").alias("row_count"),
            F.sum("score_sum").alias("score_sum"),
        )
        .drop("session")
    )
