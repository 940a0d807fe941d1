"""Hashtag trends: daily rankings, burst detection and sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.grouping import top_per_group
from moodlake.operators.marts import mean_sentiment, preceding_days_window, explode_tags


def daily_tag_sentiment(posts: DataFrame) -> DataFrame:
    """Return the distinct post count and mean score per event date and hashtag."""
    return mean_sentiment(explode_tags(posts), "event_date", "tag_name")


def top_tags(counts: DataFrame, period_col: str, k: int) -> DataFrame:
    """Rank the top `k` tags by post count in each period, breaking ties by ascending tag name."""
    return top_per_group(counts, [period_col], [F.desc("posts"), "tag_name"], k)


def trending_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` hashtags with the change in posts from the prior calendar day."""
    previous_posts = F.coalesce(
        F.sum("posts").over(preceding_days_window("tag_name", 1)), F.lit(0)
    )
    counts = daily_tag_sentiment(posts).withColumn("previous_posts", previous_posts)
    return top_tags(counts, "event_date", k).select(
        "event_date",
        "tag_name",
        "rank",
        "posts",
        "previous_posts",
        (F.col("posts") - F.col("previous_posts")).alias("change"),
    )


def tag_bursts(
    posts: DataFrame, days: int = 7, factor: int = 3, min_posts: int = 5
) -> DataFrame:
    """Find days when a tag reached at least `factor` times its mean over the prior `days` days."""
    prior_posts = F.coalesce(
        F.sum("posts").over(preceding_days_window("tag_name", days)), F.lit(0)
    )
    counts = daily_tag_sentiment(posts).withColumn("prior_posts", prior_posts)
    is_burst = F.col("posts") * days >= F.col("prior_posts") * factor
    return counts.filter(is_burst & (F.col("posts") >= min_posts)).select(
        "event_date", "tag_name", "posts", "prior_posts", "avg_sentiment"
    )


def windowed_tag_posts(
    posts: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Return one row per timestamped delivery, hashtag and sliding window over `created_at`."""
    valid_posts = posts.filter(
        F.col("post_id").isNotNull() & F.col("created_at").isNotNull()
    )
    windowed = explode_tags(valid_posts).select(
        F.window("created_at", window_duration, slide_duration), "tag_name", "post_id"
    )
    return windowed.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "tag_name",
        "post_id",
    )
