"""Streaming dashboard tables: hourly sentiment, hourly brand sentiment and trending tags.

Posts arrive up to weeks late and none may be dropped, so these streams have no watermark.
Replaying a batch after a restart is idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake import schemas
from moodlake.functions.posts import is_negative, is_positive
from moodlake.functions.times import utc_date, utc_hour
from moodlake.operators.brands import brand_mentions
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.operators.silver import texts_from_records
from moodlake.operators.trends import top_tags, windowed_tag_posts
from moodlake.plans.incremental import IncrementalAggregate
from moodlake.plans.upserts import KeyedTable
from moodlake.streaming.sinks import for_each_batch


def stream_sentiment_windows(
    posts: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    size: str = "1 hour",
) -> StreamingQuery:
    """Maintain row count, mean score and label counts per tumbling window of creation time.

    State is one small row per window, so it grows with the time range rather than post volume.
    """
    score = F.col("sentiment_score")
    window_stats = posts.groupBy(F.window("created_at", size)).agg(
        F.count("*").alias("row_count"),
        F.avg(score).alias("avg_sentiment"),
        F.count_if(is_positive(score)).alias("positive_rows"),
        F.count_if(is_negative(score)).alias("negative_rows"),
    )
    start = F.col("window.start")
    df = window_stats.withColumns(
        {
            "window_start": start,
            "window_end": F.col("window.end"),
            "event_date": utc_date(start),
        }
    )
    table = _get_sentiment_windows_table(path)
    return for_each_batch(
        df,
        lambda batch_df, _: table.merge(batch_df),
        checkpoint,
        interval,
        "update",
        owns=[path],
    )


def read_sentiment_windows(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sentiment windows, including the currently open one."""
    return _get_sentiment_windows_table(path).read(spark).drop("event_date")


def _get_sentiment_windows_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.SENTIMENT_WINDOW, "window_start")


def stream_brand_sentiment(
    records: DataFrame,
    terms: DataFrame,
    scorer: Scorer,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain distinct post counts and sentiment per brand and hour, directly from topic records.

    Only posts that mention a brand are scored.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        mentions = enrich_posts(
            brand_mentions(texts_from_records(batch_df), terms), scorer
        )
        event_time = F.col("event_timestamp")
        hourly_mentions = mentions.withColumns(
            {"hour_start": utc_hour(event_time), "event_date": utc_date(event_time)}
        )
        get_brand_hours_table(path).load(hourly_mentions)

    return for_each_batch(records, process_batch, checkpoint, interval, owns=[path])


def read_brand_sentiment(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored hourly brand sentiment aggregates."""
    return get_brand_hours_table(path).read(spark).drop("event_date")


def get_brand_hours_table(path: str) -> IncrementalAggregate:
    """Return the table of distinct posts, mean score and negative posts per brand and hour."""
    measures = ("posts", "avg_sentiment", "negative_posts")
    return IncrementalAggregate(path, schemas.BRAND_HOUR, measures)


def stream_tag_windows(
    posts: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> StreamingQuery:
    """Maintain each hashtag's distinct post count per sliding window of creation time."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        tag_posts = windowed_tag_posts(
            batch_df, window_duration, slide_duration
        ).withColumns(
            {
                "event_date": utc_date(F.col("window_start")),
                "sentiment_score": F.lit(None).cast("double"),
            }
        )
        get_tag_windows_table(path).load(tag_posts)

    projected_posts = posts.select("post_id", "created_at", "tags")
    return for_each_batch(
        projected_posts, process_batch, checkpoint, interval, owns=[path]
    )


def read_trending_tags(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    """Return the top `k` hashtags for each stored window."""
    ranked_tags = top_tags(get_tag_windows_table(path).read(spark), "window_start", k)
    return ranked_tags.select("window_start", "window_end", "rank", "tag_name", "posts")


def get_tag_windows_table(path: str) -> IncrementalAggregate:
    """Return the table of distinct post counts per sliding window and hashtag."""
    return IncrementalAggregate(path, schemas.TAG_WINDOW, ("posts",))
