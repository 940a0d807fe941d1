"""Dashboard queries for sentiment and post volume by time, hashtag, account and client."""

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import authors, marts, sketches
from moodlake.plans import gold
from moodlake.sources.scratch import allocate_scratch_dir
from moodlake.sources.tables import read_table


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_posts")


def sentiment_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and mean sentiment per hour."""
    return marts.sentiment_by_hour(_read_posts(spark, data_dir))


def sentiment_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, mean sentiment and label distribution per day."""
    return marts.sentiment_by_day(_read_posts(spark, data_dir))


def sentiment_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and mean sentiment per hashtag."""
    return marts.sentiment_by_tag(_read_posts(spark, data_dir))


def sentiment_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, mean sentiment and total engagement per author."""
    return marts.sentiment_by_author(_read_posts(spark, data_dir))


def post_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct posts and authors by day, month and year, with a grand total."""
    return marts.post_volume(_read_posts(spark, data_dir))


def gold_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the five gold marts, and return their row counts and post totals."""
    return gold.refresh_marts(
        _read_posts(spark, data_dir), allocate_scratch_dir(spark, "gold")
    )


def sentiment_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sentiment with a seven-day moving average, including days with no posts."""
    return marts.rolling_sentiment(_read_posts(spark, data_dir))


def sentiment_by_client_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of post count and mean sentiment by client, bot flag and visibility."""
    return marts.sentiment_cube(
        _read_posts(spark, data_dir), "application_name", "is_bot", "visibility"
    )


def engagement_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate engagement metrics by sentiment label and bot flag."""
    return marts.engagement_by_sentiment(_read_posts(spark, data_dir))


def author_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average daily follower growth per author."""
    return authors.follower_growth(_read_posts(spark, data_dir))


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentile sentiment scores per day."""
    return sketches.sentiment_quantiles(_read_posts(spark, data_dir))
