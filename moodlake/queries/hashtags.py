"""Queries for hashtag trends, reach and topic clusters."""

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import cooccurrence, sketches, trends
from moodlake.sources.tables import read_table


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_posts")


def trending_tags_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hashtags by post count, with the day-over-day change."""
    return trends.trending_tags(_read_posts(spark, data_dir))


def tag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag spikes of at least 3x the prior week's daily average, with mean sentiment."""
    return trends.tag_bursts(_read_posts(spark, data_dir))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least two posts, with their lift."""
    return cooccurrence.tag_cooccurrence(_read_posts(spark, data_dir))


def tag_topic_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hashtag to a topic cluster based on co-occurrence."""
    return cooccurrence.tag_clusters(_read_posts(spark, data_dir))


def approx_tag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct author count for each hashtag, per week and overall."""
    return sketches.tag_authors(_read_posts(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags with at least 0.5% of all tag occurrences, with approximate counts."""
    return sketches.frequent_tags(_read_posts(spark, data_dir))
