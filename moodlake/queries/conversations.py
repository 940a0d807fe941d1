"""Queries for reply threads and the mention graph."""

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import network
from moodlake.queries.scores import rule_scorer
from moodlake.sources.tables import read_table_parallel


def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count, depth, author count and mean sentiment of each reply thread."""
    bronze = read_table_parallel(spark, data_dir, "bronze_posts")
    return network.reply_threads(bronze, rule_scorer(spark, data_dir))


def mention_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's influence score in the mention graph."""
    return network.mention_influence(
        read_table_parallel(spark, data_dir, "bronze_posts")
    )
