"""Queries that run a streaming job over all available input and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators.bronze import KAFKA_POSITION_COLUMNS
from moodlake.operators.star import gold_summary
from moodlake.plans.gold import read_gold
from moodlake.queries.scores import rule_scorer
from moodlake.sources.layers import read_layer_or_empty
from moodlake.sources.scratch import allocate_scratch_dir
from moodlake.sources.tables import resolve_table_path, read_table, read_table_stream
from moodlake.sources.topics import FolderTopic
from moodlake.streaming import dedupe, ingest, live, sessions


def _table_and_checkpoint_paths(spark: SparkSession, job_name: str) -> tuple[str, str]:
    root = allocate_scratch_dir(spark, job_name)
    return f"{root}/table", f"{root}/checkpoint"


def stream_dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream, keeping each post's first delivery and all null-ID rows."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "first-arrivals")
    # Stored files are not guaranteed to be in arrival order, so read them in one micro-batch.
    bronze_df = read_table_stream(spark, data_dir, "bronze_posts", files_per_batch=None)
    dedupe.stream_dedupe(bronze_df, path, checkpoint).awaitTermination()
    return read_layer_or_empty(spark, path, schemas.BRONZE).select(
        F.col("value.id").alias("post_id"),
        *KAFKA_POSITION_COLUMNS,
        "timestamp",
        "event_date",
        "value.content",
    )


def stream_enrich_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream of silver posts with sentiment scores."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "enriched")
    source_path = resolve_table_path(spark, data_dir, "silver_posts")
    scorer = rule_scorer(spark, data_dir)
    ingest.stream_enriched(
        spark, source_path, path, checkpoint, scorer
    ).awaitTermination()
    return read_layer_or_empty(spark, path, schemas.ENRICHED).select(
        "post_id", "author_id", "event_date", "clean_content", "sentiment_score"
    )


def stream_gold_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scored posts into the five star schema tables and return their row counts."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "gold")
    source_path = resolve_table_path(spark, data_dir, "enriched_posts")
    ingest.stream_gold(spark, source_path, path, checkpoint).awaitTermination()
    return gold_summary(read_gold(spark, path))


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly sentiment metrics from the stream of scored posts."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "sentiment-windows")
    posts_df = read_table_stream(spark, data_dir, "enriched_posts")
    live.stream_sentiment_windows(posts_df, path, checkpoint).awaitTermination()
    return live.read_sentiment_windows(spark, path)


def stream_brand_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly brand sentiment directly from the stream of broker records."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "brand-hours")
    records_df = FolderTopic(
        resolve_table_path(spark, data_dir, "topic_records")
    ).stream(spark)
    terms_df = read_table(spark, data_dir, "brand_terms")
    scorer = rule_scorer(spark, data_dir)
    live.stream_brand_sentiment(
        records_df, terms_df, scorer, path, checkpoint
    ).awaitTermination()
    return live.read_brand_sentiment(spark, path)


def stream_trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per 24-hour sliding window from the stream of silver posts."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "tag-windows")
    posts_df = read_table_stream(spark, data_dir, "silver_posts")
    live.stream_tag_windows(posts_df, path, checkpoint).awaitTermination()
    return live.read_trending_tags(spark, path)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream of scored posts by author and compute each session's sentiment."""
    path, checkpoint = _table_and_checkpoint_paths(spark, "sessions")
    posts_df = read_table_stream(spark, data_dir, "enriched_posts")
    sessions.stream_sessions(posts_df, path, checkpoint).awaitTermination()
    return sessions.read_sessions(spark, path)
