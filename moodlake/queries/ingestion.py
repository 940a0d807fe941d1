"""Queries that ingest timeline pages and broker records into the bronze and silver layers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.functions.payloads import parse_envelope
from moodlake.functions.text import normalize_text
from moodlake.operators import bronze, silver, timeline
from moodlake.plans import maintenance, publish, quarantine
from moodlake.queries.checks import AS_OF
from moodlake.sources.layers import read_layer_or_empty, write_layer
from moodlake.sources.scratch import materialize, allocate_scratch_dir
from moodlake.sources.tables import resolve_table_path, read_table_parallel, read_table
from moodlake.sources.topics import FolderTopic
from moodlake.streaming import ingest

RETENTION_DAYS = 30


def publish_timeline_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all statuses from the timeline pages to a topic and read the messages back."""
    scratch_dir = allocate_scratch_dir(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish.publish_pages(
        read_table_parallel(spark, data_dir, "timeline_pages"),
        topic,
        f"{scratch_dir}/cursors",
    )
    messages = topic.read(spark).withColumn("envelope", parse_envelope(F.col("value")))
    return messages.select(
        F.col("offset").alias("page_id"),
        F.col("partition").alias("position"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message"),
        *bronze.envelope_fields(F.col("envelope")),
    )


def statuses_since_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that are newer than their instance's saved cursor."""
    statuses = timeline.status_ids(
        read_table_parallel(spark, data_dir, "timeline_pages")
    )
    cursors = read_table(spark, data_dir, "poll_cursors")
    return timeline.filter_since_cursor(statuses, cursors)


def next_poll_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance and save each instance's cursor, and return the old and new values."""
    pages = read_table_parallel(spark, data_dir, "timeline_pages")
    cursors = read_table(spark, data_dir, "poll_cursors")
    return publish.advance_cursors(
        pages, cursors, allocate_scratch_dir(spark, "cursors")
    )


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and full-page polls per instance and day."""
    return timeline.poll_health(read_table_parallel(spark, data_dir, "timeline_pages"))


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all broker records into a bronze layer and return it with the envelope flattened."""
    scratch_dir = allocate_scratch_dir(spark, "bronze")
    records = FolderTopic(resolve_table_path(spark, data_dir, "topic_records")).stream(
        spark
    )
    ingest.stream_bronze(
        records, f"{scratch_dir}/layer", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return read_layer_or_empty(spark, f"{scratch_dir}/layer", schemas.BRONZE).select(
        *bronze.KAFKA_POSITION_COLUMNS,
        "timestamp",
        "key",
        *bronze.envelope_fields(F.col("value")),
        "value.raw",
        "event_timestamp",
        "event_date",
    )


def bronze_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write a bronze layer, drop expired partitions, and count rows per date before and after."""
    path = allocate_scratch_dir(spark, "bronze")
    cutoff_date = maintenance.retention_cutoff_date(as_of, retention_days)
    write_layer(read_table(spark, data_dir, "bronze_posts"), path)

    def count_rows(count_col: str) -> DataFrame:
        return maintenance.rows_per_date(
            read_layer_or_empty(spark, path, schemas.BRONZE), count_col
        )

    counts_before = materialize(count_rows("rows_before"), "row-counts")
    maintenance.expire_dates(spark, path, cutoff_date)
    return counts_before.join(count_rows("rows_after"), "event_date", "left").select(
        "event_date",
        (F.col("event_date") < F.lit(cutoff_date)).alias("expired"),
        "rows_before",
        F.zeroifnull("rows_after").alias("rows_after"),
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid broker records and return them with the reason and payload size."""
    path = allocate_scratch_dir(spark, "quarantine")
    quarantine.route_records(
        read_table_parallel(spark, data_dir, "topic_records"), path
    )
    value_bytes = F.octet_length("value").cast("long").alias("value_bytes")
    quarantined = quarantine.read_quarantined(spark, path)
    return quarantined.select(
        *bronze.KAFKA_POSITION_COLUMNS, "timestamp", "reason", value_bytes
    )


def dedupe_latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze to the latest delivery per post, keeping all rows with a null ID."""
    deliveries = read_table(spark, data_dir, "bronze_posts").select(
        F.col("value.id").alias("post_id"),
        *bronze.KAFKA_POSITION_COLUMNS,
        "timestamp",
        "event_date",
        "value.language",
        "value.content",
    )
    return bronze.dedupe_posts(deliveries, "post_id")


def post_redelivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edit count and change in favourites for each redelivered post."""
    return bronze.redelivery_changes(
        read_table_parallel(spark, data_dir, "bronze_posts")
    )


def normalize_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each bronze row's HTML content to normalized plain text."""
    return read_table_parallel(spark, data_dir, "bronze_posts").select(
        *bronze.KAFKA_POSITION_COLUMNS,
        F.col("value.id").alias("post_id"),
        normalize_text(F.col("value.content")).alias("plain_text"),
    )


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by day and language, showing the share dropped by the English filter."""
    return silver.language_mix(read_table(spark, data_dir, "bronze_posts"))


def silver_refine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze records into a silver layer and return that layer."""
    scratch_dir = allocate_scratch_dir(spark, "silver")
    source_path = resolve_table_path(spark, data_dir, "bronze_posts")
    ingest.stream_silver(
        spark, source_path, f"{scratch_dir}/layer", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    return read_layer_or_empty(spark, f"{scratch_dir}/layer", schemas.SILVER)
