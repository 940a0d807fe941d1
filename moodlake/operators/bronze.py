"""Bronze layer: typed broker records with event dates, plus delay and redelivery reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.payloads import parse_json_document, parse_envelope
from moodlake.functions.times import (
    MINUTE,
    event_timestamp,
    parse_created_at,
    seconds_between,
    time_bucket,
    utc_date,
)
from moodlake.operators.grouping import max_row_per_key

KAFKA_POSITION_COLUMNS = ("topic", "partition", "offset")
DELIVERY_ORDER = ("timestamp", "partition", "offset", "topic")

_OFFSET_BLOCK_SIZE = 100_000


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's key as a string and its value as an envelope (null if unparseable)."""
    return records.select(
        *KAFKA_POSITION_COLUMNS,
        "timestamp",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        parse_envelope(F.col("value")).alias("value"),
    )


def to_bronze(records: DataFrame) -> DataFrame:
    """Map batch or streaming records to bronze rows, keeping late, duplicate and malformed ones."""
    event_time = event_timestamp(F.col("value.created_at"), F.col("timestamp"))
    return (
        decode_records(records)
        .withColumn("event_timestamp", event_time)
        .withColumn("event_date", utc_date(F.col("event_timestamp")))
    )


def envelope_fields(envelope: Column) -> list[Column]:
    """Flatten all envelope fields except `raw` into aliased columns."""
    return [
        envelope["id"].alias("post_id"),
        envelope["created_at"].alias("created_at"),
        envelope["content"].alias("content"),
        envelope["account"]["id"].alias("author_id"),
        envelope["account"]["acct"].alias("author_acct"),
        envelope["account"]["display_name"].alias("author_name"),
        envelope["visibility"].alias("visibility"),
        envelope["language"].alias("language"),
    ]


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add `reason`: the first validation check each record fails, or null if it is valid."""
    envelope = F.col("envelope")
    reason = (
        F.when(F.coalesce(F.octet_length("value"), F.lit(0)) == 0, "no_value")
        .when(envelope.isNull(), "malformed")
        .when(envelope["id"].isNull(), "no_id")
        .when(parse_created_at(envelope["created_at"]).isNull(), "bad_time")
    )
    parsed = parse_envelope(F.col("value"), "struct<id: string, created_at: string>")
    return records.withColumn("envelope", parsed).select(
        *records.columns, reason.alias("reason")
    )


def dedupe_posts(deliveries: DataFrame, id_column: str = "value.id") -> DataFrame:
    """Keep the latest delivery of each post. Rows with a null id pass through without a shuffle."""
    post_id = F.col(id_column)
    latest = max_row_per_key(
        deliveries.filter(post_id.isNotNull()), post_id, DELIVERY_ORDER
    )
    return latest.unionByName(deliveries.filter(post_id.isNull()))


def arrival_delays(bronze: DataFrame) -> DataFrame:
    """Return the record count and maximum delay per event date and arrival date."""
    delay = seconds_between(F.col("event_timestamp"), F.col("timestamp"))
    return bronze.groupBy(
        "event_date", utc_date(F.col("timestamp")).alias("arrival_date")
    ).agg(F.count("*").alias("records"), F.max(delay).alias("max_delay_seconds"))


def redelivery_changes(bronze: DataFrame) -> DataFrame:
    """Count text edits and favourites gained for each post delivered more than once.

    Deliveries are aggregated in stages: per timestamp and offset block, then per minute, then per
    post. This avoids sorting a heavily redelivered post in a single task, even if it arrives in
    one burst. Texts are shuffled as SHA-256 digests.
    """
    status = parse_json_document(F.col("value.raw"), "struct<favourites_count: int>")
    deliveries = bronze.filter(F.col("value.id").isNotNull()).select(
        F.col("value.id").alias("post_id"),
        *DELIVERY_ORDER,
        F.unhex(F.sha2("value.content", 256)).alias("text"),
        F.coalesce(status["favourites_count"], F.lit(0))
        .cast("long")
        .alias("favourites"),
    )
    delivery = F.struct(*DELIVERY_ORDER, "text", "favourites")
    segments = deliveries.distinct().select(
        "post_id",
        time_bucket(F.col("timestamp"), MINUTE).alias("minute"),
        F.struct(
            "timestamp", "partition", F.floor(F.col("offset") / _OFFSET_BLOCK_SIZE)
        ).alias("block"),
        delivery.alias("first"),
        delivery.alias("last"),
        F.lit(1).alias("deliveries"),
        F.lit(0).alias("edits"),
    )
    blocks = _merge_delivery_segments(segments, "post_id", "minute", "block")
    posts = _merge_delivery_segments(
        _merge_delivery_segments(blocks, "post_id", "minute"), "post_id"
    )
    return posts.filter(F.col("deliveries") > 1).select(
        "post_id",
        "deliveries",
        F.col("first.timestamp").alias("first_seen"),
        F.col("last.timestamp").alias("last_seen"),
        "edits",
        (F.col("last.favourites") - F.col("first.favourites")).alias("favourites_gain"),
    )


def _merge_delivery_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive delivery segments per key, counting edits at segment boundaries."""
    previous = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
    is_edited = previous.isNotNull() & ~previous["text"].eqNullSafe(F.col("first.text"))
    return (
        segments.withColumn("edits", F.col("edits") + is_edited.cast("long"))
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("edits").alias("edits"),
        )
    )
