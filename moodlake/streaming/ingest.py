"""Streaming ingestion: pages to topic, then topic to bronze, silver, enriched and gold.

All streams are stateless with no watermark, so even late posts land in their own date partition.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodlake import schemas
from moodlake.operators.bronze import to_bronze
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.operators.silver import ENGLISH, to_silver
from moodlake.operators.star import FACTS
from moodlake.plans.current_posts import absorb_deliveries
from moodlake.plans.gold import extend_gold
from moodlake.plans.lake import Lake
from moodlake.plans.publish import publish_pages
from moodlake.sources import layers
from moodlake.sources.topics import Topic
from moodlake.streaming.sinks import (
    append_by_date,
    append_with_file_sink,
    for_each_batch,
)


def stream_pages(
    spark: SparkSession,
    pages_path: str,
    topic: Topic,
    cursors_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish timeline pages as they arrive, advancing the poll cursors after each batch."""
    pages = _source(spark, pages_path, schemas.TIMELINE_PAGE, checkpoint)
    return for_each_batch(
        pages,
        lambda batch_df, _: publish_pages(batch_df, topic, cursors_path),
        checkpoint,
        interval,
    )


def stream_bronze(
    records: DataFrame,
    bronze_path: str,
    checkpoint: str,
    interval: str | None = None,
    *,
    rewritable: bool = False,
) -> StreamingQuery:
    """Ingest every record of a topic's stream into bronze, exactly once.

    Late posts spread each task's records over weeks of dates, so rows are rebalanced by date to
    avoid one small file per task and partition. Only a `rewritable` layer supports in-place
    compaction and account erasure; see `sinks` for the trade-offs.
    """
    bronze = to_bronze(records)
    if rewritable:
        return append_by_date(bronze, bronze_path, checkpoint, interval)
    return append_with_file_sink(
        layers.rebalance_for_write(bronze), bronze_path, checkpoint, interval
    )


def stream_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    checkpoint: str,
    interval: str | None = None,
    languages: Sequence[str] = ENGLISH,
) -> StreamingQuery:
    """Transform new bronze files into silver, exactly once.

    Date-partitioned input is already grouped by date; only unpartitioned input is shuffled.
    """
    posts = to_silver(
        _source(spark, bronze_path, schemas.BRONZE, checkpoint), languages
    )
    is_partitioned = layers.is_partitioned(spark, bronze_path)
    return append_by_date(
        posts, silver_path, checkpoint, interval, grouped=is_partitioned
    )


def stream_enriched(
    spark: SparkSession,
    silver_path: str,
    enriched_path: str,
    checkpoint: str,
    scorer: Scorer,
    interval: str | None = None,
) -> StreamingQuery:
    """Score new silver files and append the results to the enriched layer, exactly once.

    Micro-batches use the batch job's scoring logic, so any scorer and lexicon size is supported.
    """
    return append_by_date(
        _source(spark, silver_path, schemas.SILVER, checkpoint),
        enriched_path,
        checkpoint,
        interval,
        grouped=layers.is_partitioned(spark, silver_path),
        prepare=partial(enrich_posts, scorer=scorer),
    )


def stream_current_posts(
    spark: SparkSession,
    lake: Lake,
    checkpoint: str,
    scorer: Scorer,
    interval: str | None = None,
    *,
    with_gold: bool = True,
) -> StreamingQuery:
    """Upsert each post's latest delivery from new bronze files into enriched, optionally gold."""
    deliveries = _source(spark, lake.bronze, schemas.BRONZE, checkpoint)
    process_batch = partial(absorb_deliveries, lake, scorer, with_gold=with_gold)
    return for_each_batch(
        deliveries, process_batch, checkpoint, interval, owns=[lake.enriched]
    )


def stream_gold(
    spark: SparkSession,
    posts_path: str,
    gold_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally load new enriched files into the star schema, exactly once."""
    posts = layers.read_layer_stream(
        spark, posts_path, schemas.ENRICHED, checkpoint=checkpoint
    )
    fact_paths = [f"{gold_path}/{fact}" for fact in FACTS]
    process_batch = partial(extend_gold, gold_path)
    return for_each_batch(
        posts.drop("clean_content"),
        process_batch,
        checkpoint,
        interval,
        owns=fact_paths,
    )


def _source(
    spark: SparkSession, path: str, schema: StructType, checkpoint: str
) -> DataFrame:
    return layers.spread(
        layers.read_layer_stream(spark, path, schema, checkpoint=checkpoint), path
    )
