"""Batch builds from bronze: full refreshes and backfills of selected dates."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.operators.bronze import DELIVERY_ORDER
from moodlake.operators.joins import filter_by_keys
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.operators.silver import (
    filter_language,
    latest_deliveries,
    to_deduplicated_silver,
    to_silver,
)
from moodlake.plans.current_posts import is_deduplicated
from moodlake.plans.gold import build_gold, refresh_gold_dates
from moodlake.plans.lake import Lake
from moodlake.schemas import ENRICHED, SILVER
from moodlake.sources import layers, streamed
from moodlake.sources.rewrites import recover_pending_rewrites
from moodlake.sources.scratch import materialize


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + dt.timedelta(days) for days in range((end - start).days + 1)]


def build_from_bronze(bronze: DataFrame, lake: Lake, scorer: Scorer) -> None:
    """Fully rebuild the silver, enriched and gold layers from bronze."""
    spark = bronze.sparkSession
    if is_deduplicated(spark, lake):
        layers.write_layer(
            enrich_posts(to_deduplicated_silver(bronze), scorer), lake.enriched
        )
    else:
        layers.write_layer(to_silver(bronze), lake.silver)
        silver = layers.read_layer(spark, lake.silver, SILVER)
        layers.write_layer(enrich_posts(silver, scorer), lake.enriched, grouped=True)
    build_gold(spark, lake.enriched, lake.gold)


def backfill(
    bronze: DataFrame, lake: Lake, scorer: Scorer, dates: Collection[dt.date]
) -> None:
    """Rebuild only the given date partitions in silver, enriched and both fact tables.

    Partitions that no longer have posts are emptied. All output derives from bronze, so an
    interrupted backfill is recovered by rerunning it.

    For a lake written by streams, backfill between runs. The streams then resume without treating
    backfilled rows as new. The backfill is rejected if a streaming run is incomplete. A
    deduplicated lake keeps one row per post.
    """
    spark = bronze.sparkSession
    streamed.require_readers_caught_up(spark, lake.bronze)
    for path in (lake.silver, lake.enriched):
        layers.require_rewritable(spark, path)
        recover_pending_rewrites(spark, path, layers.DATE_COLUMN)
    dates = sorted(map(str, dates))
    date_filter = F.col("event_date").isin(dates)
    deduplicated = is_deduplicated(spark, lake)

    posts = (
        _current_posts(bronze, lake, dates)
        if deduplicated
        else to_silver(bronze.filter(date_filter))
    )
    empty_dates = set(dates).difference(
        layers.collect_partition_values(posts, "event_date")
    )
    if not deduplicated:
        layers.replace_partitions(posts, lake.silver, emptied=empty_dates)
        posts = layers.read_layer_or_empty(spark, lake.silver, SILVER).filter(
            date_filter
        )
    scored = enrich_posts(posts, scorer)
    layers.replace_partitions(
        scored, lake.enriched, emptied=empty_dates, grouped=not deduplicated
    )
    refresh_gold_dates(spark, lake.enriched, lake.gold, dates)


def _current_posts(bronze: DataFrame, lake: Lake, dates: list[str]) -> DataFrame:
    """Return posts whose latest delivery is in `dates`, unless stored in another date partition.

    Only ids and delivery positions are read from the other partitions.
    """
    date_filter = F.col("event_date").isin(dates)
    delivery_order = F.struct(*DELIVERY_ORDER)
    latest = materialize(
        filter_language(latest_deliveries(bronze.filter(date_filter))), "deliveries"
    )
    other_deliveries = bronze.filter(~date_filter).select(
        F.col("value.id").alias("post_id"), delivery_order.alias("order")
    )
    others_by_post = filter_by_keys(other_deliveries, latest, "post_id").groupBy(
        "post_id"
    )
    joined = latest.join(
        others_by_post.agg(F.max("order").alias("rival")), "post_id", "left"
    )
    enriched = layers.read_layer_or_empty(bronze.sparkSession, lake.enriched, ENRICHED)
    other_partition_ids = filter_by_keys(
        enriched.filter(~date_filter).select("post_id"), latest, "post_id"
    )
    current = joined.filter(F.isnull("rival") | (delivery_order > F.col("rival")))
    posts = current.join(other_partition_ids, "post_id", "left_anti").select(
        *SILVER.names
    )
    return materialize(posts, "current-posts")
