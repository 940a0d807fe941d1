"""Keep the enriched and gold layers deduplicated to the latest delivery of each post."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators.bronze import DELIVERY_ORDER
from moodlake.operators.joins import broadcast_if_small
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.operators.silver import filter_language, latest_deliveries
from moodlake.plans.gold import refresh_gold_dates
from moodlake.plans.lake import Lake
from moodlake.plans.upserts import KeyedTable
from moodlake.sources import appends, files, layers
from moodlake.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from moodlake.sources.scratch import materialize

_MARKER = "_one_row_per_post"


def mark_deduplicated(spark: SparkSession, lake: Lake) -> None:
    """Write a marker file that tells all later jobs to keep one row per post in this lake."""
    files.touch(spark, f"{lake.checkpoints}/{_MARKER}")


def is_deduplicated(spark: SparkSession, lake: Lake) -> bool:
    """Return True if the lake keeps one row per post."""
    return files.exists(spark, f"{lake.checkpoints}/{_MARKER}")


def deliveries_table(lake: Lake) -> KeyedTable:
    """Return the state table with the position, date and language of each post's latest delivery.

    Deliveries in all languages are tracked.
    """
    path = f"{lake.checkpoints}/latest_deliveries"
    return KeyedTable(path, schemas.LATEST_DELIVERY, "post_id", newer_by=DELIVERY_ORDER)


def absorb_deliveries(
    lake: Lake, scorer: Scorer, bronze: DataFrame, batch_id: int, *, with_gold: bool
) -> None:
    """Merge a batch of deliveries, replacing or deleting the posts they supersede.

    Only newer deliveries are scored and appended, and only partitions with stale rows are
    rewritten. The state table is upserted last, so a replayed batch computes the same changes.
    """
    spark = bronze.sparkSession
    state_table = deliveries_table(lake)
    latest = materialize(latest_deliveries(bronze), "deliveries")
    previous = state_table.look_up(latest).select("post_id", F.struct("*").alias("old"))
    old_order = F.struct(*(f"old.{name}" for name in DELIVERY_ORDER))
    is_newer = F.isnull("old") | (F.struct(*DELIVERY_ORDER) > old_order)
    joined = latest.select(*state_table.schema.names).join(previous, "post_id", "left")
    updates = materialize(joined.filter(is_newer), "newer-deliveries")
    updated_ids = broadcast_if_small(updates.select("post_id"))
    stale_dates = layers.collect_partition_values(
        filter_language(updates.select("old.*")), "event_date"
    )

    if not appends.has_batch(spark, lake.enriched, batch_id):
        recover_pending_rewrites(spark, lake.enriched, layers.DATE_COLUMN)
        if stale_dates:
            existing = layers.read_layer(
                spark, lake.enriched, schemas.ENRICHED, with_expired=True
            )
            affected = existing.filter(F.col("event_date").isin(stale_dates))
            retained = affected.join(updated_ids, "post_id", "left_anti")
            rewrite_partitions(retained, lake.enriched, layers.DATE_COLUMN, stale_dates)
        posts = filter_language(latest).join(updated_ids, "post_id", "left_semi")
        scored = enrich_posts(posts.select(*schemas.SILVER.names), scorer)
        appends.append_idempotent(scored, lake.enriched, batch_id)
    if with_gold:
        appended_dates = layers.collect_partition_values(
            filter_language(updates), "event_date"
        )
        refresh_gold_dates(
            spark, lake.enriched, lake.gold, {*stale_dates, *appended_dates}
        )
    state_table.upsert(updates)
