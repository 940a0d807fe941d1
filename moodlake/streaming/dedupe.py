"""Streaming deduplication that keeps the first delivery of each post."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.operators.bronze import DELIVERY_ORDER
from moodlake.operators.grouping import union_all
from moodlake.operators.joins import join_lookup
from moodlake.session import job_settings
from moodlake.sources.appends import append_idempotent
from moodlake.sources.scratch import materialize
from moodlake.streaming.sinks import for_each_batch

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_dedupe(
    bronze: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each post's first delivery, and all null-ID rows, to a layer with the bronze schema.

    There is no watermark, so duplicates are detected however late they arrive. State is one
    on-disk counter per post, and the cost of a batch is independent of history size.
    `dropDuplicates` is unsuitable: it keeps an arbitrary delivery within a batch, and shuffles
    all deliveries of a post to one task.
    """
    post_id = F.col("value.id")
    delivery_counts = (
        bronze.filter(post_id.isNotNull())
        .groupBy(post_id.alias("counted_id"))
        .agg(F.count("*").alias("deliveries_ever"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = _filter_first_deliveries(
            materialize(batch_df, "deliveries"), bronze.columns
        )
        append_idempotent(deduped_df, path, batch_id)

    deliveries_and_counts = bronze.unionByName(
        delivery_counts, allowMissingColumns=True
    )
    with job_settings(bronze.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return for_each_batch(
            deliveries_and_counts,
            process_batch,
            checkpoint,
            interval,
            "update",
            owns=[path],
        )


def _filter_first_deliveries(batch_df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep the first delivery of each new post, and all rows without an ID.

    A post is new if its delivery count in this batch equals its cumulative count. This is computed
    from IDs and positions alone, and materialized only for the few posts with duplicates.
    """
    batch_df = batch_df.withColumn("post_id", F.coalesce("counted_id", "value.id"))
    is_delivery = F.isnull("counted_id")
    position = F.struct(*DELIVERY_ORDER)
    post_stats = batch_df.groupBy("post_id").agg(
        F.min(F.when(is_delivery, position)).alias("first"),
        F.count_if(is_delivery).alias("here"),
        F.max("deliveries_ever").alias("ever"),
    )
    duplicate_stats = materialize(
        post_stats.filter(F.col("ever") > 1), "repeated-posts"
    )
    joined = join_lookup(
        batch_df.filter(is_delivery), duplicate_stats, "post_id", "left"
    )
    is_first = (F.col("here") == F.col("ever")) & (position == F.col("first"))
    # Copies of a record ingested twice share a position, so they still need deduplicating.
    outputs = [
        joined.filter(F.isnull("ever")),
        joined.filter(is_first).dropDuplicates(["post_id"]),
    ]
    return union_all(df.select(*columns) for df in outputs)
