"""Incrementally maintain a table of per-account posting sessions from a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.functions.times import utc_date
from moodlake.operators.joins import broadcast_if_small
from moodlake.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_fragments,
    session_fragments,
)
from moodlake.schemas import SESSION
from moodlake.sources import layers
from moodlake.sources.appends import append_idempotent, recover_pending_appends
from moodlake.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from moodlake.streaming.sinks import for_each_batch


def stream_sessions(
    posts: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize each micro-batch of scored posts and append the result, including open sessions.

    Spark's built-in session windows emit a session only after the watermark closes it, and then
    drop late rows. Here each batch only appends its own session fragments, regardless of table
    size, and `read_sessions` merges adjacent fragments, so late rows can still extend or merge
    sessions. Use the same `gap_seconds` here, in `read_sessions` and in `compact_sessions`.
    """

    def append_fragments(batch_df: DataFrame, batch_id: int) -> None:
        fragments_df = merge_fragments(
            session_fragments(batch_df, gap_seconds), gap_seconds
        )
        append_idempotent(
            _to_storage_schema(fragments_df, is_merged=batch_id == 0), path, batch_id
        )

    input_df = posts.select("author_id", "created_at", "sentiment_score")
    return for_each_batch(input_df, append_fragments, checkpoint, interval, owns=[path])


def read_sessions(
    spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return the stored sessions, merged on read, with their row count and average sentiment."""
    mergeable_df, final_df = _split_mergeable_and_final(
        layers.read_layer_or_empty(spark, path, SESSION), gap_seconds
    )
    merged_df = merge_fragments(mergeable_df, gap_seconds)
    return merged_df.union(final_df.select(*merged_df.columns)).select(
        "author_id",
        "first_post_at",
        "last_post_at",
        "row_count",
        (F.col("score_sum") / F.col("row_count")).alias("avg_sentiment"),
    )


def compact_sessions(
    spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
) -> None:
    """Merge the appended session fragments, rewriting only the affected date partitions."""
    recover_pending_appends(spark, path)
    recover_pending_rewrites(spark, path, layers.DATE_COLUMN)
    mergeable_df, final_df = _split_mergeable_and_final(
        layers.read_layer_or_empty(spark, path, SESSION), gap_seconds
    )
    if affected_dates := layers.collect_partition_values(mergeable_df, "event_date"):
        merged_df = _to_storage_schema(
            merge_fragments(mergeable_df, gap_seconds), is_merged=True
        )
        output_df = merged_df.unionByName(
            final_df.filter(F.col("event_date").isin(affected_dates))
        )
        rewrite_partitions(output_df, path, layers.DATE_COLUMN, affected_dates)


def _to_storage_schema(sessions_df: DataFrame, is_merged: bool) -> DataFrame:
    """Add the `is_merged` flag and the partition column, the UTC date of the last post."""
    last_date = utc_date(F.col("last_post_at"))
    return sessions_df.withColumns(
        {"is_merged": F.lit(is_merged), "event_date": last_date}
    )


def _split_mergeable_and_final(
    df: DataFrame, gap_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those within the gap of their author's unmerged time range, and the rest."""
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    bounds_df = (
        df.filter(~F.col("is_merged"))
        .groupBy(F.col("author_id").alias("active_id"))
        .agg(
            (F.min("first_post_at") - gap).alias("since"),
            (F.max("last_post_at") + gap).alias("until"),
        )
    )
    bounds_df = broadcast_if_small(bounds_df)
    overlaps = (
        (F.col("author_id") == F.col("active_id"))
        & (F.col("last_post_at") >= F.col("since"))
        & (F.col("first_post_at") <= F.col("until"))
    )
    return df.join(bounds_df, overlaps, "left_semi"), df.join(
        bounds_df, overlaps, "left_anti"
    )
