"""Retention and compaction for date-partitioned layers."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.functions.posts import engagement
from moodlake.operators.joins import join_lookup
from moodlake.schemas import SILVER
from moodlake.sources import files, layers
from moodlake.sources.appends import recover_pending_appends
from moodlake.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from moodlake.sources.scratch import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


def retention_cutoff_date(as_of: dt.datetime, days: int) -> dt.date:
    """Return the oldest date within a retention period of `days` days."""
    return as_of.astimezone(dt.UTC).date() - dt.timedelta(days)


def expire_dates(spark: SparkSession, path: str, cutoff: dt.date) -> list[str]:
    """Expire a layer's partitions dated before `cutoff` and return their directory names.

    The cutoff is recorded atomically in the layer, after which readers skip those dates, including
    late-arriving rows. No files are deleted, so this is safe alongside a running stream, whose log
    would otherwise reference missing files. The returned directories are no longer read and can be
    archived or purged by the storage owner.
    """
    dates = layers.list_partitions(spark, path)
    # Years after 9999 are written with a plus sign, which sorts before all digits.
    expired = [
        date for date in dates if date < cutoff.isoformat() and not date.startswith("+")
    ]
    if dates:
        layers.mark_expired(spark, path, cutoff)
    return [f"{layers.DATE_COLUMN}={date}" for date in expired]


def rows_per_date(df: DataFrame, count_column: str) -> DataFrame:
    """Return the row count per date in a column named `count_column`."""
    return df.groupBy("event_date").agg(F.count("*").alias(count_column))


def file_stats(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the `files`, `bytes` and `rows` totals per date without reading any data columns."""
    per_file = layers.read_layer(spark, path, schema).groupBy(
        "event_date", "_metadata.file_name", "_metadata.file_size"
    )
    return (
        per_file.count()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


def compact_layer(
    spark: SparkSession,
    path: str,
    schema: StructType,
    into: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files and return `files_before` and `files_after` per date partition.

    By default the layer is compacted in place, rewriting only partitions with too many files.
    Do this between runs of the streams that write and read the layer; they resume unaffected. A
    layer with a Spark file sink log must be compacted `into` a copy, in which case each run copies
    only the partitions that have grown. In both modes, the next run completes an interrupted one.
    """
    if into is None:
        layers.require_plain_table(spark, path)
        recover_pending_appends(spark, path)
        recover_pending_rewrites(spark, path, layers.DATE_COLUMN)
    else:
        layers.require_disjoint_paths(spark, path, into)
    target_files = F.least("files", F.ceil(F.col("bytes") / target_bytes))
    stats_before = materialize(
        file_stats(spark, path, schema).withColumn("wanted", target_files), "files"
    )

    if into is None:
        to_compact = stats_before.filter(F.col("files") >= 2 * F.col("wanted"))
    elif files.exists(spark, into):
        to_compact = stats_before.join(
            file_stats(spark, into, schema), ["event_date", "rows"], "left_anti"
        )
    else:
        to_compact = stats_before
    _merge_files(to_compact.select("event_date", "wanted"), path, schema, into)

    stats_after = file_stats(
        spark, into if into and files.exists(spark, into) else path, schema
    )
    return stats_before.select("event_date", F.col("files").alias("files_before")).join(
        stats_after.select("event_date", F.col("files").alias("files_after")),
        "event_date",
    )


def compact_silver(spark: SparkSession, path: str) -> DataFrame:
    """Compact a silver layer in place and return content statistics and file counts per date."""
    file_counts = compact_layer(spark, path, SILVER)
    by_date = layers.read_layer(spark, path, SILVER).groupBy("event_date")
    content_stats = by_date.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("post_id").alias("posts"),
        F.sum(engagement()).alias("engagement"),
    )
    return content_stats.join(file_counts, "event_date")


def _merge_files(
    to_compact: DataFrame, path: str, schema: StructType, into: str | None
) -> None:
    """Rewrite each date partition in `to_compact` as at most `wanted` files."""
    files_by_date = dict(
        to_compact.select(F.col("event_date").cast("string"), "wanted").collect()
    )
    if not files_by_date:
        return

    def repartition_for_write(df: DataFrame) -> DataFrame:
        # Hash the source file and row index so that identical rows also spread across output files.
        position_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        return (
            join_lookup(df.withColumn("place", position_hash), to_compact, "event_date")
            .repartition(
                sum(files_by_date.values()), "event_date", F.pmod("place", "wanted")
            )
            .select(*df.columns)
        )

    layer = layers.read_layer(to_compact.sparkSession, path, schema)
    source = layer.filter(F.col("event_date").isin(*files_by_date))
    if into is None:
        rewrite_partitions(
            source, path, layers.DATE_COLUMN, files_by_date, repartition_for_write
        )
    else:
        layers.replace_partitions(repartition_for_write(source), into, grouped=True)
