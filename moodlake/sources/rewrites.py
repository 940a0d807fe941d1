"""Crash-safe, in-place rewrites of table partitions.

Spark commits overwritten partitions one at a time, so a crash mid-commit could lose or duplicate
rows when the table is the only copy. The new data is therefore fully staged in a hidden directory
inside the table first, and a later run completes any interrupted commit.
Assumes a single writer per table.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from moodlake.sources import files, layers, scratch

LayoutTransform = Callable[[DataFrame], DataFrame]

_APPLIED = "_APPLIED"
_EMPTY_PARTITION_MARKER = "_emptied_"


def rewrite_partitions(
    df: DataFrame,
    path: str,
    partition_by: str,
    partition_values: Collection[object],
    layout_transform: LayoutTransform | None = None,
) -> None:
    """Overwrite the partitions in `partition_values` with `df`, which may read the same table.

    Call `recover_pending_rewrites` before reading the existing data. `layout_transform` overrides
    how rows are distributed across files.
    """
    spark = df.sparkSession
    layers.require_rewritable(spark, path)
    staging_dir = scratch.allocate_dir(get_staging_dir(path), "rewrite")
    layers.save(df, staging_dir, "error", partition_by=None)
    staged_values = layers.collect_partition_values(
        spark.read.schema(df.schema).parquet(staging_dir), partition_by
    )
    for value in set(map(str, partition_values)).difference(staged_values):
        files.touch(spark, f"{staging_dir}/{_EMPTY_PARTITION_MARKER}{value}")
    files.touch(spark, f"{staging_dir}/{layers.READY}")
    _commit_staged_rewrite(spark, staging_dir, path, partition_by, layout_transform)
    # Delete the marker first so that a partially deleted directory never appears ready.
    scratch.delete_owned_dir(spark, staging_dir, layers.READY)
    scratch.delete_owned_dir(spark, staging_dir)


def get_staging_dir(path: str) -> str:
    """Return a table's rewrite staging directory. Leftovers of failed runs can be purged later."""
    return f"{path}/_staged"


def recover_pending_rewrites(spark: SparkSession, path: str, partition_by: str) -> None:
    """Commit any rewrites that an earlier run staged but did not finish."""
    for staging_dir in files.list_paths(spark, get_staging_dir(path), "*"):
        markers = files.list_names(spark, staging_dir, "_*")
        if layers.READY in markers and _APPLIED not in markers:
            _commit_staged_rewrite(spark, staging_dir, path, partition_by)
            files.touch(spark, f"{staging_dir}/{_APPLIED}")


def _commit_staged_rewrite(
    spark: SparkSession,
    staging_dir: str,
    path: str,
    partition_by: str,
    layout_transform: LayoutTransform | None = None,
) -> None:
    df = spark.read.parquet(staging_dir)
    markers = files.list_names(spark, staging_dir, f"{_EMPTY_PARTITION_MARKER}*")
    layers.replace_partitions(
        layout_transform(df) if layout_transform else df,
        path,
        partition_by,
        emptied=[marker.removeprefix(_EMPTY_PARTITION_MARKER) for marker in markers],
        grouped=layout_transform is not None,
    )
