"""Idempotent, crash-safe batch appends.

Each batch is fully written to a hidden staging directory inside the table before its files are
moved into place. A later run completes any interrupted move, so no file is ever visible twice or
under two names. The table remains a plain Parquet directory and supports one writer at a time.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodlake.sources import files, layers, scratch
from moodlake.sources.rewrites import recover_pending_rewrites
from moodlake.sources.streamed import APPENDED_PREFIX


def append_idempotent(
    df: DataFrame,
    path: str,
    batch_id: int | str,
    partition_by: str | None = layers.DATE_COLUMN,
    *,
    grouped: bool = False,
) -> None:
    """Append `df` to a table unless `batch_id` has already been committed."""
    spark = df.sparkSession
    layers.require_plain_table(spark, path)
    if partition_by:
        recover_pending_rewrites(spark, path, partition_by)
    layers.write_provenance_marker(df, path)

    def write_batch(staging_dir: str) -> None:
        layers.save(df, staging_dir, "append", partition_by, grouped=grouped)

    add_files_idempotent(spark, path, batch_id, write_batch)


def add_files_idempotent(
    spark: SparkSession,
    root: str,
    batch_id: int | str,
    write_batch: Callable[[str], object],
) -> None:
    """Stage files with `write_batch` and commit them to the same relative paths under `root`.

    Batches that are already committed are skipped. One batch can span several tables under `root`.
    """
    if has_batch(spark, root, batch_id):
        return
    staging_dir = scratch.allocate_dir(f"{root}/{layers.APPENDING}", str(batch_id))
    write_batch(staging_dir)
    for depth in range(3):
        for path in files.list_paths(spark, staging_dir, "*/" * depth + "part-*"):
            parent_dir, _, suffix = path.rpartition("/part-")
            files.rename(spark, path, f"{parent_dir}/{APPENDED_PREFIX}{suffix}")
    files.touch(spark, f"{staging_dir}/{layers.READY}")
    recover_pending_appends(spark, root)
    scratch.delete_owned_dir(spark, staging_dir)


def has_batch(spark: SparkSession, root: str, batch_id: int | str) -> bool:
    """Recover pending appends, then return whether the batch has been committed."""
    recover_pending_appends(spark, root)
    return files.exists(spark, f"{root}/{layers.BATCHES}/{batch_id}")


def count_batches(spark: SparkSession, root: str) -> int:
    """Recover pending appends, then return the number of committed batches."""
    recover_pending_appends(spark, root)
    return files.count_glob_matches(spark, f"{root}/{layers.BATCHES}", "*")


def recover_pending_appends(spark: SparkSession, root: str) -> None:
    """Move every fully staged batch into place and mark it as committed."""
    for batch_id, staging_dir in layers.list_pending_appends(spark, root).items():
        files.move_contents(spark, staging_dir, root)
        files.touch(spark, f"{root}/{layers.BATCHES}/{batch_id}")
