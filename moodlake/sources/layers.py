"""Layers and tables stored as plain Parquet directories, usually partitioned by `event_date`."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.schemas import PROVENANCE
from moodlake.session import job_settings
from moodlake.sources import files, streamed

DATE_COLUMN = "event_date"

# Process a backlog in micro-batches of this many files, each committed separately.
MAX_FILES_PER_TRIGGER = 10_000

# File creation is slow on any storage, so even small writes distribute their dates across cores.
PARTITIONED_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# About a thousand compressed posts; anything smaller is not worth the task overhead.
MIN_TASK_BYTES = 128 * 1024

# Hidden table metadata: append staging directory, staging-complete marker and batch commit log.
APPENDING = "_appending"
READY = "_READY"
BATCHES = "_batches"

_EXPIRY_MARKER = "_expired_before_"
_PROVENANCE_MARKER = "_with_provenance"
_SINK_METADATA_DIR = "_spark_metadata"


def read_layer(
    spark: SparkSession, path: str, schema: StructType, *, with_expired: bool = False
) -> DataFrame:
    """Read a layer with its declared schema, filling missing columns with nulls.

    If `arm` or `model_version` was ever written to the layer, both columns are included.
    """
    markers = files.list_names(spark, path, "_*")
    schema = _resolve_schema(schema, markers)
    with job_settings(spark):
        df = spark.read.schema(schema).parquet(path)
    return (df if with_expired else _filter_unexpired(df, markers)).select(
        *schema.names
    )


def read_layer_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Like `read_layer`, but return an empty DataFrame if the path does not exist yet."""
    if files.exists(spark, path):
        return read_layer(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows is empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def read_layer_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = MAX_FILES_PER_TRIGGER,
    *,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream a layer's committed files, oldest first; `files_per_batch=None` means no limit.

    Pass the reader's `checkpoint` if another stream writes the layer, so that rows compacted or
    backfilled later are not treated as new.
    """
    markers = files.list_names(spark, path, "_*")
    source = path
    schema = _resolve_schema(schema, markers)
    if files.is_file(spark, path):
        # Spark only streams from directories and globs, so match the single file with a glob.
        parent_dir, _, name = files.qualify_path(spark, path).rpartition("/")
        source = f"{parent_dir}/{{{name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(source)
    if checkpoint and streamed.has_stream_writer(spark, path):
        df = df.filter(streamed.register_stream_reader(spark, path, checkpoint))
    return _filter_unexpired(df, markers).select(*schema.names)


def spread(rows: DataFrame, path: str) -> DataFrame:
    """Repartition rows read from `path` for expensive per-row work if it is a single file.

    Each row group is read by one task, so a file with one row group would be parsed or scored on
    a single core. Directories and files with enough row groups are not shuffled.
    """
    spark = rows.sparkSession
    group_sizes = (
        files.get_row_group_sizes(spark, path) if files.is_file(spark, path) else []
    )
    num_tasks = min(
        spark.sparkContext.defaultParallelism, sum(group_sizes) // MIN_TASK_BYTES
    )
    return rows.repartition(num_tasks) if num_tasks > 2 * len(group_sizes) else rows


def list_partitions(
    spark: SparkSession, path: str, partition_by: str = DATE_COLUMN
) -> list[str]:
    """List partition values as strings; empty for an unpartitioned or missing table."""
    prefix = f"{partition_by}="
    return [
        name.removeprefix(prefix)
        for name in files.list_names(spark, path, f"{prefix}*")
    ]


def list_appended_partitions(
    spark: SparkSession, path: str, partition_by: str
) -> list[str]:
    """List partition values, as strings, with idempotent appends since their last rewrite."""
    appended_files = files.list_paths(
        spark, path, f"{partition_by}=*/{streamed.APPENDED_PREFIX}*"
    )
    return sorted({file.split("/")[-2].partition("=")[2] for file in appended_files})


def is_partitioned(
    spark: SparkSession, path: str, partition_by: str = DATE_COLUMN
) -> bool:
    """Return whether the table is partitioned, so a copy in the same layout needs no shuffle."""
    return files.count_glob_matches(spark, path, f"{partition_by}=*") > 0


def rebalance_for_write(rows: DataFrame, partition_by: str = DATE_COLUMN) -> DataFrame:
    """Rebalance rows by the partition column so that a write produces few, well-sized files.

    Adaptive execution splits skewed partitions and coalesces small ones. It sizes them by bytes,
    so expensive per-row work, such as scoring, should run before this step.
    """
    return rows.hint("rebalance", partition_by)


def write_layer(
    rows: DataFrame,
    path: str,
    partition_by: str | None = DATE_COLUMN,
    *,
    grouped: bool = False,
) -> None:
    """Overwrite the entire table with `rows`.

    Pass `grouped` to skip the shuffle if each task's rows already fall into few partitions.
    """
    require_batch_table(rows.sparkSession, path)
    save(rows, path, "overwrite", partition_by, grouped=grouped)
    write_provenance_marker(rows, path)


def append_to_layer(
    rows: DataFrame,
    path: str,
    partition_by: str | None = DATE_COLUMN,
    *,
    grouped: bool = False,
) -> None:
    """Append rows to a table without modifying its existing files."""
    require_batch_table(rows.sparkSession, path)
    write_provenance_marker(rows, path)
    save(rows, path, "append", partition_by, grouped=grouped)


def write_provenance_marker(rows: DataFrame, path: str) -> None:
    """If `rows` has scorer provenance columns, mark the table so that readers include them."""
    if set(PROVENANCE.names) & set(rows.columns):
        files.touch(rows.sparkSession, f"{path}/{_PROVENANCE_MARKER}")


def replace_partitions(
    rows: DataFrame,
    path: str,
    partition_by: str = DATE_COLUMN,
    *,
    emptied: Collection[object] = (),
    grouped: bool = False,
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    `emptied` lists additional partitions to truncate, since `rows` cannot represent empty ones.
    """
    spark = rows.sparkSession
    require_rewritable(spark, path)
    write_provenance_marker(rows, path)
    save(rows, path, "overwrite", partition_by, grouped=grouped, overwrite="dynamic")
    for value in emptied:
        partition_dir = f"{path}/{partition_by}={value}"
        if files.exists(spark, partition_dir):
            rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )


def collect_partition_values(rows: DataFrame, *columns: str) -> list[str]:
    """Collect the distinct non-null partition values in `columns`, one per partition.

    Values are strings because remote servers can date a post outside Python's years 1 to 9999.
    """
    values = (
        rows.select(F.explode(F.array(*columns)).alias("value")).dropna().distinct()
    )
    return sorted(
        row[0] for row in values.select(F.col("value").cast("string")).collect()
    )


def mark_expired(spark: SparkSession, path: str, before: dt.date) -> None:
    """Write an expiry marker that excludes dates earlier than `before` from later reads."""
    files.touch(spark, f"{path}/{_EXPIRY_MARKER}{before.isoformat()}")


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the output path equals, contains or is nested under the input path."""
    shorter, longer = sorted(
        (f"{files.qualify_path(spark, p)}/" for p in (source, target)), key=len
    )
    if longer.startswith(shorter):
        raise ValueError(f"output {target} overlaps input {source}")


def require_plain_table(spark: SparkSession, path: str) -> None:
    """Raise if the path holds anything other than a table, or has a Spark file sink metadata log.

    File sink readers only see files in that log, so any other write there would be lost.
    """
    if files.exists(spark, f"{path}/{_SINK_METADATA_DIR}"):
        raise ValueError(f"{path} is written by a stream that keeps a log of its files")
    num_visible = files.count_glob_matches(spark, path, "[^._]*")
    if files.is_file(spark, path) or num_visible > files.count_glob_matches(
        spark, path, "{*=*,part-*}"
    ):
        raise ValueError(f"{path} is not a table folder")


def require_batch_table(spark: SparkSession, path: str) -> None:
    """Raise if a batch write target is not a plain table or is owned by a stream."""
    require_plain_table(spark, path)
    if streamed.has_stream_writer(spark, path):
        raise ValueError(
            f"{path} is written by a stream; batch jobs need a folder of their own"
        )


def require_rewritable(spark: SparkSession, path: str) -> None:
    """Raise unless the path is a plain table with no pending appends or lagging stream readers."""
    require_plain_table(spark, path)
    if list_pending_appends(spark, path):
        raise ValueError(
            f"{path} has a batch that is half added; run the job that writes it first"
        )
    streamed.require_readers_caught_up(spark, path)


def list_pending_appends(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each fully staged but uncommitted batch to its staging directory."""
    ready_markers = files.list_paths(spark, f"{path}/{APPENDING}", f"*/{READY}")
    batch_dirs = [marker.removesuffix(f"/{READY}") for marker in ready_markers]
    batches = {
        batch_dir.rpartition("/")[2].rpartition("-")[0]: batch_dir
        for batch_dir in batch_dirs
    }
    return {
        batch_id: batch_dir
        for batch_id, batch_dir in batches.items()
        if not files.exists(spark, f"{path}/{BATCHES}/{batch_id}")
    }


def save(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: str | None,
    *,
    grouped: bool = False,
    overwrite: str = "static",
) -> None:
    """Write rows as Parquet, optionally partitioned, without validating the target path."""
    if partition_by is None:
        with job_settings(rows.sparkSession):
            rows.write.parquet(path, mode)
        return
    output_df = rows if grouped else rebalance_for_write(rows, partition_by)
    writer = output_df.write.partitionBy(partition_by)
    with job_settings(rows.sparkSession, PARTITIONED_WRITE_SETTINGS):
        writer.option("partitionOverwriteMode", overwrite).parquet(path, mode)


def _resolve_schema(schema: StructType, markers: list[str]) -> StructType:
    provenance = PROVENANCE if _PROVENANCE_MARKER in markers else []
    return StructType(
        [*schema, *(field for field in provenance if field.name not in schema.names)]
    )


def _filter_unexpired(rows: DataFrame, markers: list[str]) -> DataFrame:
    expiry_markers = [name for name in markers if name.startswith(_EXPIRY_MARKER)]
    if not expiry_markers:
        return rows
    cutoff_date = dt.date.fromisoformat(expiry_markers[-1].removeprefix(_EXPIRY_MARKER))
    return rows.filter(F.col(DATE_COLUMN) >= F.lit(cutoff_date))
