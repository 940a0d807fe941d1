"""Registration of a table's streaming writer and readers.

A file source treats every new file as new rows. To allow compaction and backfills of a streamed
layer, the writer prefixes the files it appends, readers skip all other files created after their
first start, and no file is replaced until every reader has processed it.
"""

import hashlib
import json

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from moodlake.sources import files

APPENDED_PREFIX = "part-appended-"

_WRITER_MARKER = "_written_by_stream_"
_READERS_DIR = "_readers"


def has_stream_writer(spark: SparkSession, path: str) -> bool:
    """Return whether a stream is registered as the table's writer."""
    return files.count_glob_matches(spark, path, f"{_WRITER_MARKER}*") > 0


def register_stream_writer(spark: SparkSession, path: str, writer_id: str) -> None:
    """Register a stream as the table's only writer; raise if another job has written to it.

    A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for replays.
    """
    writer_markers = files.list_names(spark, path, f"{_WRITER_MARKER}*")
    if writer_markers == [f"{_WRITER_MARKER}{writer_id}"]:
        return
    if writer_markers:
        raise ValueError(f"{path} belongs to a stream with another checkpoint")
    if files.count_glob_matches(spark, path, "[^._]*"):
        raise ValueError(
            f"{path} was written by another job; this stream needs its own folder"
        )
    files.touch(spark, f"{path}/{_WRITER_MARKER}{writer_id}")


def register_stream_reader(spark: SparkSession, path: str, checkpoint: str) -> Column:
    """Register a stream as a reader and return a predicate for the rows it should process."""
    checkpoint = files.qualify_path(spark, checkpoint)
    marker = f"{path}/{_READERS_DIR}/{hashlib.sha256(checkpoint.encode()).hexdigest()}"
    has_started = files.count_glob_matches(spark, f"{checkpoint}/offsets", "[0-9]*")
    if not (has_started and files.exists(spark, marker)):
        files.write_text(spark, marker, checkpoint)
    registered_at = F.timestamp_millis(
        F.lit(files.get_modification_time(spark, marker))
    )
    is_preexisting = F.col("_metadata.file_modification_time") <= registered_at
    return F.col("_metadata.file_name").startswith(APPENDED_PREFIX) | is_preexisting


def require_readers_caught_up(spark: SparkSession, path: str) -> None:
    """Raise if any registered reader whose checkpoint still exists is lagging."""
    for marker in files.list_paths(spark, f"{path}/{_READERS_DIR}", "*"):
        checkpoint = files.read_text(spark, marker)
        has_checkpoint = checkpoint and files.exists(spark, checkpoint)
        if has_checkpoint and not _is_reader_caught_up(spark, path, checkpoint):
            raise ValueError(
                f"let the stream at {checkpoint} catch up before rewriting {path}"
            )


def _is_reader_caught_up(spark: SparkSession, path: str, checkpoint: str) -> bool:
    """Return whether the stream's source log is fully committed and lists every appended file."""

    def get_latest_batch_id(log_dir: str) -> int:
        names = files.list_names(spark, f"{checkpoint}/{log_dir}", "[0-9]*")
        return max((int(name.partition(".")[0]) for name in names), default=-1)

    def read_relative_paths(reader: DataFrameReader, location: str) -> DataFrame:
        return reader.load(location).select(F.substring_index("path", "/", -2))

    file_reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", f"{APPENDED_PREFIX}*"
    )
    if (committed_id := get_latest_batch_id("commits")) < 0:
        return not files.count_glob_matches(spark, path, "*=*")
    offset = files.read_text(
        spark, f"{checkpoint}/offsets/{committed_id}"
    ).splitlines()[-1]
    if json.loads(offset)["logOffset"] != get_latest_batch_id("sources/0"):
        return False
    log_reader = spark.read.format("json").schema("path string")
    processed_files = read_relative_paths(log_reader, f"{checkpoint}/sources/0")
    return read_relative_paths(file_reader, path).subtract(processed_files).isEmpty()
