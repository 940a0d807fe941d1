"""Helpers for starting checkpointed streaming queries.

Every job takes a trigger `interval`. None processes all available data and then stops. A duration
such as "30 seconds" keeps the query running and triggers a micro-batch at that interval.
"""

from collections.abc import Callable, Sequence
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodlake.session import job_settings
from moodlake.sources import layers, streamed
from moodlake.sources.appends import append_idempotent
from moodlake.sources.scratch import scratch_scope

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


def append_by_date(
    df: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None,
    *,
    grouped: bool = False,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply `prepare` to each batch and append it exactly once to rewritable date partitions."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_idempotent(prepare(batch_df), path, batch_id, grouped=grouped)

    return for_each_batch(df, append_batch, checkpoint, interval, owns=[path])


def append_with_file_sink(
    df: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append exactly once using Spark's file sink, whose output files cannot be rewritten.

    In return, readers use its metadata log instead of listing files, and see only complete batches.
    """
    writer = df.writeStream.format("parquet").partitionBy(layers.DATE_COLUMN)
    with job_settings(df.sparkSession, layers.PARTITIONED_WRITE_SETTINGS):
        return _configure_writer(writer, checkpoint, interval).start(path)


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
    *,
    owns: Sequence[str] = (),
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID.

    `process_batch` must be idempotent, because the last batch may be replayed. Scratch tables are
    dropped after every batch so they don't accumulate in a long-running stream. The tables in
    `owns` are registered to this stream's checkpoint. If another checkpoint or job has written to
    one of them, the stream fails before writing anything.
    """
    spark = df.sparkSession
    batch_aqe_setting = spark.conf.get(_AQE_ENABLED_CONF)
    registration = Future()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        registration.result()
        # Stateful streams disable adaptive query execution (AQE). Restore it for the batch jobs
        # that write the output, which need it to split skewed partitions and coalesce small ones.
        batch_spark = batch_df.sparkSession
        stream_aqe_setting = batch_spark.conf.get(_AQE_ENABLED_CONF)
        batch_spark.conf.set(_AQE_ENABLED_CONF, batch_aqe_setting)
        try:
            with scratch_scope(batch_spark):
                process_batch(batch_df, batch_id)
        finally:
            batch_spark.conf.set(_AQE_ENABLED_CONF, stream_aqe_setting)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(run_batch)
    with job_settings(spark):
        query = _configure_writer(writer, checkpoint, interval).start()
    # The query ID is only available after start, so the first batch waits for writer registration.
    try:
        for path in owns:
            streamed.register_stream_writer(spark, path, query.id)
    except BaseException as exc:
        registration.set_exception(exc)
        query.stop()
        raise
    registration.set_result(None)
    return query


def _configure_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)
