"""Audit which streaming run wrote each row, using the layer's file metadata."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.operators.grouping import union_all
from moodlake.operators.joins import join_lookup
from moodlake.sources.scratch import materialize


def label_runs(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Label each row with the run that wrote it, given a snapshot of the layer after each run.

    Returns the last snapshot with a 1-based `run` column. Streams only append files, so a row is
    attributed to the first run whose snapshot contains its file.
    """
    file_col = F.col("_metadata.file_path").alias("file")
    file_runs = union_all(
        snapshot.select(file_col, F.lit(run).alias("run"))
        for run, snapshot in enumerate(snapshots, 1)
    )
    first_seen = materialize(
        file_runs.groupBy("file").agg(F.min("run").alias("run")), "runs"
    )
    return join_lookup(snapshots[-1].select("*", file_col), first_seen, "file").drop(
        "file"
    )


def count_rows_by_run(snapshots: Sequence[DataFrame]) -> DataFrame:
    """Count the rows added per run and date, with a running total for each date."""
    counts = (
        label_runs(snapshots)
        .groupBy("run", "event_date")
        .agg(F.count("*").alias("rows_added"))
    )
    cumulative_window = Window.partitionBy("event_date").orderBy("run")
    return counts.withColumn("rows_total", F.sum("rows_added").over(cumulative_window))
