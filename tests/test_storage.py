"""Tests for layer I/O, scratch tables and crash-safe partition rewrites."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from moodlake import schemas
from moodlake.operators.bronze import to_bronze
from moodlake.session import job_settings, run_concurrently
from moodlake.sources import layers, rewrites, scratch
from moodlake.sources.topics import FolderTopic
from moodlake.streaming.ingest import stream_bronze
from tests.builders import at, day, make_post, make_record, records, silver
from tests.compare import get_data_file_mtimes, collect_rows


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(2), "kept")
    with scratch.scratch_scope(spark):
        file = Path(
            urlparse(scratch.materialize(spark.range(3), "scoped").inputFiles()[0]).path
        )
        assert file.exists() and file.is_relative_to(
            urlparse(scratch.get_shared_dir(spark)).path
        )
    assert not file.parent.exists() and unscoped_df.count() == 2


def test_scratch_tables_of_concurrent_jobs_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(spark):
        [df] = run_concurrently(
            spark, [lambda: scratch.materialize(spark.range(3), "scoped")]
        )
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()


def test_job_settings_preserve_user_config_and_are_reverted_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with job_settings(spark, {user_key: "99", unset_key: "7"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "7")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_only_large_file_with_too_few_row_groups_is_repartitioned(
    spark, data_root, tmp_path
):
    def is_repartitioned(path) -> bool:
        df = layers.read_layer(spark, str(path), schemas.SILVER)
        return layers.spread(df, str(path)) is not df

    posts = pq.read_table(data_root / "sf0.1" / "silver_posts.parquet")
    pq.write_table(posts, tmp_path / "whole.parquet")
    pq.write_table(posts, tmp_path / "grouped.parquet", row_group_size=500)
    pq.write_table(posts.slice(0, 10), tmp_path / "small.parquet")
    assert is_repartitioned(tmp_path / "whole.parquet") == (
        spark.sparkContext.defaultParallelism > 2
    )
    assert not any(
        is_repartitioned(tmp_path / name)
        for name in ("grouped.parquet", "small.parquet", "")
    )


@pytest.mark.parametrize("as_stream", [False, True])
def test_large_partition_is_written_by_multiple_tasks_and_small_partition_by_one(
    spark, tmp_path, as_stream
):
    topic = FolderTopic(f"{tmp_path}/topic")
    bronze_path = tmp_path / "bronze"
    skewed_records = [
        make_record(n, None, at(2 if n % 100 == 0 else 1)) for n in range(8_000)
    ]
    records(spark, skewed_records).repartition(8).write.parquet(topic.path)
    small_task_conf = {
        "spark.sql.files.minPartitionNum": "8",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with job_settings(spark, small_task_conf):
        if as_stream:
            stream_bronze(
                topic.stream(spark), str(bronze_path), f"{tmp_path}/state"
            ).awaitTermination()
        else:
            layers.write_layer(to_bronze(topic.read(spark)), str(bronze_path))
    hot_file_count, cold_file_count = (
        len(get_data_file_mtimes(bronze_path / f"event_date={day(n)}")) for n in (1, 2)
    )
    assert hot_file_count > 1 and cold_file_count == 1
    assert layers.read_layer(spark, str(bronze_path), schemas.BRONZE).count() == len(
        skewed_records
    )


def test_cluster_without_shared_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_only_owned_dirs_can_be_deleted(spark, tmp_path):
    owned_dir = scratch.allocate_dir(str(tmp_path), "own")
    for args in [(str(tmp_path),), (owned_dir, ".."), (owned_dir, "../other")]:
        with pytest.raises(ValueError, match="refusing"):
            scratch.delete_owned_dir(spark, *args)
    assert tmp_path.exists()


def test_non_table_path_is_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(ValueError, match="not a table folder"):
            layers.write_layer(silver(spark, [make_post("1")]), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_outputs_must_not_overlap_inputs(spark, tmp_path):
    layers.require_disjoint_paths(
        spark, f"{tmp_path}/silver", f"{tmp_path}/silver_scored"
    )
    for target in (
        f"file:{tmp_path}/silver/",
        str(tmp_path),
        f"{tmp_path}/silver/inner",
    ):
        with pytest.raises(ValueError, match="overlaps"):
            layers.require_disjoint_paths(spark, f"{tmp_path}/silver", target)


def test_missing_input_raises_but_missing_output_reads_as_empty(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        layers.read_layer(spark, f"{tmp_path}/typo", schemas.SILVER)
    assert layers.read_layer_or_empty(
        spark, f"{tmp_path}/new", schemas.SILVER
    ).isEmpty()


def test_interrupted_rewrite_is_recovered_exactly_once(
    spark, tmp_path, crash_in_next_swap
):
    path = str(tmp_path)

    def read_stored_rows() -> list[tuple]:
        return collect_rows(
            layers.read_layer(spark, path, schemas.SILVER), "post_id", "event_date"
        )

    layers.write_layer(
        silver(spark, [make_post("1"), make_post("2", created_at=at(2))]), path
    )
    moved_df = silver(spark, [make_post("1", created_at=at(3))])
    with crash_in_next_swap():
        rewrites.rewrite_partitions(moved_df, path, "event_date", [day(1), day(3)])
    rewrites.recover_pending_rewrites(spark, path, "event_date")
    assert read_stored_rows() == [("1", day(3)), ("2", day(2))]

    replacement_df = silver(spark, [make_post("3", created_at=at(3))])
    rewrites.rewrite_partitions(replacement_df, path, "event_date", [day(3)])
    rewrites.recover_pending_rewrites(spark, path, "event_date")
    assert read_stored_rows() == [("2", day(2)), ("3", day(3))]
