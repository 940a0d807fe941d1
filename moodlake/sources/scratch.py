"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Writing an intermediate result there cuts its lineage in a way that survives the loss of any
executor. This is the only module that deletes, and only inside folders it handed out itself.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from moodlake.sources import files

_owned_dirs: set[str] = set()
_materialized_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="moodlake-"))
    return sc.getCheckpointDir()


def allocate_dir(parent: str, prefix: str) -> str:
    """Allocate a unique path under `parent` that this run owns and may delete."""
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    _owned_dirs.add(path)
    return path


def allocate_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Allocate a path in the shared directory, deleted when the enclosing `scratch_scope` exits."""
    path = allocate_dir(f"{get_shared_dir(spark)}/moodlake", prefix)
    scope_dirs = _scope.get()
    if scope_dirs is not None:
        scope_dirs.append(path)
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = allocate_scratch_dir(spark, prefix)
    df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_dirs[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results no longer in use; ignore other DataFrames."""
    for df in dfs:
        if path := _materialized_dirs.pop(df, None):
            delete_owned_dir(df.sparkSession, path)


def replace_materialized(
    previous_df: DataFrame, df: DataFrame, prefix: str
) -> DataFrame:
    """Materialize the next iteration's result, then release the previous one."""
    materialized_df = materialize(df, prefix)
    release(previous_df)
    return materialized_df


def delete_owned_dir(spark: SparkSession, path: str, child: str | None = None) -> None:
    """Delete a directory owned by this run, or one direct child of it. Raise for any other path."""
    if path not in _owned_dirs or (
        child is not None and ("/" in child or child == "..")
    ):
        raise ValueError(f"refusing to delete what this run did not make: {path}")
    fs, hadoop_path = files.get_fs_and_path(spark, f"{path}/{child}" if child else path)
    fs.delete(hadoop_path, True)
    if not child:
        _owned_dirs.remove(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit. Consume results inside the block."""
    scope_dirs: list[str] = []
    token = _scope.set(scope_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in _owned_dirs.intersection(scope_dirs):
            delete_owned_dir(spark, path)
