"""File utilities built on the Hadoop FileSystem API, so any URI scheme Spark supports works."""

from collections.abc import Sequence
from contextlib import closing
from functools import cache

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = _get_path_class(spark._jvm)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so that equivalent paths compare equal."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in `folder` matching a glob, or an empty list if it doesn't exist."""
    return sorted(
        status.getPath().getName() for status in _glob_status(spark, folder, pattern)
    )


def count_glob_matches(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the names `list_names` would return, without fetching each from the JVM."""
    return len(_glob_status(spark, folder, pattern))


def get_row_group_sizes(spark: SparkSession, path: str) -> list[int]:
    """Read the compressed size of each row group from a Parquet file's footer."""
    parquet, (_, hadoop_path) = spark._jvm.org.apache.parquet.hadoop, get_fs_and_path(
        spark, path
    )
    input_file = parquet.util.HadoopInputFile.fromPath(
        hadoop_path, spark._jsc.hadoopConfiguration()
    )
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        return [row_group.getCompressedSize() for row_group in reader.getRowGroups()]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it doesn't already exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the full paths under `folder` that match a glob pattern."""
    return [
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    ]


def get_modification_time(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a small file, overwriting any existing contents."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not already exist."""
    fs, hadoop_path = get_fs_and_path(spark, source)
    if not fs.rename(hadoop_path, _get_path_class(spark._jvm)(target)):
        raise OSError(f"could not move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move non-hidden entries from `source` to `target`, merging directories with the same name."""
    for name in list_names(spark, source, "[^._]*"):
        # A file present in both was already copied by a non-atomic (copy, then delete) rename.
        if not exists(spark, f"{target}/{name}"):
            rename(spark, f"{source}/{name}", f"{target}/{name}")
        elif not is_file(spark, f"{source}/{name}"):
            move_contents(spark, f"{source}/{name}", f"{target}/{name}")


@cache
def _get_path_class(jvm: JVMView) -> JavaClass:
    """Return the Hadoop `Path` class, cached because each name segment costs a Py4J round trip."""
    return jvm.org.apache.hadoop.fs.Path


def _glob_status(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = get_fs_and_path(spark, f"{folder}/{pattern}")
    return fs.globStatus(hadoop_path) or []
