"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# A status with duplicate keys is still valid JSON: the last value wins.
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Settings for reading and writing layers. Applied per job to externally created sessions.
JOB_SETTINGS = {
    # Unlike the INT96 default, this type gets min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    _ALLOW_DUPLICATE_KEYS_CONF: "true",
    # Listing a few months of date partitions on the driver is faster than starting a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

SESSION_SETTINGS = {
    **JOB_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression more than doubles planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "moodlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session, deferring to spark-submit if `master` is omitted."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def allow_duplicate_json_keys() -> None:
    """Allow duplicate keys when parsing variants, unless the option is already set.

    Plans are evaluated lazily, so the setting must outlive the function that builds the plan.
    """
    conf = SparkSession.active().conf
    if conf.get(_ALLOW_DUPLICATE_KEYS_CONF, None) is None:
        conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


@contextmanager
def job_settings(
    spark: SparkSession, extra: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply `JOB_SETTINGS` and `extra` without overriding values the user has set.

    A streaming query started inside the block keeps these settings for its lifetime.
    """
    defaults = {**JOB_SETTINGS, **(extra or {})}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with job_settings(spark), ThreadPoolExecutor(
        max_workers=max(len(targets), 1)
    ) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
