"""Quarantine invalid broker records for repair and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.operators.bronze import with_rejection_reason
from moodlake.schemas import RECORD
from moodlake.sources import layers

_CLASSIFIED_RECORD = (
    StructType(list(RECORD)).add("reason", "string").add("verdict", "string")
)


def route_records(records: DataFrame, path: str) -> None:
    """Write each record, bytes unchanged, to `verdict=accepted` or `verdict=quarantined`.

    A single write produces both partitions, so each record is parsed once and lands in exactly one.
    Either partition can be replayed as a `FolderTopic`.
    """
    verdict = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    classified = with_rejection_reason(records).withColumn("verdict", verdict)
    layers.write_layer(classified, path, partition_by="verdict", grouped=True)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    """Return the quarantined records with their rejection `reason`."""
    return _read_by_verdict(spark, path, "quarantined")


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """Return the records that passed validation."""
    return _read_by_verdict(spark, path, "accepted").drop("reason")


def _read_by_verdict(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    records = layers.read_layer(spark, path, _CLASSIFIED_RECORD)
    return records.filter(F.col("verdict") == verdict).drop("verdict")
