"""The post topic, backed by Kafka or by a Parquet directory with the Kafka record schema.

Both provide at-least-once delivery and stream the columns of `schemas.RECORD`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.schemas import RECORD
from moodlake.sources import layers


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the classpath.

    `client` holds additional Kafka client settings, such as `security.protocol`.
    """

    brokers: str
    name: str
    client: Mapping[str, str] = field(default_factory=dict, repr=False)
    records_per_batch: int = 100_000_000
    records_per_task: int = 200_000

    def reader_options(self) -> dict[str, str]:
        """Return options to start at the earliest offset and split large backlogs across tasks."""
        return {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            "maxRecordsPerPartition": str(self.records_per_task),
        }

    def writer_options(self) -> dict[str, str]:
        """Return producer options: acks from all in-sync replicas, five retries, 5 ms linger."""
        return {
            **self._connection(),
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.linger.ms": "5",
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records that the broker still retains."""
        records = spark.read.format("kafka").options(**self.reader_options()).load()
        return records.select(*RECORD.names)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's records as a stream."""
        records = (
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )
        return records.select(*RECORD.names)

    def publish(self, messages: DataFrame) -> None:
        """Send the `key` and `value` of each message, blocking until all are acknowledged."""
        writer = messages.select("key", "value").write.format("kafka")
        writer.options(**self.writer_options()).save()

    def _connection(self) -> dict[str, str]:
        settings = {**self.client, "bootstrap.servers": self.brokers}
        return {f"kafka.{key}": value for key, value in settings.items()}


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for archives, replays and environments without a broker."""

    path: str
    name: str = "posts"
    files_per_batch: int = layers.MAX_FILES_PER_TRIGGER

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""
        return layers.spread(layers.read_layer(spark, self.path, RECORD), self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic's records as a stream, oldest file first."""
        records = layers.read_layer_stream(
            spark, self.path, RECORD, self.files_per_batch
        )
        return layers.spread(records, self.path)

    def publish(self, messages: DataFrame) -> None:
        """Append messages as records.

        With no broker to assign them, the offset is the page ID, the partition is the position in
        the page, and the timestamp is the page's fetch time. Each (partition, offset) pair is thus
        unique without coordination, and stable if a page is republished.
        """
        records = messages.select(
            F.lit(self.name).alias("topic"),
            F.col("position").alias("partition"),
            F.col("page_id").alias("offset"),
            F.col("fetched_at").alias("timestamp"),
            "key",
            "value",
        )
        layers.append_to_layer(records, self.path, partition_by=None)


Topic = KafkaTopic | FolderTopic


def topic_at(address: str) -> Topic:
    """Parse `kafka://host:port[,host:port]/name[?setting=value&...]` or a path into a topic."""
    if address and not address.startswith("kafka://"):
        return FolderTopic(address)
    location, _, query_string = address.removeprefix("kafka://").partition("?")
    brokers, _, name = location.partition("/")
    if not brokers or not name:
        raise ValueError(f"a topic needs brokers and a name, or a folder: {location!r}")
    return KafkaTopic(brokers, name, dict(parse_qsl(query_string)))
