"""Publish landed timeline pages to the post topic and maintain the polling cursors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators import timeline
from moodlake.plans.upserts import KeyedTable
from moodlake.sources.scratch import materialize
from moodlake.sources.topics import Topic


def publish_pages(pages: DataFrame, topic: Topic, cursors_path: str) -> None:
    """Publish every status in `pages`, then save each instance's highest ID.

    Delivery is at-least-once: cursors advance only after the messages are written, so a failure
    can make the poller refetch a status but never skip one.
    """
    topic.publish(timeline.to_messages(pages))
    advance_cursors(pages, read_cursors(pages.sparkSession, cursors_path), cursors_path)


def advance_cursors(
    pages: DataFrame, cursors: DataFrame, cursors_path: str
) -> DataFrame:
    """Advance `cursors` past the IDs in `pages`, save them, and return the old and new values."""
    updated_cursors = materialize(timeline.next_cursor(pages, cursors), "cursors")
    _cursor_table(cursors_path).merge(updated_cursors.withColumn("bucket", F.lit(0)))
    return updated_cursors


def read_cursors(spark: SparkSession, cursors_path: str) -> DataFrame:
    """Return the saved cursors, which mark where each instance's next poll should start."""
    return _cursor_table(cursors_path).read(spark).select(*schemas.CURSOR.names)


def _cursor_table(path: str) -> KeyedTable:
    return KeyedTable(path, schemas.SAVED_CURSOR, "instance", "bucket")
