"""Data quality checks and profiling for every layer."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import quality
from moodlake.operators.grouping import union_all
from moodlake.operators.star import star_tables
from moodlake.sources.tables import read_table_parallel, read_table

log = logging.getLogger(__name__)

# Measure freshness against a fixed timestamp, not the wall clock, so reports are reproducible.
AS_OF = dt.datetime(2025, 1, 27, tzinfo=dt.UTC)
MAX_AGE = dt.timedelta(minutes=15)

_TIME_COLUMNS = {
    "topic_records": "timestamp",
    "bronze_posts": "event_timestamp",
    "silver_posts": "created_at",
    "enriched_posts": "created_at",
}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the star schema; an empty result means all checks pass."""
    return quality.check_star_keys(
        star_tables(read_table(spark, data_dir, "enriched_posts"))
    )


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows a join would drop or duplicate for each foreign key in the star schema."""
    return quality.check_star_foreign_keys(
        star_tables(read_table(spark, data_dir, "enriched_posts"))
    )


def check_layer_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = AS_OF,
    max_age: dt.timedelta = MAX_AGE,
) -> DataFrame:
    """Return each layer's latest timestamp and whether it meets the freshness threshold."""

    def check_layer(layer: str, time_column: str) -> DataFrame:
        df = read_table(spark, data_dir, layer)
        result = quality.check_freshness(df, time_column, as_of, max_age)
        return result.select(F.lit(layer).alias("layer"), "*")

    return union_all(check_layer(*item) for item in _TIME_COLUMNS.items())


def check_offset_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broker offsets that are missing or duplicated in bronze."""
    return quality.check_offsets(read_table(spark, data_dir, "bronze_posts"))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each date's records from the broker through to silver."""
    return quality.reconcile_records(
        read_table_parallel(spark, data_dir, "topic_records")
    )


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each silver column by date."""
    return quality.column_profile(read_table(spark, data_dir, "silver_posts"))


def status_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in raw statuses and when each appeared."""
    return quality.schema_drift(read_table_parallel(spark, data_dir, "bronze_posts"))


def layer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the silver layer's schema and return its latest row in full."""
    silver = read_table(spark, data_dir, "silver_posts")
    log.info("columns of silver:\n%s", quality.describe_columns(silver))
    return quality.preview_layer(silver)
