"""Read input tables by name from a directory of `<name>.parquet` files or subdirectories.

A lake root also works as the data directory: the post tables resolve to its layers.
"""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.sources import files, layers

TABLE_SCHEMAS = {
    "timeline_pages": schemas.TIMELINE_PAGE,
    "poll_cursors": schemas.CURSOR,
    "topic_records": schemas.RECORD,
    "bronze_posts": schemas.BRONZE,
    "silver_posts": schemas.SILVER,
    "enriched_posts": schemas.ENRICHED,
    "sentiment_labels": schemas.VOTE,
    "valence_lexicon": schemas.LEXICON,
    "idiom_valences": schemas.IDIOM,
    "emoji_valences": schemas.EMOJI,
    "model_weights": schemas.MODEL_WEIGHT,
    "brand_terms": schemas.BRAND_TERM,
}

_LAKE_DIRS = {
    "timeline_pages": "pages",
    "poll_cursors": "checkpoints/cursors",
    "topic_records": "topic",
    "bronze_posts": "bronze",
    "silver_posts": "silver",
    "enriched_posts": "enriched",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path, falling back to the matching lake layer if only that exists."""
    table_path = get_table_path(data_dir, name)
    layer_path = f"{data_dir}/{_LAKE_DIRS.get(name, name)}"
    return (
        layer_path
        if not files.exists(spark, table_path) and files.exists(spark, layer_path)
        else table_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return layers.read_layer(
        spark, resolve_table_path(spark, data_dir, name), TABLE_SCHEMAS[name]
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Like `read_table`, but return None if the table does not exist."""
    table_exists = files.exists(spark, resolve_table_path(spark, data_dir, name))
    return read_table(spark, data_dir, name) if table_exists else None


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but repartition single-file input for parallel parsing or scoring."""
    return layers.spread(
        read_table(spark, data_dir, name), resolve_table_path(spark, data_dir, name)
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = layers.MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Read the named table's files as a stream, without copying them."""
    path = resolve_table_path(spark, data_dir, name)
    return layers.read_layer_stream(spark, path, TABLE_SCHEMAS[name], files_per_batch)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], fields: str
) -> DataFrame:
    """Create a DataFrame of literals that, unlike `createDataFrame`, needs no Python worker."""
    rows_json = F.lit(json.dumps(list(rows)))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{fields}>>"))
    )
