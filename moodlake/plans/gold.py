"""Build the gold layer: the star schema and the pre-aggregated dashboard tables."""

from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators import marts, star
from moodlake.operators.grouping import union_all
from moodlake.session import run_concurrently
from moodlake.sources import files, layers
from moodlake.sources.appends import append_idempotent
from moodlake.sources.scratch import materialize

POSTS_VIEW = "v_silver_posts"


class Mart(NamedTuple):
    """Dashboard table definition: a function that builds it from scored posts, and its key."""

    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]


MARTS = {
    "sentiment_by_hour": Mart(marts.sentiment_by_hour, ("hour_start",)),
    "sentiment_by_day": Mart(marts.sentiment_by_day, ("event_date",)),
    "sentiment_by_tag": Mart(marts.sentiment_by_tag, ("tag_name",)),
    "sentiment_by_author": Mart(marts.sentiment_by_author, ("author_id",)),
    "post_volume_rollup": Mart(marts.post_volume, ("grain", "year", "month", "day")),
}


class DataTestError(RuntimeError):
    """Raised when a written table fails a data quality check."""


def register_posts_view(
    spark: SparkSession, posts_path: str, name: str = POSTS_VIEW
) -> DataFrame:
    """Register a posts layer as a temp view without copying it. Unscored silver has null scores.

    The file listing is fixed at registration, so re-register the view to pick up new files.
    """
    posts = layers.read_layer(spark, posts_path, schemas.ENRICHED)
    posts.createOrReplaceTempView(name)
    return posts


def build_gold(spark: SparkSession, posts_path: str, gold_path: str) -> None:
    """Rebuild the five star tables from an enriched or unscored silver layer.

    The writes run concurrently and each reads only the columns it needs. Fact tables are
    partitioned by date, which needs no shuffle if the input is also date-partitioned.
    """
    tables = star.star_tables(register_posts_view(spark, posts_path))
    is_partitioned = layers.is_partitioned(spark, posts_path)
    for name in tables:
        layers.require_disjoint_paths(spark, posts_path, f"{gold_path}/{name}")

    def write_table(name: str) -> None:
        partition_by = layers.DATE_COLUMN if name in star.FACTS else None
        layers.write_layer(
            tables[name], f"{gold_path}/{name}", partition_by, grouped=is_partitioned
        )

    run_concurrently(spark, [partial(write_table, name) for name in tables])


def extend_gold(gold_path: str, posts: DataFrame, batch_id: int) -> None:
    """Append a batch of posts to the star tables, with the same result as a full rebuild.

    Safe to retry: fact appends are idempotent per `batch_id`, and only missing dimension rows are
    inserted. Dimensions are written first, so readers never see orphaned fact rows.
    """
    spark = posts.sparkSession
    tables = star.star_tables(
        materialize(layers.rebalance_for_write(posts), "new-posts")
    )

    def append_dimension(name: str) -> None:
        path = f"{gold_path}/{name}"
        existing = layers.read_layer_or_empty(spark, path, schemas.STAR_SCHEMAS[name])
        new_rows = star.find_new_dimension_rows(tables[name], existing)
        layers.append_to_layer(_sort_by_key(new_rows), path, partition_by=None)

    def append_fact(name: str) -> None:
        append_idempotent(tables[name], f"{gold_path}/{name}", batch_id, grouped=True)

    run_concurrently(
        spark, [partial(append_dimension, name) for name in star.DIMENSIONS]
    )
    run_concurrently(spark, [partial(append_fact, name) for name in star.FACTS])


def refresh_gold_dates(
    spark: SparkSession, posts_path: str, gold_path: str, dates: Collection[object]
) -> None:
    """Overwrite only the given date partitions of both fact tables from the enriched layer.

    Dimensions span all dates, so they are fully rebuilt, reading only the columns they need.
    """
    posts = layers.read_layer_or_empty(spark, posts_path, schemas.ENRICHED)
    dates = sorted(map(str, dates))
    facts = star.star_tables(posts.filter(F.col("event_date").isin(dates)))
    dimensions = star.star_tables(posts)

    def refresh_table(name: str) -> None:
        path = f"{gold_path}/{name}"
        if name in star.FACTS:
            # Empty partitions differ per fact table: a date can still have posts but no tags.
            empty_dates = set(dates).difference(
                layers.collect_partition_values(facts[name], "event_date")
            )
            layers.replace_partitions(
                facts[name], path, emptied=empty_dates, grouped=True
            )
        else:
            layers.write_layer(_sort_by_key(dimensions[name]), path, partition_by=None)

    run_concurrently(
        spark,
        [partial(refresh_table, name) for name in (*star.FACTS, *star.DIMENSIONS)],
    )


def _sort_by_key(dimension: DataFrame) -> DataFrame:
    return dimension.sortWithinPartitions(dimension.columns[0])


def read_gold(spark: SparkSession, gold_path: str) -> star.Star:
    """Read the five star tables, keyed by name."""
    read_tasks = [
        partial(layers.read_layer, spark, f"{gold_path}/{name}", schema)
        for name, schema in schemas.STAR_SCHEMAS.items()
    ]
    return dict(
        zip(schemas.STAR_SCHEMAS, run_concurrently(spark, read_tasks), strict=True)
    )


def register_gold(spark: SparkSession, gold_path: str) -> None:
    """Register each star table and existing dashboard table as a temp view of the same name."""
    for name, table in read_gold(spark, gold_path).items():
        table.createOrReplaceTempView(name)
    empty_posts = layers.create_empty_df(spark, schemas.ENRICHED)
    for name in MARTS.keys() & set(files.list_names(spark, gold_path)):
        schema = MARTS[name].build(empty_posts).schema
        layers.read_layer(spark, f"{gold_path}/{name}", schema).createOrReplaceTempView(
            name
        )


def refresh_marts(posts: DataFrame, gold_path: str) -> DataFrame:
    """Overwrite the five dashboard tables and return each one's `row_count` and `posts_sum`.

    Raises `DataTestError` if a written table has duplicate keys.
    """
    spark = posts.sparkSession

    def refresh_mart(name: str, mart: Mart) -> DataFrame:
        table = mart.build(posts)
        path = f"{gold_path}/{name}"
        layers.write_layer(table, path, partition_by=None)
        written = layers.read_layer(spark, path, table.schema)
        per_key = written.groupBy(*mart.key).agg(
            F.count("*").alias("n"), F.sum("posts").alias("p")
        )
        return per_key.agg(
            F.lit(name).alias("table_name"),
            F.zeroifnull(F.sum("n")).alias("row_count"),
            F.zeroifnull(F.sum("p")).alias("posts_sum"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
        )

    audits = run_concurrently(
        spark, [partial(refresh_mart, *item) for item in MARTS.items()]
    )
    summary = materialize(union_all(audits), "mart-summary")
    failed = summary.filter(F.col("repeated_keys") > 0).collect()
    if failed:
        raise DataTestError(
            f"repeated keys in {', '.join(row.table_name for row in failed)}"
        )
    return summary.drop("repeated_keys")
