"""The five dashboard marts, maintained incrementally instead of rebuilt from full history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.functions.posts import engagement
from moodlake.functions.times import utc_date, utc_hour
from moodlake.operators import marts
from moodlake.operators.grouping import union_all
from moodlake.plans.gold import MARTS, DataTestError
from moodlake.plans.incremental import IncrementalAggregate
from moodlake.session import run_concurrently
from moodlake.sources import files

_MEAN = ("posts", "avg_sentiment")
_MEASURES = {
    "sentiment_by_hour": _MEAN,
    "sentiment_by_day": (*_MEAN, "positive_posts", "neutral_posts", "negative_posts"),
    "sentiment_by_tag": _MEAN,
    "sentiment_by_author": (*_MEAN, "engagement"),
    "post_volume_rollup": ("posts",),
}


def live_marts_folder(gold_path: str) -> str:
    """Return the path of the live marts within a gold layer."""
    return f"{gold_path}/live_marts"


def load_marts(posts: DataFrame, gold_path: str) -> None:
    """Load a batch of scored posts into all five marts, handling late and duplicate posts.

    The result matches `refresh_marts` over all rows loaded so far. Each table's load is atomic
    and idempotent, so an interrupted load is safe to retry.
    """
    hour = utc_hour(F.col("created_at"))
    posts_with_time = posts.filter(hour.isNotNull())
    posts_with_author = posts.filter(F.col("author_id").isNotNull())
    inputs = {
        "sentiment_by_hour": posts_with_time.withColumns(
            {"hour_start": hour, "event_date": utc_date(hour)}
        ),
        "sentiment_by_day": posts,
        "sentiment_by_tag": marts.explode_tags(posts),
        "sentiment_by_author": posts_with_author.withColumn("engagement", engagement()),
        "post_volume_rollup": _period_members(posts),
    }
    tasks = [
        partial(table.load, inputs[name])
        for name, table in _mart_tables(gold_path).items()
    ]
    run_concurrently(posts.sparkSession, tasks)


def reload_marts(posts: DataFrame, gold_path: str) -> None:
    """Truncate the live marts and reload them from `posts`, if they exist in this gold layer.

    Loads are append-only, so removing posts requires a reload. Rerun it if interrupted.
    """
    spark = posts.sparkSession
    if files.exists(spark, live_marts_folder(gold_path)):
        run_concurrently(
            spark,
            [partial(table.clear, spark) for table in _mart_tables(gold_path).values()],
        )
        load_marts(posts, gold_path)


def read_marts(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Return the five marts, keyed by table name."""
    tables = {
        name: table.read(spark) for name, table in _mart_tables(gold_path).items()
    }
    return tables | {
        "sentiment_by_hour": tables["sentiment_by_hour"].drop("event_date"),
        "post_volume_rollup": marts.volume_by_period(
            tables["post_volume_rollup"], F.col("posts")
        ),
    }


def register_marts(spark: SparkSession, gold_path: str) -> None:
    """Register the live marts as temporary views by name, if they exist in this gold layer."""
    if files.exists(spark, live_marts_folder(gold_path)):
        for name, table in read_marts(spark, gold_path).items():
            table.createOrReplaceTempView(name)


def validate_marts(spark: SparkSession, gold_path: str) -> DataFrame:
    """Return the union of all marts, tagged with `table_name` and with missing columns as null.

    Raises `DataTestError` if a table has duplicate keys.
    """
    tables = read_marts(spark, gold_path)
    keys = list(dict.fromkeys(key for mart in MARTS.values() for key in mart.key))
    tagged = (
        table.withColumn("table_name", F.lit(name)) for name, table in tables.items()
    )
    combined = union_all(tagged, fill_missing=True)
    if (
        duplicate := combined.groupBy("table_name", *keys)
        .count()
        .filter(F.col("count") > 1)
        .first()
    ):
        raise DataTestError(f"repeated keys in {duplicate.table_name}")
    return combined.select(
        "table_name", *keys, *combined.drop("table_name", *keys).columns
    )


def compact_marts(spark: SparkSession, gold_path: str) -> None:
    """Compact the deltas that loads have appended to the five marts."""
    run_concurrently(
        spark,
        [partial(table.compact, spark) for table in _mart_tables(gold_path).values()],
    )


def _mart_tables(gold_path: str) -> dict[str, IncrementalAggregate]:
    root = live_marts_folder(gold_path)
    return {
        name: IncrementalAggregate(
            f"{root}/{name}", schemas.MART_GROUP_KEYS[name], measures
        )
        for name, measures in _MEASURES.items()
    }


def _period_members(posts: DataFrame) -> DataFrame:
    """Explode post and author IDs, both aliased as `post_id`, into one row per period grain."""
    starts = marts.period_starts(F.col("event_date"))
    periods = F.create_map(
        *(expr for grain in starts for expr in (F.lit(grain), starts[grain]))
    )
    return marts.volume_members(posts).select(
        "kind", F.col("id").alias("post_id"), F.explode(periods).alias("grain", "start")
    )
