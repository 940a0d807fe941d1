"""Current and historical author profiles, built from the snapshot embedded in each post."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.times import HOUR, time_bucket
from moodlake.operators.grouping import max_row_per_key
from moodlake.schemas import DIM_AUTHORS

# Sort order for picking the latest snapshot. Including every profile column makes it deterministic.
SNAPSHOT_ORDER = (
    "last_post_at",
    "last_post_id",
    "author_statuses_count",
    "author_followers_count",
    "author_following_count",
    "author_name",
    "author_acct",
    "is_bot",
)

_VERSIONED_COLUMNS = ("author_acct", "author_name", "is_bot")


def get_latest_snapshots(posts: DataFrame) -> DataFrame:
    """Return each author's latest profile, with the timestamp and id of its source post."""
    snapshots = posts.filter(F.col("author_id").isNotNull()).select(
        *DIM_AUTHORS.names,
        F.col("created_at").alias("last_post_at"),
        F.col("post_id").alias("last_post_id"),
    )
    return max_row_per_key(snapshots, "author_id", SNAPSHOT_ORDER)


def dim_authors_current(posts: DataFrame) -> DataFrame:
    """Return only the latest profile per author, so joins to fact tables never fan out."""
    return get_latest_snapshots(posts).drop("last_post_id")


def dim_authors_history(posts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each author's handle, name and bot flag.

    Changes are first detected per author and hour. The per-author window then sorts one summary
    row per hour, so its size is bounded by the time range even for the most active account.
    """
    runs = _get_hourly_run_starts(posts)
    is_continued_run = F.col("continues") & (F.col("run") == 1)
    valid_to = F.coalesce("next_run_at", "next_version_at")
    return (
        runs.join(_hours_with_new_versions(runs), ["author_id", "hour"])
        .filter(~is_continued_run)
        .select(
            "author_id",
            (F.col("version_offset") + F.col("run")).cast("int").alias("version"),
            "state.*",
            F.col("created_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _get_hourly_run_starts(posts: DataFrame) -> DataFrame:
    """Return the first row of each run of identical states, numbered per author and hour."""
    states = (
        posts.withColumn("hour", time_bucket(F.col("created_at"), HOUR))
        .filter(F.col("author_id").isNotNull() & F.col("hour").isNotNull())
        .groupBy("author_id", "hour", "created_at")
        .agg(F.max(F.struct(*_VERSIONED_COLUMNS)).alias("state"))
    )
    hour_window = Window.partitionBy("author_id", "hour").orderBy("created_at")
    return (
        states.withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(hour_window))
        )
        .filter("changed")
        .withColumn("run", F.row_number().over(hour_window))
        .withColumn("next_run_at", F.lead("created_at").over(hour_window))
    )


def _hours_with_new_versions(runs: DataFrame) -> DataFrame:
    """Return hours that start a version, with their version offset and last version's end time."""
    hours = runs.groupBy("author_id", "hour").agg(
        F.min_by("state", "run").alias("first_state"),
        F.max_by("state", "run").alias("last_state"),
        F.count("*").alias("runs"),
        F.min("created_at").alias("first_run_at"),
        F.min("next_run_at").alias("second_run_at"),
    )
    author_window = Window.partitionBy("author_id").orderBy("hour")
    is_continuation = F.col("first_state").eqNullSafe(
        F.lag("last_state").over(author_window)
    )
    new_version_count = F.col("runs") - F.col("continues").cast("long")
    valid_from = F.when(F.col("continues"), F.col("second_run_at")).otherwise(
        F.col("first_run_at")
    )
    return (
        hours.withColumn("continues", is_continuation)
        .filter(new_version_count > 0)
        .select(
            "author_id",
            "hour",
            "continues",
            (F.sum(new_version_count).over(author_window) - F.col("runs")).alias(
                "version_offset"
            ),
            F.lead(valid_from).over(author_window).alias("next_version_at"),
        )
    )


def follower_growth(posts: DataFrame) -> DataFrame:
    """Compute average daily follower growth between each author's first and last observed dates.

    Uses the maximum count on each date. Hidden counts, which are negative, are excluded.
    """
    followers = F.col("author_followers_count")
    valid_posts = posts.filter(F.col("author_id").isNotNull() & (followers >= 0))
    endpoints = valid_posts.groupBy("author_id").agg(
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        F.min_by(followers, F.struct("event_date", -followers)).alias(
            "first_followers"
        ),
        F.max_by(followers, F.struct("event_date", followers)).alias("last_followers"),
    )
    days = F.datediff("last_date", "first_date")
    follower_delta = F.col("last_followers") - F.col("first_followers")
    return endpoints.filter(days > 0).withColumn("daily_growth", follower_delta / days)
