"""Dashboard aggregates of sentiment and volume.

The layers store one row per delivery, so a post can have duplicates. Every aggregate here counts a
post once per group, using its maximum score in that group. This deduplication step also groups by
post, which spreads a skewed day, tag or author across the cluster.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodlake.functions.posts import (
    engagement,
    is_negative,
    is_positive,
    sentiment_label,
)
from moodlake.functions.times import date_parts, utc_hour


def post_scores(df: DataFrame, *keys: str) -> DataFrame:
    """Return one row per group and post, with the post's maximum score in that group."""
    return (
        df.filter(F.col("post_id").isNotNull())
        .groupBy(*keys, "post_id")
        .agg(F.max("sentiment_score").alias("sentiment_score"))
    )


def sentiment_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the distinct post count, mean score, score sum and label counts per group."""
    score = F.col("sentiment_score")
    return (
        post_scores(df, *keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("posts"),
            F.avg(score).alias("avg_sentiment"),
            F.count_if(is_positive(score)).alias("positive_posts"),
            F.count_if(~is_positive(score) & ~is_negative(score)).alias(
                "neutral_posts"
            ),
            F.count_if(is_negative(score)).alias("negative_posts"),
            F.sum(score).alias("score_sum"),
        )
    )


def mean_sentiment(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the distinct post count and mean score per group."""
    return sentiment_totals(df, *keys).select(*keys, "posts", "avg_sentiment")


def explode_tags(posts: DataFrame) -> DataFrame:
    """Explode each row's distinct non-null hashtags into `tag_name`."""
    exploded = posts.withColumn("tag_name", F.explode(F.array_distinct("tags")))
    return exploded.filter(F.col("tag_name").isNotNull()).drop("tags")


def preceding_days_window(key: str, days: int) -> WindowSpec:
    """Return a window over the calendar days before `event_date`; expects one row per key/date."""
    return (
        Window.partitionBy(key)
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-days, -1)
    )


def sentiment_by_hour(posts: DataFrame) -> DataFrame:
    """Compute the post count and mean score per UTC creation hour, excluding undated posts."""
    dated_posts = posts.filter(F.col("created_at").isNotNull())
    hourly = dated_posts.withColumn("hour_start", utc_hour(F.col("created_at")))
    return mean_sentiment(hourly, "hour_start")


def sentiment_by_day(posts: DataFrame) -> DataFrame:
    """Compute the post count, mean score and label counts per event date."""
    return sentiment_totals(posts, "event_date").drop("score_sum")


def sentiment_by_tag(posts: DataFrame) -> DataFrame:
    """Compute the post count and mean score per hashtag."""
    return mean_sentiment(explode_tags(posts), "tag_name")


def sentiment_by_author(posts: DataFrame) -> DataFrame:
    """Compute the post count, mean score and total engagement per author from per-post maxima."""
    post_maxima = (
        posts.filter(F.col("author_id").isNotNull() & F.col("post_id").isNotNull())
        .groupBy("author_id", "post_id")
        .agg(
            F.max("sentiment_score").alias("score"),
            F.max(engagement()).alias("engagement"),
        )
    )
    return post_maxima.groupBy("author_id").agg(
        F.count("*").alias("posts"),
        F.avg("score").alias("avg_sentiment"),
        F.sum("engagement").alias("engagement"),
    )


def post_volume(posts: DataFrame) -> DataFrame:
    """Compute exact distinct post and author counts by day, month, year and overall.

    A rollup of two distinct counts would shuffle each row eight times. Instead, this collects the
    set of dates for each post and author, bounded by the date range, and counts each id once per
    period.
    """
    active_dates = (
        volume_members(posts)
        .groupBy("kind", "id")
        .agg(F.sort_array(F.collect_set("event_date")).alias("days"))
        .select("kind", "days", F.posexplode("days").alias("index", "date"))
    )
    previous_date = F.get("days", F.col("index") - 1)

    def build_period(grain: str, start: Column) -> Column:
        is_first = previous_date.isNull() | (previous_date < start)
        return F.struct(
            F.lit(grain).alias("grain"), start.alias("start"), is_first.alias("first")
        )

    grains = F.array(
        *(build_period(*item) for item in period_starts(F.col("date")).items())
    )
    return volume_by_period(
        active_dates.select("kind", F.inline(grains)).filter("first"), F.lit(1)
    )


def volume_members(posts: DataFrame) -> DataFrame:
    """Unpivot post and author ids into the (`event_date`, `kind`, `id`) rows to be counted."""
    posts_with_id = posts.filter(F.col("post_id").isNotNull())
    members = posts_with_id.unpivot(
        "event_date", ["post_id", "author_id"], "kind", "id"
    )
    return members.filter(F.col("id").isNotNull())


def period_starts(date: Column) -> dict[str, Column]:
    """Map each grain of the volume table to the first day of the period containing `date`."""
    month = F.trunc(date, "month")
    year = F.trunc(date, "year")
    return {"day": date, "month": month, "year": year, "all": F.lit(None).cast("date")}


def volume_by_period(periods: DataFrame, member_count: Column) -> DataFrame:
    """Build the volume table by summing `member_count` per `grain`, `start` and `kind`."""

    def count_members(kind: str) -> Column:
        return F.zeroifnull(F.sum(F.when(F.col("kind") == kind, member_count)))

    # This placeholder has no kind, so it isn't counted; it ensures a total row for empty input.
    overall = periods.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain")
    )
    counts = (
        periods.unionByName(overall, allowMissingColumns=True)
        .groupBy("grain", "start")
        .agg(
            count_members("post_id").alias("posts"),
            count_members("author_id").alias("authors"),
        )
    )
    return counts.select(
        "grain", *date_parts(F.col("start")), "posts", "authors"
    ).select(
        "grain",
        "year",
        F.when(F.col("grain").isin("month", "day"), F.col("month")).alias("month"),
        F.when(F.col("grain") == "day", F.col("day")).alias("day"),
        "posts",
        "authors",
    )


def rolling_sentiment(posts: DataFrame, days: int = 7) -> DataFrame:
    """Build a gap-filled daily series with a moving average that weights every post equally."""
    # These windows run after aggregation, over one row per calendar day.
    date_window = Window.orderBy(F.unix_date("event_date"))
    trailing = date_window.rangeBetween(1 - days, 0)

    fill_until = F.coalesce(
        F.date_sub(F.lead("event_date").over(date_window), 1), "event_date"
    )
    daily = sentiment_totals(posts, "event_date").withColumn("until", fill_until)
    gap_filled = daily.select(
        "*", F.explode(F.sequence("event_date", "until")).alias("date")
    )
    has_posts = F.col("date") == F.col("event_date")
    series = gap_filled.select(
        F.col("date").alias("event_date"),
        F.when(has_posts, F.col("posts")).otherwise(0).alias("posts"),
        F.when(has_posts, F.col("score_sum")).alias("score_sum"),
    )
    week_posts = F.sum("posts").over(trailing)
    return series.select(
        "event_date",
        "posts",
        F.try_divide("score_sum", "posts").alias("avg_sentiment"),
        week_posts.alias("week_posts"),
        F.try_divide(F.sum("score_sum").over(trailing), week_posts).alias(
            "week_sentiment"
        ),
    )


def sentiment_cube(posts: DataFrame, *dimensions: str) -> DataFrame:
    """Compute the post count and mean score per dimension subset, deduplicating in each subtotal.

    `rolled_up` is a bitmask of the dimensions not grouped by; the first is the most significant
    bit. Rows are exploded into grouping sets only after repartitioning by post, which avoids
    shuffling the exploded rows as `cube` would.
    """
    by_post = post_scores(posts, *dimensions).repartition("post_id")
    grouping_ids = F.explode(F.lit(list(range(2 ** len(dimensions)))))
    masked_dimensions = {
        name: F.when(F.getbit("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    exploded = by_post.withColumn("rolled_up", grouping_ids).withColumns(
        masked_dimensions
    )
    return mean_sentiment(exploded, "rolled_up", *dimensions)


def engagement_by_sentiment(posts: DataFrame) -> DataFrame:
    """Compute mean and exact median engagement and engaged share by sentiment label and bot flag.

    The median is computed from a histogram, so only distinct engagement values are sorted.
    """
    group_keys = ("sentiment_label", "is_bot")
    post_maxima = (
        posts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            sentiment_label(F.max("sentiment_score")).alias("sentiment_label"),
            F.bool_or("is_bot").alias("is_bot"),
            F.max(engagement()).alias("value"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        post_maxima.groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
        .withColumn("up_to", F.sum("n").over(group_window.orderBy("value")))
        .withColumn("total", F.sum("n").over(group_window))
    )
    value, n, cumulative_n, total = (
        F.col(name) for name in ("value", "n", "up_to", "total")
    )
    is_median_bin = (2 * (cumulative_n - n) <= total) & (total <= 2 * cumulative_n)
    return histogram.groupBy(*group_keys).agg(
        F.sum(n).alias("posts"),
        (F.sum(value.cast("double") * n) / F.sum(n)).alias("avg_engagement"),
        F.avg(F.when(is_median_bin, value)).alias("median_engagement"),
        (F.sum(F.when(value > 0, n).otherwise(0)) / F.sum(n)).alias("engaged_share"),
    )
