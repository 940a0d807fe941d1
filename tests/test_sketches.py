"""Tests for sketch error bounds, on the sample tables and on data exceeding sketch capacity."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodlake.operators import sketches
from moodlake.queries import dashboards, hashtags
from moodlake.sources.tables import read_table
from tests.builders import day
from tests.compare import collect_rows


@pytest.fixture(scope="module")
def long_tail(spark):
    """Return posts whose tag, author and score cardinalities far exceed sketch capacity."""
    row_id = F.col("id")
    common_tag = F.concat(
        F.lit("common"), F.floor(F.sqrt(F.pmod(F.xxhash64(row_id), 10_000)))
    )
    return spark.range(120_000, numPartitions=5).select(
        (row_id % 90_000).cast("string").alias("author_id"),
        F.array(common_tag, row_id.cast("string"), common_tag, F.lit(None)).alias(
            "tags"
        ),
        F.date_add(F.lit(day(4)), (row_id % 3).cast("int")).alias("event_date"),
        F.sin(row_id).alias("sentiment_score"),
    )


def assert_author_counts_are_close(estimates, posts) -> None:
    authors_by_tag_week = defaultdict(set)
    for author, tags, date in collect_rows(posts, "author_id", "tags", "event_date"):
        for tag in set(tags) - {None} if author is not None else ():
            authors_by_tag_week[tag, date - dt.timedelta(date.weekday())].add(author)
            authors_by_tag_week[tag, None].add(author)
    rows = collect_rows(estimates)
    assert len(rows) == len(authors_by_tag_week) and {row[:2] for row in rows} == set(
        authors_by_tag_week
    )
    for tag, week, estimate in rows:
        assert estimate == pytest.approx(
            len(authors_by_tag_week[tag, week]), rel=0.05, abs=2
        )


def assert_quantiles_are_close(estimates, posts) -> None:
    scores = defaultdict(list)
    for date, score in collect_rows(posts, "event_date", "sentiment_score"):
        scores[date].append(score)
    rows = collect_rows(estimates)
    assert {row[0]: row[1] for row in rows} == {
        date: len(daily_scores) for date, daily_scores in scores.items()
    }
    for date, row_count, *quantiles in rows:
        for level, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect_left(scores[date], value) + 1
            max_rank = bisect_right(scores[date], value)
            tolerance = 0.01 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * row_count <= max_rank + tolerance
            )


def assert_frequent_tags_are_close(estimates, posts) -> None:
    exact_counts = Counter(
        tag for (tags,) in collect_rows(posts, "tags") for tag in set(tags) - {None}
    )
    total = exact_counts.total()
    rows = collect_rows(estimates)
    required_tags = {
        tag for tag, count in exact_counts.items() if count >= 0.005 * total
    }
    assert required_tags and required_tags <= {row[0] for row in rows}
    for tag, estimate, reported_total in rows:
        assert reported_total == total and exact_counts[tag] >= 0.004 * total
        assert abs(estimate - exact_counts[tag]) <= 0.001 * total


def test_estimates_are_within_tolerance_on_sample_tables(spark, data_dir):
    posts = read_table(spark, data_dir, "enriched_posts")
    assert_author_counts_are_close(hashtags.approx_tag_authors(spark, data_dir), posts)
    assert_quantiles_are_close(
        dashboards.approx_sentiment_quantiles(spark, data_dir), posts
    )
    assert_frequent_tags_are_close(
        hashtags.approx_frequent_tags(spark, data_dir), posts
    )


def test_author_counts_are_within_tolerance_beyond_sketch_exact_range(long_tail):
    posts = long_tail.withColumn("tags", F.array(F.col("tags")[0], F.lit("everyone")))
    assert_author_counts_are_close(sketches.tag_authors(posts), posts)


def test_quantiles_are_within_tolerance_on_high_cardinality_scores(long_tail):
    assert_quantiles_are_close(sketches.sentiment_quantiles(long_tail), long_tail)


def test_frequent_tags_are_within_tolerance_on_long_tail_data(long_tail):
    assert_frequent_tags_are_close(sketches.frequent_tags(long_tail), long_tail)
