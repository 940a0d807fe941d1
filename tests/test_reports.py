"""Tests for reports, using hand-built posts to cover edge cases the sample tables may miss."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators import authors, marts, quality, ratings, star, trends
from moodlake.operators.star import PostFilter
from tests.builders import (
    at,
    bronze,
    day,
    enriched,
    make_post,
    make_record,
    silver,
    status,
    table,
)
from tests.compare import assert_rows_equal

MAX_INT32 = 2**31 - 1


def test_star_tables_preserve_duplicates_and_nulls_and_match_declared_schemas(spark):
    posts = [
        make_post(None, tags=["x", "x", "X", None]),
        make_post("1", author_followers_count=5),
        make_post("1"),
    ]
    tables = star.star_tables(silver(spark, posts))
    for name, schema in schemas.STAR_SCHEMAS.items():
        assert tables[name].schema.simpleString() == schema.simpleString()
    assert_rows_equal(star.gold_summary(tables), [(3, 2, 4, 1, 3)])


def test_new_dimension_row_is_detected_despite_hash_collision(spark):
    existing_df = table(
        spark, "a string, b string", [("x", None), (None, None), ("other", "row")]
    )
    incoming_df = table(
        spark, "a string, b string", [("x", None), (None, None), (None, "x")]
    )
    assert_rows_equal(
        star.find_new_dimension_rows(incoming_df, existing_df), [(None, "x")]
    )


def test_author_history_matches_sequential_scan(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("ab"), at(1, minutes=rng.randrange(60) * 17), rng.choice("xxxxy"))
        for _ in range(150)
    ]
    expected = []
    for author in "ab":
        max_name_by_time = {
            time: name for author_id, time, name in sorted(rows) if author_id == author
        }
        starts = [
            next(run)
            for _, run in groupby(max_name_by_time.items(), key=lambda item: item[1])
        ]
        ends = [*(time for time, _ in starts[1:]), None]
        for version, ((start, name), end) in enumerate(zip(starts, ends), 1):
            expected.append(
                (author, version, None, name, False, start, end, end is None)
            )
    posts = [
        make_post(None, author_id=author_id, created_at=time, author_name=name)
        for author_id, time, name in rows
    ]
    ignored = [make_post("1", author_id=None), make_post("2", created_at=None)]
    assert_rows_equal(
        authors.dim_authors_history(enriched(spark, posts + ignored)), expected
    )


def test_current_profile_uses_latest_row_including_nulls(spark):
    posts = [
        make_post("1", author_name="Old", author_followers_count=9),
        make_post("2", created_at=at(2), author_followers_count=3),
        make_post("3", created_at=None, author_name="Undated"),
    ]
    current = authors.dim_authors_current(enriched(spark, posts))
    assert_rows_equal(current, [("ann", None, None, 3, None, None, False, at(2))])


def test_follower_growth_uses_max_visible_count_per_date(spark):
    follower_counts = [(1, -1), (2, 10), (2, 30), (6, 20), (6, 5), (9, None)]
    posts = [
        make_post("1", created_at=at(date), author_followers_count=n)
        for date, n in follower_counts
    ]
    growth = authors.follower_growth(enriched(spark, posts))
    assert_rows_equal(growth, [("ann", day(2), day(6), 30, 20, -2.5)])


def test_filters_are_optional_and_empty_list_matches_nothing(spark):
    posts = enriched(
        spark, [make_post("1", tags=["a", None, "b"]), make_post("2", created_at=at(2))]
    )
    slices = {
        "all": PostFilter(),
        "tagged": PostFilter(tags=["a", "b"]),
        "early": PostFilter(end=day(2)),
        "no tags": PostFilter(tags=[]),
        "nobody": PostFilter(accounts=[]),
    }
    assert_rows_equal(
        star.slice_posts(posts, slices).select("slice_name", "post_id"),
        [("all", "1"), ("all", "2"), ("tagged", "1"), ("early", "1")],
    )


def test_engagement_does_not_overflow_int32(spark):
    max_counters = dict.fromkeys(schemas.ENGAGEMENT_COUNTERS, MAX_INT32)
    posts = enriched(
        spark,
        [
            make_post("1", **max_counters),
            make_post("1"),
            make_post("2", **max_counters),
        ],
    )
    assert_rows_equal(
        marts.sentiment_by_author(posts), [("ann", 2, 0.0, 8 * MAX_INT32)]
    )


def test_post_volume_counts_distinct_per_grain_and_always_includes_grand_total(spark):
    posts = [
        make_post("1", created_at=at(0)),
        make_post("1"),
        make_post("2", author_id=None),
        make_post(None),
    ]
    assert_rows_equal(
        marts.post_volume(enriched(spark, posts)).filter(
            F.col("grain").isin("year", "all")
        ),
        [
            ("year", 2024, None, None, 1, 1),
            ("year", 2025, None, None, 2, 1),
            ("all", None, None, None, 2, 1),
        ],
    )
    assert_rows_equal(
        marts.post_volume(enriched(spark, [])), [("all", None, None, None, 0, 0)]
    )


def test_rolling_mean_fills_date_gaps_longer_than_window(spark):
    posts = [
        make_post("1", sentiment_score=0.5),
        make_post("2", created_at=at(4), sentiment_score=-1.0),
    ]
    assert_rows_equal(
        marts.rolling_sentiment(enriched(spark, posts), days=2),
        [
            (day(1), 1, 0.5, 1, 0.5),
            (day(2), 0, None, 1, 0.5),
            (day(3), 0, None, 0, None),
            (day(4), 1, -1.0, 1, -1.0),
        ],
    )


@pytest.mark.parametrize(
    "values, median",
    [([4], 4.0), ([0, 9], 4.5), ([1, 1, 1, 8], 1.0), ([0, 2, 2, 5, 7, 7], 3.5)],
)
def test_median_engagement_is_exact(spark, values, median):
    posts = enriched(
        spark,
        [make_post(str(n), replies_count=value) for n, value in enumerate(values)],
    )
    assert marts.engagement_by_sentiment(posts).first().median_engagement == median


def test_trends_compare_with_previous_calendar_day_including_unranked_tags(spark):
    tag_uses = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (4, "b")]
    posts = [
        make_post(str(n), created_at=at(date), tags=[tag, tag])
        for n, (date, tag) in enumerate(tag_uses)
    ]
    assert_rows_equal(
        trends.trending_tags(enriched(spark, posts), k=1),
        [
            (day(1), "a", 1, 2, 0, 2),
            (day(2), "b", 1, 1, 1, 0),
            (day(4), "b", 1, 1, 0, 1),
        ],
    )


def test_majority_verdicts_exclude_posts_with_tied_or_only_skipped_votes(spark):
    votes_by_post = {
        "won": ["neutral", "neutral", "negative"],
        "tied": ["neutral", "positive"],
        "skipped": [None],
    }
    votes = [
        {"post_id": key, "verdict": vote}
        for key, post_votes in votes_by_post.items()
        for vote in post_votes
    ]
    assert_rows_equal(
        ratings.majority_verdicts(table(spark, schemas.VOTE, votes)),
        [("won", "neutral")],
    )


def test_offset_check_detects_gaps_and_duplicates_across_block_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "OFFSET_BLOCK_BITS", 2)
    offsets = [2, 3, 4, 4, 4, 6, 9, 10, 10, 11, 12, 31, 32, 2**40]
    rows = [*(("t", 0, offset) for offset in offsets), ("t", 1, 7)]
    assert_rows_equal(
        quality.check_offsets(
            table(spark, "topic string, partition int, offset long", rows)
        ),
        [
            ("t", 0, 4, 4, "repeat", 2),
            ("t", 0, 5, 5, "gap", 1),
            ("t", 0, 7, 8, "gap", 2),
            ("t", 0, 10, 10, "repeat", 1),
            ("t", 0, 13, 30, "gap", 18),
            ("t", 0, 33, 2**40 - 1, "gap", 2**40 - 33),
        ],
    )


@pytest.mark.parametrize(
    "newest, expected",
    [
        (at(1, minutes=-15), (900.0, True)),
        (at(1, minutes=-15.01), (900.6, False)),
        (at(1, minutes=1), (-60.0, True)),
        (None, (None, False)),
    ],
)
def test_freshness(spark, newest, expected):
    posts = silver(spark, [make_post("1", created_at=newest)])
    result = quality.check_freshness(
        posts, "created_at", at(1), dt.timedelta(minutes=15)
    )
    assert_rows_equal(result, [(newest, *expected)])


def test_foreign_key_check_counts_orphans_and_never_matches_null_keys(spark):
    child = table(
        spark, "key string", [("one",), ("two",), ("two",), ("orphan",), (None,)]
    )
    parent = table(
        spark, "key string", [("one",), ("two",), ("two",), ("unused",), (None,)]
    )
    assert_rows_equal(quality.check_foreign_key(child, parent, "key"), [(5, 2, 2, 5)])


def test_schema_drift_counts_empty_statuses_but_not_malformed_ones(spark):
    payloads = [{"a.b": 1}, {"a.b": "1", "": None}, {}, "[1]", None]
    bronze_df = bronze(
        spark,
        [make_record(n, status("1", raw=raw), at(n)) for n, raw in enumerate(payloads)],
    )
    assert_rows_equal(
        quality.schema_drift(bronze_df),
        [
            ("a.b", "number", 1, 1 / 3, at(0), at(0)),
            ("a.b", "string", 1, 1 / 3, at(1), at(1)),
            ("", "null", 1, 1 / 3, at(1), at(1)),
        ],
    )
