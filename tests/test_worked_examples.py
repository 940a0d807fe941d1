"""Test reports against hand-computed values on small datasets with ties, nulls and duplicates."""

import pytest

from moodlake import schemas
from moodlake.models import serving
from moodlake.models.word_model import WordModel
from moodlake.operators import marts, panels, quality, ratings, silver, star, trends
from moodlake.operators.authors import dim_authors_current
from tests import builders as make
from tests.builders import at, day, make_post, make_record, status
from tests.compare import assert_rows_equal


def make_example_post(
    post_id, author, created_at, score, replies, text, tags, client=None
) -> dict:
    return make_post(
        post_id,
        author_id=author,
        author_acct=author and f"{author}{replies}",
        created_at=created_at,
        sentiment_score=score,
        replies_count=replies,
        clean_content=text,
        tags=tags,
        application_name=client,
    )


@pytest.fixture(scope="module")
def posts(spark):
    """Post 1 has an exact duplicate and an update, posts 2 and 3 tie, and one row has a null ID."""
    rows = [
        make_example_post(
            "1", "ann", at(1, 10), -0.5, 9, "Acme bad", ["a", "a"], "web"
        ),
        make_example_post(
            "1", "ann", at(1, 10), -0.5, 9, "Acme bad", ["a", "a"], "web"
        ),
        make_example_post(
            "1", "ann", at(1, 10.5), 0.5, 2, "Acme good good", ["b", None], "app"
        ),
        make_example_post("2", "bob", at(1, 11), -0.05, 4, "acme meh, Zed bad", ["a"]),
        make_example_post("3", "cy", None, -0.05, 4, "ACME meh", []),
        make_example_post("4", None, at(6), 0.0, 0, "Zed", [None]),
        make_example_post(None, "ann", at(1, 10), 1.0, 1, "Acme café", ["a"], "web"),
    ]
    return make.enriched(spark, rows)


@pytest.fixture(scope="module")
def terms(spark):
    return make.table(
        spark, schemas.BRAND_TERM, [("A", "acme"), ("A", "Acme"), ("Z", "zed")]
    )


def test_sentiment_by_hour(posts):
    expected = [(at(1, 10), 1, 0.5), (at(1, 11), 1, -0.05), (at(6), 1, 0.0)]
    assert_rows_equal(marts.sentiment_by_hour(posts), expected)


def test_sentiment_by_day(posts):
    expected = [(day(1), 3, 0.4 / 3, 1, 0, 2), (day(6), 1, 0.0, 0, 1, 0)]
    assert_rows_equal(marts.sentiment_by_day(posts), expected)


def test_sentiment_cube_deduplicates_posts_per_grouping_set(posts):
    by_client = [("web", 1, -0.5), ("app", 1, 0.5), (None, 3, -0.1 / 3)]
    assert_rows_equal(
        marts.sentiment_cube(posts, "application_name", "is_bot"),
        [
            *((0, client, False, n, mean) for client, n, mean in by_client),
            *((1, client, None, n, mean) for client, n, mean in by_client),
            (2, None, False, 4, 0.1),
            (3, None, None, 4, 0.1),
        ],
    )


def test_tag_bursts(spark):
    counts = {1: 7, 8: 3, 9: 2, 17: 1}
    rows = [
        make_post(f"{date}-{n}", created_at=at(date), tags=["a", None])
        for date, count in counts.items()
        for n in range(count)
    ]
    bursts_df = trends.tag_bursts(make.enriched(spark, rows * 2), min_posts=2).drop(
        "avg_sentiment"
    )
    assert_rows_equal(
        bursts_df, [(day(1), "a", 7, 0), (day(8), "a", 3, 7), (day(9), "a", 2, 3)]
    )


def test_posts_by_tag(posts):
    first = ("1", 9, day(1), -0.5, "ann")
    second = ("2", 4, day(1), -0.05, "bob")
    result_df = star.posts_by_tag(star.fact_posts(posts), star.fact_post_tags(posts))
    assert_rows_equal(result_df, [("a", *first), ("b", *first), ("a", *second)])


def test_star_join(posts):
    joined_df = star.star_join(star.fact_posts(posts), dim_authors_current(posts))
    assert_rows_equal(
        joined_df.select("post_id", "day", "author_acct"),
        [
            *((post_id, 1, "ann2") for post_id in ("1", "1", "1", None)),
            *(("2", 1, "bob4"), ("3", 1, "cy4"), ("4", 6, None)),
        ],
    )


def test_dashboard_panels(posts):
    post_filter = star.PostFilter(day(1), day(6), tags=["a"], accounts=["ann1", "cy4"])
    assert_rows_equal(
        panels.dashboard_panels(star.star_tables(posts), post_filter),
        [
            ("total", None, None, None, 1, 0.5),
            ("day", day(1), None, None, 1, 0.5),
            *(("hashtag", None, tag, None, 1, 0.5) for tag in "ab"),
            ("account", None, None, "ann", 1, 0.5),
        ],
    )


def test_check_star_keys_reports_duplicates(posts):
    assert_rows_equal(
        quality.check_star_keys(star.star_tables(posts)),
        [
            ("fact_posts", "1", None, 3),
            ("dim_authors", "ann", None, 3),
            ("fact_post_tags", "1", "a", 4),
        ],
    )


def test_column_profile(spark):
    rows = [(day(1), " \t", []), (day(1), None, [None]), *[(day(1), "x", None)] * 2]
    df = make.table(spark, "event_date date, text string, tags array<string>", rows)
    expected = [(day(1), "text", 4, 1, 1, 0.5), (day(1), "tags", 4, 2, 1, 0.25)]
    assert_rows_equal(quality.column_profile(df), expected)


def test_language_mix_and_reconciliation(spark):
    values = [status("1"), status("1"), status(None), status("2", language="EN"), None]
    records = [make_record(n, value, at(1)) for n, value in enumerate(values)]
    assert_rows_equal(
        silver.language_mix(make.bronze(spark, records)).drop("event_date"),
        [("en", 3, 0.6, True), ("EN", 1, 0.2, False), (None, 1, 0.2, False)],
    )
    reconciliation_df = quality.reconcile_records(make.records(spark, records))
    assert_rows_equal(reconciliation_df, [(day(1), 5, 1, 1, 3, 1, 1, 1)])


def test_compare_model_versions(spark, posts):
    rows = [("old", "bad", -0.05), ("new", "bad", -0.4), ("new", "meh", 0.4)]
    old, new = (
        WordModel(make.table(spark, schemas.MODEL_WEIGHT, rows), v)
        for v in ("old", "new")
    )
    assert_rows_equal(
        serving.compare_model_versions(posts, old, new),
        [
            ("negative", "negative", 2, 2 / 7, -0.35),
            ("negative", "neutral", 1, 1 / 7, 0.05),
            ("neutral", "positive", 1, 1 / 7, 0.4),
            ("neutral", "neutral", 3, 3 / 7, 0.0),
        ],
    )


def test_label_agreement(spark, posts, scorer):
    verdicts = {
        "1": ["positive", None, None],
        "2": ["positive", "positive", "negative"],
        "3": ["neutral", "negative"],
        "4": ["neutral"],
    }
    votes = [
        {"post_id": key, "verdict": verdict}
        for key in verdicts
        for verdict in verdicts[key]
    ]
    assert_rows_equal(
        ratings.label_agreement(posts, make.table(spark, schemas.VOTE, votes), scorer),
        [
            ("positive", "positive", 1, 0.5, 1.0),
            ("positive", "negative", 1, 0.5, 1.0),
            ("neutral", "neutral", 1, 1.0, 1.0),
        ],
    )
