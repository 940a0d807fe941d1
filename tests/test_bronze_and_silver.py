"""Tests for the bronze and silver transformations. The corrupt records are synthetic."""

import json

from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators.bronze import (
    dedupe_posts,
    redelivery_changes,
    with_rejection_reason,
)
from moodlake.operators.silver import to_deduplicated_silver, to_silver
from tests.builders import at, bronze, day, make_record, records, status
from tests.compare import assert_rows_equal, collect_rows

MALFORMED_VALUES = [None, b"", b"{oops", b"42", b'{"id": "caf\xe9", "language": "en"}']


def to_silver_row(spark, payload: dict) -> dict:
    return to_silver(bronze(spark, [make_record(0, payload)])).first().asDict()


def test_layers_match_declared_schemas(spark):
    bronze_df = bronze(spark, [])
    assert bronze_df.schema.simpleString() == schemas.BRONZE.simpleString()
    assert to_silver(bronze_df).schema.simpleString() == schemas.SILVER.simpleString()


def test_malformed_records_use_arrival_time_and_are_excluded_from_silver(spark):
    bronze_df = bronze(
        spark, [make_record(n, value) for n, value in enumerate(MALFORMED_VALUES)]
    )
    assert_rows_equal(
        bronze_df.select("value", "event_timestamp"),
        [(None, at(2))] * len(MALFORMED_VALUES),
    )
    assert to_silver(bronze_df).isEmpty()


def test_event_date_applies_utc_offset_and_falls_back_to_arrival_time(spark):
    statuses = [
        status("1", created_at="2025-01-04T23:30:00-02:00"),
        status("2", created_at="soon"),
    ]
    posts = to_silver(
        bronze(spark, [make_record(n, payload) for n, payload in enumerate(statuses)])
    )
    assert_rows_equal(
        posts.select("created_at", "event_date"), [(at(5, 1.5), day(5)), (None, day(2))]
    )


def test_rejection_reason_is_first_failed_check(spark):
    values = [
        *MALFORMED_VALUES,
        status(None, created_at=None),
        status("1", created_at=""),
        status(1),
    ]
    validated_df = with_rejection_reason(
        records(spark, [make_record(n, value) for n, value in enumerate(values)])
    )
    reasons = [reason for _, reason in collect_rows(validated_df, "offset", "reason")]
    assert reasons == [*["no_value"] * 2, *["malformed"] * 3, "no_id", "bad_time", None]


def test_language_filter_requires_exact_match(spark):
    languages = ["en", "EN", "en-US", "", None, "de"]
    bronze_df = bronze(
        spark,
        [make_record(0, status("1", language=language)) for language in languages],
    )
    assert collect_rows(to_silver(bronze_df), "language") == [("en",)]
    assert collect_rows(to_silver(bronze_df, ["de", "en"]), "language") == [
        ("de",),
        ("en",),
    ]


def test_invalid_field_uses_default_without_affecting_others(spark):
    payload = status(
        "1",
        reblogs_count="5",
        favourites_count=3_000_000_000,
        replies_count=7,
        quotes_count={"replies_count": 1},
        application="not an object",
        account={"followers_count": "9", "following_count": -1, "bot": "true"},
        tags=[{"name": "x"}, {"name": "X"}, None, {}, 3, {"name": "x"}],
    )
    row = to_silver_row(spark, payload)
    assert [row[name] for name in schemas.ENGAGEMENT_COUNTERS] == [0, 0, 7, 0]
    assert (row["author_followers_count"], row["author_following_count"]) == (None, -1)
    assert (row["application_name"], row["is_bot"]) == (None, False)
    assert row["tags"] == ["x", "X", None, None, None, "x"]


def test_raw_field_accepts_object_or_json_string_and_otherwise_uses_defaults(spark):
    payload = status("1", replies_count=2, tags=[{"name": "x"}], content=None)
    assert to_silver_row(
        spark, {**payload, "raw": json.dumps(payload)}
    ) == to_silver_row(spark, payload)
    for raw in (None, "(omitted)", json.dumps(payload)[:-1]):
        row = to_silver_row(spark, {**payload, "raw": raw})
        assert (row["replies_count"], row["tags"], row["clean_content"]) == (0, [], "")


def test_deduplication_keeps_latest_delivery_and_all_null_id_rows(spark):
    bronze_df = bronze(
        spark,
        [
            make_record(9, status("1"), at(1)),
            make_record(8, status("1"), at(2)),
            make_record(1, status("1"), at(2), partition=1),
            make_record(5, None),
            make_record(5, None),
            make_record(6, status(None)),
        ],
    )
    deduped_df = dedupe_posts(bronze_df)
    assert collect_rows(deduped_df, "offset") == [(1,), (5,), (5,), (6,)]
    assert collect_rows(dedupe_posts(deduped_df)) == collect_rows(deduped_df)


def test_language_filter_uses_latest_delivery(spark):
    deliveries = [("1", "en"), ("1", "de"), ("2", "de"), ("2", "en"), (None, "en")]
    rows = [
        make_record(n, status(post_id, language=code))
        for n, (post_id, code) in enumerate(deliveries)
    ]
    bronze_df = bronze(spark, rows)
    expected_df = to_silver(dedupe_posts(bronze_df)).filter(
        F.col("post_id").isNotNull()
    )
    assert collect_rows(to_deduplicated_silver(bronze_df), "post_id") == [("2",)]
    assert collect_rows(to_deduplicated_silver(bronze_df)) == collect_rows(expected_df)


def test_edits_are_counted_within_and_across_minutes(spark):
    history = [
        (0, "a", 5),
        (0, "b", 6),
        (1, "b", 7),
        (2, None, 7),
        (2, None, "9"),
        (90, "a", 2),
    ]
    rows = [
        make_record(
            n,
            status("1", content=content, favourites_count=count),
            at(2, minutes=minute),
        )
        for n, (minute, content, count) in enumerate(history)
    ]
    duplicate_records = [make_record(50, status("2"))] * 2
    assert_rows_equal(
        redelivery_changes(bronze(spark, [*rows, rows[0], *duplicate_records])),
        [("1", 6, at(2), at(2, minutes=90), 3, -3)],
    )
