"""Tests for timeline pages, publishing and poll cursors. The malformed pages are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from moodlake import schemas
from moodlake.operators import timeline
from moodlake.plans.publish import publish_pages, read_cursors
from moodlake.queries import ingestion
from moodlake.sources.tables import get_table_path
from moodlake.sources.topics import FolderTopic, KafkaTopic, topic_at
from tests.builders import day, page, pages, status, table
from tests.compare import assert_rows_equal, collect_rows


def build_expected_envelope(item: dict) -> dict:
    account = item.get("account") or {}
    fields = ("id", "created_at", "content", "visibility", "language")
    return {
        **{name: item.get(name) for name in fields},
        "account": {name: account.get(name) for name in ("id", "acct", "display_name")},
        "raw": item,
    }


@pytest.fixture(scope="module")
def mixed_pages(spark):
    non_objects = [None, 5, '{"id": "text"}', [status("nested")]]
    return pages(
        spark,
        [
            page(1, [status("99"), *non_objects, status(1000), {}]),
            page(2, [status("100"), status("99")]),
            page(3, []),
            page(4, [None]),
            page(5, '{"error": "busy"}'),
            page(6, '[{"id": "7"}, {"id"'),
            page(7, None),
            page(8, [status("5000")], http_status=503),
            page(9, [status("5001")], "down.example", http_status=None),
        ],
    )


def test_only_json_objects_on_valid_pages_are_parsed_as_statuses(mixed_pages):
    expected = [(1, 0, "99"), (1, 5, "1000"), (1, 6, None), (2, 0, "100"), (2, 1, "99")]
    assert_rows_equal(timeline.status_ids(mixed_pages).drop("instance"), expected)
    unnested = timeline.unnest_timeline_pages(mixed_pages)
    assert collect_rows(unnested, "page_id", "position") == [
        row[:2] for row in expected
    ]


def test_messages_preserve_values_and_serialize_nulls_explicitly(spark):
    items = [
        status(12, account=None, extra={"a": [1, None]}),
        {},
        status("é", content='"😀"\n'),
    ]
    pages_df = pages(spark, [page(1, items)])
    messages = collect_rows(timeline.to_messages(pages_df), "position", "key", "value")
    assert [key for _, key, _ in messages] == [b"12", b"", "é".encode()]
    assert [json.loads(value) for _, _, value in messages] == [
        build_expected_envelope(item) for item in items
    ]


def test_published_messages_match_reference_implementation(spark, data_dir):
    expected = {}
    for page_row in pq.read_table(
        get_table_path(data_dir, "timeline_pages")
    ).to_pylist():
        try:
            body = json.loads(page_row["body"] or "")
        except ValueError:
            continue
        if isinstance(body, list) and (page_row["http_status"] or 400) < 400:
            items = (
                (position, item)
                for position, item in enumerate(body)
                if isinstance(item, dict)
            )
            expected |= {
                (page_row["page_id"], position): build_expected_envelope(item)
                for position, item in items
            }
    published = ingestion.publish_timeline_posts(spark, data_dir).collect()
    assert len(published) == len(expected)
    assert {
        (row.page_id, row.position): json.loads(row.message) for row in published
    } == expected


def test_cursor_filter_compares_ids_by_length_first_and_keeps_all_without_cursor(spark):
    items = [status("99"), status("100"), status(101), {}]
    pages_df = pages(
        spark,
        [
            page(n, items, instance)
            for n, instance in enumerate(["set", "empty", "new"])
        ],
    )
    cursors = table(spark, schemas.CURSOR, [("set", "99"), ("empty", "")])
    new_statuses = timeline.filter_since_cursor(timeline.status_ids(pages_df), cursors)
    assert dict(collect_rows(new_statuses.groupBy("instance").count())) == {
        "set": 2,
        "empty": 4,
        "new": 4,
    }


def test_cursors_advance_monotonically_and_only_on_string_ids(spark, mixed_pages):
    saved_cursors = [
        ("one.example", "99"),
        ("ahead.example", "500"),
        ("idle.example", None),
    ]
    pages_df = mixed_pages.union(
        pages(spark, [page(10, [status("499")], "ahead.example")])
    )
    assert_rows_equal(
        timeline.next_cursor(pages_df, table(spark, schemas.CURSOR, saved_cursors)),
        [
            ("one.example", "99", "100", True),
            ("ahead.example", "500", "500", False),
            ("idle.example", None, None, False),
            ("down.example", None, None, False),
        ],
    )


def test_poll_health_assigns_each_poll_to_one_category(mixed_pages):
    assert_rows_equal(
        timeline.poll_health(mixed_pages, page_size=3),
        [
            ("one.example", day(2), 8, 1, 3, 2, 1, 5, 3),
            ("down.example", day(2), 1, 1, 0, 0, 0, 0, 0),
        ],
    )


def test_cursors_are_saved_only_after_successful_publish(spark, tmp_path):
    class UnreachableTopic:
        def publish(self, messages):
            raise ConnectionError

    topic = FolderTopic(f"{tmp_path}/topic")
    cursors_path = f"{tmp_path}/cursors"
    publish_pages(pages(spark, [page(1, [status("9")])]), topic, cursors_path)
    with pytest.raises(ConnectionError):
        publish_pages(
            pages(spark, [page(2, [status("10")])]), UnreachableTopic(), cursors_path
        )
    assert_rows_equal(read_cursors(spark, cursors_path), [("one.example", "9")])

    publish_pages(pages(spark, [page(2, [status("10")])]), topic, cursors_path)
    assert_rows_equal(read_cursors(spark, cursors_path), [("one.example", "10")])
    assert collect_rows(topic.read(spark), "key") == [(b"10",), (b"9",)]


def test_kafka_topics_read_from_earliest_offset_and_write_with_acks_all():
    topic = topic_at("kafka://a.example:9092,b.example:9092/posts")
    assert topic == KafkaTopic("a.example:9092,b.example:9092", "posts")
    reader_options = topic.reader_options()
    writer_options = topic.writer_options()
    assert (reader_options["subscribe"], reader_options["startingOffsets"]) == (
        "posts",
        "earliest",
    )
    assert writer_options["topic"] == "posts"
    assert (writer_options["kafka.acks"], writer_options["kafka.retries"]) == (
        "all",
        "5",
    )


def test_client_settings_in_topic_uri_are_passed_to_reader_and_writer():
    topic = topic_at(
        "kafka://a.example:9093/posts?security.protocol=SSL&client.id=moodlake"
    )
    for options in (topic.reader_options(), topic.writer_options()):
        assert options["kafka.bootstrap.servers"] == "a.example:9093"
        assert options["kafka.security.protocol"] == "SSL"
        assert options["kafka.client.id"] == "moodlake"


@pytest.mark.parametrize("address", ["", "kafka://a.example:9092", "kafka:///posts"])
def test_incomplete_topic_uri_is_rejected(address):
    with pytest.raises(ValueError):
        topic_at(address)
