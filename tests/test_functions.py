"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodlake.functions import payloads, posts, text, times
from tests.builders import at, day, status, table
from tests.compare import collect_rows


def evaluate_column_function(spark, function, values, data_type="string") -> dict:
    df = table(spark, f"value {data_type}", [(value,) for value in values])
    return dict(collect_rows(df, "value", function(F.col("value")).alias("result")))


def assert_function_results(spark, function, cases: dict, data_type="string") -> None:
    assert evaluate_column_function(spark, function, cases, data_type) == cases


def test_strip_html_removes_only_tags(spark):
    cases = {
        "<p>a</p><p>b &amp; c</p>": "ab &amp; c",
        "1 <> 2 < 3": "1 <> 2 < 3",
        None: "",
    }
    assert_function_results(
        spark, text.strip_html, {**cases, "<a\nhref='x'> y </a>": " y "}
    )


def test_normalize_text_keeps_word_boundaries_and_decodes_once(spark):
    cases = {
        "<p>a</p><p>b &amp; c</p>": "a b & c",
        "a<BR>b<br/>c<Br />d<br class='x'>e": "a b c de",
        "&amp;lt; &lt;b&gt; &euro; it&#39;s &apos;&quot;": "&lt; <b> &euro; it's '\"",
        "  É\t　x\n": "É x",
        None: "",
    }
    assert_function_results(spark, text.normalize_text, cases)


def test_normalize_text_repairs_invalid_utf8(spark):
    cases = {b"a\xffb": "a�b"}
    assert_function_results(
        spark, lambda value: text.normalize_text(value.cast("string")), cases, "binary"
    )


def test_blank_text(spark):
    assert_function_results(
        spark, text.is_blank, {None: True, "": True, "\t \n": True, " .\n": False}
    )


def test_words_returns_lowercase_alphanumeric_tokens(spark):
    cases = {"It's CAFÉ_2 😀 погода!": ["it", "s", "café", "2", "погода"], "": []}
    assert_function_results(spark, text.words, cases)


def test_created_at_is_parsed_as_iso_8601_timestamp(spark):
    expected = at(1, 10)
    valid = {
        "2025-01-01T10:00:00Z": expected,
        "2025-01-01T15:30:00.000+05:30": expected,
        "2025-01-01T08:00:00-0200": expected,
        "2025-01-01T10:00Z": expected,
        "20250101T100000Z": expected,
        "2025-01-01 10:00:00": expected,
        "2025-01-01T10:00:00,5Z": expected + dt.timedelta(seconds=0.5),
    }
    invalid = [
        None,
        "",
        "not-a-date",
        "2025",
        "10:00:00",
        "2025-02-30T10:00:00Z",
        "1735689600",
    ]
    assert_function_results(
        spark, times.parse_created_at, {**valid, **dict.fromkeys(invalid)}
    )


def test_dates_and_hours_use_utc_regardless_of_session_timezone(spark):
    before_epoch = dt.datetime(1969, 12, 31, 23, 59, 59, 500_000, dt.UTC)
    dates = {at(1, 23, 59): day(1), at(2): day(2), before_epoch: dt.date(1969, 12, 31)}
    assert_function_results(spark, times.utc_date, dates, "timestamp")
    assert_function_results(
        spark, times.utc_hour, {at(1, 10, 59): at(1, 10), None: None}, "timestamp"
    )


def test_weeks_start_on_monday(spark):
    assert_function_results(
        spark,
        times.week_start,
        {day(5): day(-1), day(6): day(6), day(12): day(6)},
        "date",
    )


def test_labels_use_unrounded_thresholds(spark):
    cases = {
        0.05: "positive",
        0.0499: "neutral",
        -0.05: "negative",
        0.0: "neutral",
        None: None,
    }
    assert_function_results(spark, posts.sentiment_label, cases, "double")


def test_only_well_formed_json_objects_are_parsed(spark):
    invalid = [
        None,
        "",
        "12",
        "null",
        '[{"id": "1"}]',
        '{"id": "1"',
        '{"id": "1", "a": {"b": 1}',
        '{"id": "1", "a": {"b": oops}, "z": 1}',
        '{"id": "1", "z": "bad \\q escape"}',
        '{"id": "1"} trailing',
        '{"id": "1"}{"id": "2"}',
        '{"id": "1"}}',
        "{'id': '1'}",
        '{"id": NaN}',
        '{"id":"1"},"x":1',
        '{"id":"1"},"complete":true} junk',
        '{"id":"1"},"document":{"id":"2"}',
        '{"id":"1"}] junk',
        """{"a": {"b": 'x'}, "id": "1"}""",
        '{"a": {"b": "raw\ttab"}, "id": "1"}',
    ]
    valid = {
        ' {"id": 7} ': {"id": "7", "a": None},
        '{"a": "wrong type", "id": "1"}': {"id": "1", "a": None},
        "{}": {"id": None, "a": None},
        """{"id": "0", "a": "it's \\"x\\"", "id": "1"}""": {"id": "1", "a": None},
    }
    assert_function_results(
        spark,
        lambda value: payloads.parse_json_document(
            value, "struct<id: string, a: struct<b: int>>"
        ),
        {**dict.fromkeys(invalid), **valid},
    )


@pytest.mark.parametrize(
    "document, kind",
    [
        (
            '{"id": "1", "a": {"b": [1, "x\\"y"], "c": null}, "z": true}',
            "struct<id: string>",
        ),
        (
            '{"id": "1", "a": {"b": 12, "c": {}}}',
            "struct<id: string, a: struct<b: int>>",
        ),
        (
            '{"id": "1", "raw": {"a": {"b": null}, "c": [true]}}',
            "struct<id: string, raw: string>",
        ),
        ('[{"id": "1"}, null, {"id": [2]}]', "array<variant>"),
        ('{"a": 1, "b": {"c": "d"}}', "map<string, variant>"),
    ],
)
def test_rejects_truncated_json(spark, document, kind):
    cases = {
        document[:length]: length == len(document)
        for length in range(len(document) + 1)
    }
    assert_function_results(
        spark,
        lambda value: payloads.parse_json_document(value, kind).isNotNull(),
        cases,
    )


def is_json(candidate: str) -> bool:
    try:
        json.loads(candidate)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    "parse, frame",
    [
        (payloads.parse_envelope, '{{"id": 1, "raw": {}}}'),
        (payloads.parse_status, "{}"),
        (
            lambda value: payloads.parse_json_objects(value, "struct<id: variant>"),
            "[{}, 5]",
        ),
        (
            lambda value: payloads.parse_json_document(value, "map<string, variant>"),
            "{}",
        ),
    ],
    ids=["envelope", "status", "page", "fields"],
)
def test_validation_of_mutated_json_matches_strict_parser(spark, parse, frame):
    payload = status(
        "1",
        replies_count="2",
        application={"name": "é", "website": None},
        account={"bot": False, "followers_count": -1.5e3},
        tags=[{"name": "x", "history": [True]}, None],
    )
    document = frame.format(json.dumps(payload))
    positions = range(1, len(document))
    mutated = [
        document[:n] + replacement + document[n + 1 :]
        for n in positions
        for replacement in ("", *'x,}]"')
    ]
    cases = {
        candidate: is_json(candidate)
        for candidate in [*mutated, *(document[:n] for n in positions)]
    }
    assert_function_results(spark, lambda value: parse(value).isNotNull(), cases)


def test_rejects_trailing_content_after_page_array(spark):
    cases = {
        '[{"id":"9"}],"next":null': False,
        '[{"id":"9"}],[]': False,
        '[{"id":"9"}]': True,
    }
    assert_function_results(
        spark,
        lambda body: payloads.parse_json_objects(
            body, "struct<id: string>"
        ).isNotNull(),
        cases,
    )


def test_parses_duplicate_keys_without_session_config(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    raw = '{"x":1,"x":2,"replies_count":"3","favourites_count":7,"tags":[{"name":"a","name":"b"}]}'

    def extract_fields(value):
        parsed = payloads.parse_status(value)
        return F.concat_ws(
            " ", parsed["favourites_count"], payloads.extract_tag_names(parsed["tags"])
        )

    assert_function_results(spark, extract_fields, {raw: "7 b"})


def test_json_types(spark):
    cases = {
        '"5"': "string",
        "-1.5e3": "number",
        "false": "boolean",
        "{}": "object",
        "[]": "array",
        "null": "null",
    }
    assert_function_results(
        spark, lambda value: payloads.json_type(F.parse_json(value)), cases
    )
