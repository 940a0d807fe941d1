"""Tests comparing each SQL-expressible query with its reference SQL on the sample tables."""

import json

import pytest

from moodlake.queries import (
    ingestion,
    ingestion_sql,
    streams,
)
from tests.compare import assert_matches_sql, collect_rows, fetch_sql_rows


def test_published_fields_match_reference_sql(spark, data_dir):
    published_df = ingestion.publish_timeline_posts(spark, data_dir).drop("message")
    assert_matches_sql(published_df, data_dir, ingestion_sql.PUBLISHED_FIELDS)


def test_bronze_layer_matches_reference_sql_ignoring_json_formatting(spark, data_dir):
    bronze_df = ingestion.bronze_ingest_stream(spark, data_dir)

    def parse_raw_json(row: tuple) -> dict:
        fields = dict(zip(bronze_df.columns, row, strict=True))
        is_object = (fields["raw"] or "").startswith("{")
        return {**fields, "raw": json.loads(fields["raw"])} if is_object else fields

    expected_rows = fetch_sql_rows(data_dir, ingestion_sql.BRONZE_LAYER)
    for actual, expected in zip(collect_rows(bronze_df), expected_rows, strict=True):
        assert parse_raw_json(actual) == parse_raw_json(expected)
