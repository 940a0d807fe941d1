"""Tests that every query handles empty input tables."""

import pytest

from moodlake.commands import discover_queries
from moodlake.sources.layers import create_empty_df
from moodlake.sources.tables import TABLE_SCHEMAS, get_table_path

# Reports that return a fixed number of rows regardless of the input.
FIXED_ROW_COUNTS = {
    "check_layer_freshness": 4,
    "check_star_integrity": 4,
    "gold_build_unscored": 5,
    "gold_marts_refresh": 5,
    "gold_star_build": 1,
    "post_volume_rollup": 1,
    "stream_gold_star": 1,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLE_SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(get_table_path(output_dir, name))
    return output_dir


@pytest.mark.parametrize("name", discover_queries())
def test_query_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == FIXED_ROW_COUNTS.get(name, 0)
