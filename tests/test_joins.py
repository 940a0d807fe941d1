"""Tests that lookup joins return the same rows whether or not the lookup can be broadcast."""

import pytest

from moodlake.operators import joins
from moodlake.queries import streams
from tests.builders import table
from tests.compare import collect_rows


@pytest.fixture
def large_lookups(monkeypatch):
    """Lower the broadcast threshold so only tiny lookups fit, and limit the number of hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, large_lookups, how):
    skewed_keys = ["hot"] * 40 + [None] * 30 + ["a", "b", "b", "unlisted"]
    skewed_df = table(
        spark, "n int, key string", [(n % 3, key) for n, key in enumerate(skewed_keys)]
    )
    lookup_keys = ["hot", "a", "b", "unused", None]
    lookup_df = table(
        spark, "key string, value string", [(key, f"of {key}") for key in lookup_keys]
    )
    assert not joins.fits_broadcast(lookup_df)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert collect_rows(
        joins.join_lookup(skewed_df, lookup_df, "key", how)
    ) == collect_rows(expected_df)


def test_fits_broadcast_measures_bytes_not_rows(spark, large_lookups):
    assert joins.fits_broadcast(table(spark, "text string", [("short",), (None,)]))
    assert not joins.fits_broadcast(table(spark, "text string", [("long" * 50,)]))
    with pytest.raises(ValueError, match="nested"):
        joins.fits_broadcast(table(spark, "tags array<string>", []))
