"""Tests for suffix arrays and substring deduplication."""

import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodlake.llm import postings
from moodlake.llm.arrays import mix64
from moodlake.llm.frames import Steps
from moodlake.llm.substring_dedup import remove_repeated_substrings
from moodlake.llm.suffix_array import permuted_lcp, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

_FRAGMENT_STRATEGY = st.sampled_from(
    [b"a", b"b", b"ab", b"\x00", b"\xff", b"abaababa" * 9, b"z" * 700]
)


@settings(max_examples=150, deadline=None, database=None)
@given(
    text=st.binary(max_size=60)
    | st.lists(_FRAGMENT_STRATEGY, max_size=12).map(b"".join)
)
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_starts = build_suffix_array(data)
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    previous_starts = [len(text), *suffix_starts]
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in zip(previous_starts, suffix_starts)
    ]
    assert permuted_lcp(data, suffix_starts)[suffix_starts].tolist() == expected_lcp


def test_hot_and_regular_keys_have_exact_counts(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 10)
    monkeypatch.setattr(postings, "HOT_COPIES", 3)

    def make_keys(item: int) -> list[int]:
        task_local_hot_keys = [1] * (30 if item == 70 else 1)
        return [0, *task_local_hot_keys, 10 + item // 2, 1000 + item]

    def generate_postings(batches):
        for batch in batches:
            for item in batch["item"].to_pylist():
                keys = np.array(make_keys(item))
                yield postings.Postings(
                    mix64(keys.astype(np.uint64)), np.full(len(keys), item), keys
                )

    with Steps(spark) as steps:
        items = spark.range(5, 100, numPartitions=3).toDF("item")
        actual = (
            postings.find_shared_postings(items, generate_postings, 0, steps)[0]
            .drop("key")
            .collect()
        )
    pairs = [(item, key) for item in range(5, 100) for key in make_keys(item)]
    counts = Counter(key for _, key in pairs)
    first_item_by_key = {key: item for item, key in pairs[::-1]}
    expected = [
        (item, key, counts[key], first_item_by_key[key])
        for item, key in pairs
        if counts[key] > 1
    ]
    assert sorted(map(tuple, actual)) == expected


@pytest.mark.parametrize("length, copies_per_shard", [(100, 512), (24, 6)])
def test_substring_deduplication_matches_brute_force(spark, length, copies_per_shard):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 6000)
    texts = [
        None,
        "",
        "short",
        long_text,
        passage[: length - 1],
        *(
            f"{generate_text(n, 9)} {passage[n:]} {generate_text(-n, 9)}"
            for n in range(20)
        ),
        *(
            f"{generate_text(n + 50, 9)} {long_text[: length - 1]}{n}"
            for n in range(12)
        ),
        long_text[8100:16500] + long_text,
        "a" * 20_000,
        "xy" * (length // 2) + "x",
        "pq" * (length // 2 + 1),
        "é" + "日本語のテキスト" * 20,
        "©" + "日本語のテキスト" * 20 + "旦",
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_sorted(remove_repeated_substrings(docs, length, copies_per_shard))
    expected = brute_force.remove_duplicate_substrings(texts, length)
    for row, text, (kept_bytes, spans) in zip(rows, texts, expected, strict=True):
        assert (row.kept_bytes, list(map(tuple, row.removed_spans))) == (
            kept_bytes,
            spans,
        )
        data, bounds = (text or "").encode(), [
            0,
            *(bound for span in spans for bound in span),
            None,
        ]
        segments = [
            data[a:b].decode(errors="ignore") for a, b in zip(bounds[::2], bounds[1::2])
        ]
        assert row.text == (None if text is None else "".join(segments))
        assert row.n_bytes == len(data)
        assert all(row[name] == name for name in CONFLICTING_COLUMNS)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_text("copied", 50)
    rows = collect_sorted(
        remove_repeated_substrings(documents(spark, [text] * 4, ids=[7, 7, 9, None]))
    )
    assert [row.text for row in rows] == [text, text, "", ""]
