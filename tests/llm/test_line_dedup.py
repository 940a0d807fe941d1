"""Tests for edit distance and line-level deduplication."""

import random

import pytest
from pyspark.sql import functions as F

from moodlake.llm import line_dedup
from moodlake.llm.edit_distance import banded_edit_distance, character_parity
from moodlake.operators import joins
from tests.builders import table
from tests.llm import brute_force
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *"abé😀 "]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_edit_distance_is_exact_within_band(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 90))) for _ in range(300)]
    pairs = [
        ("", ""),
        ("", "a"),
        *((t, edited(t, rng.randint(0, 9), rng)) for t in texts),
    ]
    a, b = F.col("a"), F.col("b")
    parity_distance = F.bit_count(character_parity(a).bitwiseXOR(character_parity(b)))
    df = table(spark, "a string, b string", [*pairs, (None, "a")])
    *rows, null_row = df.select(
        banded_edit_distance(a, b, max_edits), parity_distance
    ).collect()
    assert null_row[0] is None
    for pair, (actual, differing_bits) in zip(pairs, rows, strict=True):
        distance = brute_force.levenshtein(*pair)
        assert actual == min(distance, max_edits + 1) and differing_bits <= 2 * distance


@pytest.mark.parametrize(
    "max_edits, broadcast_bytes", [(2, joins.BROADCAST_BYTES), (3, 0)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, max_edits, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "LINES_PER_PART", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(max_edits)
    base_lines = ["", "ok", "a" * 14, *(generate_text(n, 2 + n % 5) for n in range(14))]
    lines = [edited(rng.choice(base_lines), rng.randint(0, 5), rng) for _ in range(220)]
    lines += [f"Visitor number {rng.randint(1, 99_999)}" for _ in range(60)]
    texts = [
        None,
        "",
        "\n\n",
        *("\n".join(lines[n : n + 4]) for n in range(0, len(lines), 4)),
    ]

    docs_df = with_conflicting_columns(documents(spark, texts))
    rows = collect_sorted(
        line_dedup.remove_repeated_lines(docs_df, max_edits, min_chars=10)
    )
    assert [row.text for row in rows] == brute_force.remove_duplicate_lines(
        texts, max_edits, 10
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_handles_long_lines_duplicate_rows_and_null_ids(spark):
    long_line = generate_text("long", 20_000)
    notice = "This notice is on every page."
    texts = [f"{long_line}\n{notice}\n{notice}"] * 2 + [
        f"x{long_line}y\nown",
        f"xx{long_line}yz!",
        notice,
    ]
    docs_df = documents(spark, texts, ids=[1, 1, 2, 3, None])
    rows = collect_sorted(line_dedup.remove_repeated_lines(docs_df))
    assert [row.removed_lines for row in rows] == [[2], [2], [0], [], [0]]
    assert [row.text for row in rows] == [f"{long_line}\n{notice}"] * 2 + [
        "own",
        texts[3],
        "",
    ]


def test_deduplicates_short_lines_with_lower_edit_limit(spark):
    cases = [
        ("*", "*", True),
        ("Share", "Share", True),
        ("Chapter 1", "Chapter 2", False),
        ("Read more", "Read more!", False),
        ("Contact us!", "Contact us", True),
        ("Advertisement", "advertisement", True),
        ("Privacy policy", "privacy Policy", False),
        ("Sign in to continue", "Sign in to continue!!", False),
        ("Back to the top now!", "Back to the top now", True),
        ("All rights reserved.", "all rights reserved!", True),
        ("", "", False),
        (" \r", " \r", False),
    ]
    first_lines, second_lines, dup_flags = zip(*cases, strict=True)
    docs_df = documents(spark, ["\n".join(first_lines), "\n".join(second_lines)])
    rows = collect_sorted(line_dedup.remove_repeated_lines(docs_df))
    assert [row.removed_lines for row in rows] == [
        [],
        [n for n, is_dup in enumerate(dup_flags) if is_dup],
    ]
