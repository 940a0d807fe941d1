"""Tests for grouping near-duplicate documents by Jaccard similarity."""

import random

import pyarrow as pa
import pytest

from moodlake.llm import jaccard_join
from moodlake.llm.components import find_component_roots
from moodlake.llm.frames import Steps
from moodlake.llm.shingles import shingle_sets
from tests.builders import table
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    " ",
    "a",
    "A ",
    "a b",
    "É",
    "é",
    "a\xa0b",
    "x " * 7,
    "x " * 5,
]


def test_shingle_set_sizes_match_brute_force():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 4),
        generate_text(1, 5),
        generate_text(1, 3000, "a b"),
    ]
    offsets = shingle_sets(pa.array(texts), 5)[1]
    assert (offsets[1:] - offsets[:-1]).tolist() == [
        len(brute_force.get_shingles(t)) for t in texts
    ]


def test_connected_components_with_chains_hubs_and_duplicate_edges(spark):
    nodes = random.Random(3).sample(range(60), 60)
    edges = [*zip(nodes[:24], nodes[1:25]), *((nodes[30], n) for n in nodes[30:50] * 2)]
    with Steps(spark) as steps:
        roots = dict(
            find_component_roots(table(spark, "a long, b long", edges), steps).collect()
        )
    assert [roots.get(node, node) for node in range(60)] == brute_force.components(
        60, edges
    )


@pytest.mark.parametrize("percent, width", [(75, 5), (50, 1)])
def test_groups_match_brute_force(spark, monkeypatch, percent, width):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_PART", 4)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_ENTRY", 100 if width == 5 else 1)
    rng = random.Random(percent)
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(14):
        words = generate_text(seed, rng.choice([7, 12, 40, 150, 900])).split()
        for variant in range(9):
            words = (
                words[rng.randint(0, len(words) // 5) :]
                + generate_text(variant, 2).split()
            )
            texts.append(" ".join(w if rng.random() > 0.015 else "edit" for w in words))
    unique_words = [f"w{n}" for n in range(44)]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:34]),
        " ".join(unique_words[11:]),
    ]

    docs_df = with_conflicting_columns(documents(spark, texts))
    rows = collect_sorted(
        jaccard_join.find_near_duplicate_groups(docs_df, percent / 100, width)
    )
    expected = brute_force.find_jaccard_components(texts, percent, width)
    assert [row.component_id for row in rows] == expected
    assert [row.kept for row in rows] == [n == root for n, root in enumerate(expected)]


def test_large_near_duplicate_cluster_verifies_linear_number_of_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_verify = jaccard_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    words = generate_text("crowd", 120).split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 :]]) for n in range(600)
    ]
    rows = jaccard_join.find_near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.component_id for row in rows} == {0} and sum(pair_counts) < 5 * len(
        texts
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 80)
    text_b = generate_text(2, 80)
    texts = [text_a, text_a, text_a + " more", text_b, text_b, None, None]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[1, 1, 2, 2, None, 5, 6])
    )
    deduped_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted(deduped_df)] == [
        (1, text_a),
        (2, text_b),
        (5, None),
        (6, None),
    ]
