"""Tests for graph algorithms and hashtag co-occurrence against brute-force references."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from moodlake.operators import cooccurrence, graphs, network
from moodlake.queries import conversations, conversations_sql
from tests.builders import bronze, enriched, make_post, make_record, status, table
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows


def assert_matches_pagerank(result, edges: list[tuple]) -> None:
    """Assert that the ranks approximate the exact solution of the PageRank linear system."""
    nodes = sorted({node for edge in edges for node in edge})
    index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        adjacency[index[target], index[source]] = 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_ranks = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))

    rows = collect_rows(result)
    in_degrees = Counter(target for _, target in edges)
    assert sorted(row[:2] for row in rows) == [
        (node, in_degrees[node]) for node in nodes
    ]
    ranks = {node: rank for node, _, rank in rows}
    assert ranks == pytest.approx(dict(zip(nodes, exact_ranks)), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1)


def test_find_roots_handles_deep_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    edges = table(spark, "node int, parent int", [*chain, *cycles, (201, 200)])
    assert_rows_equal(
        graphs.find_roots(edges), [*((n, 0, n) for n in range(1, 70)), (201, 200, 1)]
    )


def test_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(5).sample(range(120), 120)
    chains = [nodes[:90], nodes[90:118], nodes[118:]]
    edges = table(
        spark,
        "a int, b int",
        [edge for chain in chains for edge in pairwise(chain)] * 2,
    )
    expected = [(node, min(chain)) for chain in chains for node in chain]
    assert_rows_equal(graphs.connected_components(edges), expected)


def test_pagerank_with_hubs_rank_sinks_and_dangling_nodes(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 7)
    fan_out_edges = [(0, node) for node in range(1, 40)]
    fan_in_edges = [(node, 1) for node in range(10, 30)]
    edges = [*fan_out_edges, *fan_in_edges, (1, 2), (2, 1), *pairwise(range(39, 50))]
    assert_matches_pagerank(graphs.pagerank(table(spark, "a int, b int", edges)), edges)


def test_mention_influence_matches_pagerank_on_sample_tables(spark, data_dir):
    edges = fetch_sql_rows(data_dir, conversations_sql.MENTION_LINKS)
    assert_matches_pagerank(
        conversations.mention_influence_rank(spark, data_dir), edges
    )


def test_reply_threads_use_latest_delivery_and_score_only_english(spark, scorer):
    statuses = [
        status("1", in_reply_to_id="never collected"),
        status("2", in_reply_to_id="alone"),
        status("2", in_reply_to_id=1, language="de", account=None),
        status("3", in_reply_to_id="2", content=None, account={"id": "bob"}),
        status("alone"),
        status("x", in_reply_to_id="y"),
        status("y", in_reply_to_id="x"),
        status(None, in_reply_to_id="alone"),
    ]
    bronze_df = bronze(
        spark, [make_record(n, payload) for n, payload in enumerate(statuses)]
    )
    assert_rows_equal(
        network.reply_threads(bronze_df, scorer), [("1", 3, 2, 2, 0.4588 / 2)]
    )


@pytest.mark.parametrize("tags_per_block", [3, cooccurrence.TAGS_PER_BLOCK])
def test_tag_cooccurrence_matches_brute_force(spark, monkeypatch, tags_per_block):
    monkeypatch.setattr(cooccurrence, "TAGS_PER_BLOCK", tags_per_block)
    rng = random.Random(7)
    names = ["", "É", *(f"t{n}" for n in range(38))]
    tag_sets = [
        sorted(rng.sample(names, size)) for size in [30, 25, 9, *[1, 2, 3, 4] * 8]
    ]
    deliveries = [
        make_post(str(n), tags=[*subset, None])
        for n, tags in enumerate(tag_sets)
        for subset in (tags[:2], tags[1:])
    ]
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(pair for tags in tag_sets for pair in combinations(tags, 2))
    expected = [
        (
            a,
            b,
            n,
            tag_counts[a],
            tag_counts[b],
            n * len(tag_sets) / (tag_counts[a] * tag_counts[b]),
        )
        for (a, b), n in pair_counts.items()
        if n > 1
    ]
    posts = enriched(
        spark, [*deliveries, make_post(None, tags=names), make_post("untagged")]
    )
    assert_rows_equal(cooccurrence.tag_cooccurrence(posts), expected)


def test_tag_cooccurrence_avoids_quadratic_cost_for_post_with_many_tags(spark):
    tags = [f"t{n}" for n in range(40_000)]
    single_tag_posts = [make_post(tag, tags=[tag]) for tag in tags]
    posts = enriched(
        spark,
        [
            make_post("flood", tags=tags),
            make_post("pair", tags=tags[:2]),
            *single_tag_posts,
        ],
    )
    pairs = cooccurrence.tag_cooccurrence(posts).drop("lift")
    assert_rows_equal(pairs, [("t0", "t1", 2, 3, 3)])


def test_large_shared_tag_set_forms_one_cluster_without_enumerating_pairs(spark):
    tags = [f"t{n}" for n in range(40_000)]
    clusters = cooccurrence.tag_clusters(
        enriched(spark, [make_post(post_id, tags=tags) for post_id in "ab"])
    )
    assert_rows_equal(
        clusters.groupBy("cluster_name", "cluster_tags").count(),
        [("t0", 40_000, 40_000)],
    )


def test_tag_clusters_match_brute_force_connected_components(spark):
    rng = random.Random(11)
    posts_by_tag = {
        f"t{n}": set(rng.sample(range(40), rng.randint(1, 5))) for n in range(30)
    }
    posts_by_tag |= {
        f"{prefix}{tag}": posts_by_tag[tag]
        for tag in list(posts_by_tag)[:12]
        for prefix in "az"
    }
    cluster_by_tag = {tag: {tag} for tag in posts_by_tag}
    for (a, posts_a), (b, posts_b) in combinations(posts_by_tag.items(), 2):
        if len(posts_a & posts_b) >= max(2, 0.3 * len(posts_a | posts_b)):
            cluster_by_tag |= dict.fromkeys(
                merged := cluster_by_tag[a] | cluster_by_tag[b], merged
            )
    posts = [
        make_post(str(n), tags=[tag, None])
        for tag, ids in posts_by_tag.items()
        for n in ids
    ] * 2
    assert_rows_equal(
        cooccurrence.tag_clusters(
            enriched(spark, [*posts, make_post(None, tags=["x"])]), 0.3
        ),
        [
            (tag, len(posts_by_tag[tag]), min(tags), len(tags))
            for tag, tags in cluster_by_tag.items()
        ],
    )
