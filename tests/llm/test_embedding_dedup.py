"""Tests for spherical-cap filters and grouping of near-duplicate embeddings."""

from itertools import product

import numpy as np
import pytest

from moodlake.llm.embedding_dedup import find_embedding_duplicate_groups
from moodlake.llm.product_codes import ProductCode
from tests.builders import table
from tests.llm import brute_force
from tests.llm.corpus import collect_sorted, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors: np.ndarray, cosine, rng) -> np.ndarray:
    """For each unit vector, generate a random vector with exactly the given cosine similarity."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decode_finds_all_directions_above_threshold():
    code = ProductCode.design(32, 0.01, 0.95, 1e-4, seed=1)
    vectors = normalize_vectors(np.random.default_rng(1).standard_normal((50, 32)))
    directions = np.array(
        [sum(words) for words in product(*(block.T for block in code.blocks))]
    )
    dot_products = vectors @ directions.T
    thresholds = np.minimum(code.height, np.sort(dot_products)[:, -code.least_filters])
    expected = np.argwhere(dot_products >= thresholds[:, None]).tolist()
    assert sorted(np.column_stack(code.list_decode(vectors)).tolist()) == expected


@pytest.mark.parametrize(
    "dimensions, rows", [(64, 5e2), (64, 5e4), (64, 1e7), (256, 1e10), (8, 1e4)]
)
def test_pairs_at_threshold_share_a_filter_at_any_table_size(dimensions, rows):
    rng = np.random.default_rng(2)
    code = ProductCode.design(dimensions, 8 / rows, 0.95, 1e-4, seed=0)
    vectors = normalize_vectors(rng.standard_normal((400, dimensions)))
    left, right = (
        set(zip(*code.list_decode(v)))
        for v in (vectors, make_vectors_at_cosine(vectors, 0.95, rng))
    )
    assert len({row for row, _ in left & right}) >= 0.995 * len(vectors)


def test_degrees_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = normalize_vectors(rng.standard_normal((200, 64)))
    chain = [base[:1]]
    for _ in range(8):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = make_vectors_at_cosine(
        base[[1] * 120], rng.uniform(0.96, 1, (120, 1)), rng
    )
    near = make_vectors_at_cosine(base[2:40], 0.9501, rng)
    far = make_vectors_at_cosine(base[40:80], 0.9499, rng)
    vectors = rng.permutation(
        np.vstack([base, *chain, cluster, cluster[:5], near, far, 3 * near])
    )
    df = with_conflicting_columns(
        table(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    )
    actual = collect_sorted(find_embedding_duplicate_groups(df, tile_size=50), "vec_id")
    degrees, groups = brute_force.compute_cosine_degrees_and_components(vectors)
    assert [row[1:] for row in actual] == [
        (degrees[n], g, g == n) for n, g in enumerate(groups)
    ]


def test_handles_invalid_and_extreme_vectors(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    extreme = [
        (20, [1e-300, 1e-300]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [1.0] * 3),
    ]
    df = table(
        spark,
        VECTOR_SCHEMA,
        [*enumerate(invalid), *extreme, (23, [2.0]), (None, [5.0])],
    )
    assert list(
        map(tuple, collect_sorted(find_embedding_duplicate_groups(df), "vec_id"))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *((20, 2, 20, True), (21, 2, 20, False), (21, 2, 20, False), (22, 0, 22, True)),
        *((23, 1, 23, True), (None, 1, 23, False)),
    ]
