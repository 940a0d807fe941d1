"""Group near-duplicate embeddings with spherical-cap filters.

Each distinct vector is list-decoded to the filters it passes (see `product_codes`), and vectors
that share a filter form candidate pairs. Candidates are first pruned by sign sketch, so only
vectors with a plausible match are fetched and verified in double precision. Oversized filters are
split into tiles for verification. A tile returns link counts and a spanning forest instead of
pairs, and skips pairs that share a lower-numbered filter, so each link is counted once.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm import arrays
from moodlake.llm.components import find_component_roots
from moodlake.llm.frames import Steps, join_on_skewed_keys
from moodlake.llm.product_codes import ProductCode

# The product code scales with the table, so about this many vectors pass each filter by chance.
VECTORS_PER_FILTER = 8

_SKETCH_WORDS = 3
_SKETCH_COLUMNS = [f"signs_{word}" for word in range(_SKETCH_WORDS)]
_DECODE_BATCH_SIZE = 512


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group (`vec_id`, `embedding`) rows linked by a cosine similarity of at least `threshold`.

    For every row, returns `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (minimum id in its connected component) and `kept` (whether it has that id).
    No pair below the threshold is linked. The filters are sized for a false negative rate of
    `miss_rate` at the threshold, and a much lower rate for more similar pairs.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Neither are pairs with different dimensions. Duplicate rows link to each other. `component_id`
    is null only if every id in the group is null.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or tile_size < 1:
        raise ValueError(
            "threshold must lie in (0, 1], miss_rate in (0, 1) and tile_size above 0"
        )
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = is_finite & F.exists(values, lambda x: x != 0)
    all_vectors = vectors.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("vector")
    )

    with Steps(vectors.sparkSession) as steps:
        distinct_vectors = all_vectors.filter(F.isnotnull("vector")).groupBy("vector")
        distinct_vectors = distinct_vectors.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        # Sort so that a retried task assigns the same ids to its vectors.
        distinct_vectors = distinct_vectors.sortWithinPartitions("least_id", "vector")
        distinct_vectors = distinct_vectors.withColumn(
            "item", F.monotonically_increasing_id()
        )
        distinct_vectors = steps.table(distinct_vectors, "vectors")

        design = partial(
            ProductCode.design,
            cap_share=VECTORS_PER_FILTER / max(distinct_vectors.count(), 1),
            threshold=threshold,
            miss_rate=miss_rate,
            seed=seed,
        )
        schema = ", ".join(
            f"{name} long" for name in ("filter", "item", *_SKETCH_COLUMNS)
        )
        assignments = distinct_vectors.select("item", "vector").mapInArrow(
            partial(_assign_filters, design=design, seed=seed), schema
        )
        candidates = _find_candidate_members(
            steps.table(assignments, "filters"), threshold, tile_size, steps
        )
        tiles = (
            _build_tiles(candidates, distinct_vectors)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        verified_links = tiles.mapInArrow(
            partial(_verify_tiles, threshold=threshold),
            "item long, root long, links long",
        )
        verified_links = steps.table(verified_links, "vector-links")
        roots = find_component_roots(verified_links.select("item", "root"), steps)
        return steps.result(
            _assign_components(all_vectors, distinct_vectors, verified_links, roots),
            "vector-groups",
        )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of the same dimension to a matrix of rows with unit L2 norm.

    Values are rescaled first to avoid overflow or underflow when squared.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_filters(
    batches: Iterator[pa.RecordBatch], design: Callable[[int], ProductCode], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row for each vector and filter it passes, with a random-projection sign sketch."""
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            code = design(dim)
            dim_batch = batch.filter(dims == dim)
            rng = np.random.RandomState([seed, dim, 1])
            hyperplanes = rng.standard_normal((dim, 64 * _SKETCH_WORDS))
            dim_salt = rng.randint(1 << 62, dtype=np.int64)
            for start in range(0, len(dim_batch), _DECODE_BATCH_SIZE):
                chunk = dim_batch.slice(start, _DECODE_BATCH_SIZE)
                unit_vectors = _normalize_vectors(chunk["vector"])
                row_indices, filter_ids = code.list_decode(unit_vectors)
                sketches = np.packbits(unit_vectors @ hyperplanes > 0, axis=1).view(
                    np.int64
                )
                columns = [
                    filter_ids ^ dim_salt,
                    chunk["item"].to_numpy()[row_indices],
                    *sketches[row_indices].T,
                ]
                yield pa.record_batch(
                    columns, names=["filter", "item", *_SKETCH_COLUMNS]
                )


def _find_candidate_members(
    assignments: DataFrame, threshold: float, tile_size: int, steps: Steps
) -> DataFrame:
    """Return (filter, item, parts) for vectors that may have a match in the same filter.

    The expected Hamming distance between sketches is proportional to the angle, and the cutoff
    allows five standard deviations. Filters too large for one tile skip this pruning and are
    split into several parts.
    """
    num_bits = 64 * _SKETCH_WORDS
    mismatch_prob = math.acos(threshold) / math.pi
    max_distance = (
        math.ceil(
            num_bits * mismatch_prob
            + 5 * math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
        )
        + 1
    )
    filter_sizes = assignments.groupBy("filter").count().filter(F.col("count") > 1)
    num_parts = F.ceil(F.col("count") / tile_size).alias("parts")
    members = join_on_skewed_keys(
        assignments, filter_sizes.select("filter", num_parts), "filter"
    )
    members = steps.table(members, "shared-filters")

    left, right = (
        members.filter(F.col("parts") == 1).alias(name) for name in ("one", "other")
    )
    hamming_distance = sum(
        F.bit_count(F.col(f"one.{name}").bitwiseXOR(F.col(f"other.{name}")))
        for name in _SKETCH_COLUMNS
    )
    is_candidate = (F.col("one.filter") == F.col("other.filter")) & (
        hamming_distance <= max_distance
    )
    candidates = left.join(
        right, is_candidate & (F.col("one.item") != F.col("other.item")), "left_semi"
    )
    return candidates.union(members.filter(F.col("parts") > 1)).select(
        "filter", "item", "parts"
    )


def _build_tiles(candidates: DataFrame, distinct_vectors: DataFrame) -> DataFrame:
    """Replicate each candidate's vector and lower-numbered filters to every tile it belongs to.

    A tile is identified by a filter and a pair of its parts.
    """
    item_filters = F.sort_array(F.collect_list(F.struct("filter", "parts"))).alias(
        "own"
    )
    candidate_vectors = (
        candidates.groupBy("item").agg(item_filters).join(distinct_vectors, "item")
    )
    part = F.pmod(F.xxhash64("item"), "entry.parts")
    other_part = F.col("other_part")
    exploded = candidate_vectors.select(
        "*", F.posexplode("own").alias("rank", "entry")
    ).withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("entry.parts") - 1))
    )
    low = F.least(part, other_part).alias("low")
    high = F.greatest(part, other_part).alias("high")
    return exploded.select(
        F.struct("entry.filter", low, high).alias("tile"),
        F.signum(part - other_part).cast("int").alias("side"),
        F.slice("own.filter", 1, F.col("rank")).alias("lower_filters"),
        "item",
        "copies",
        "vector",
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            keys = np.stack([field.to_numpy() for field in batch["tile"].flatten()])
            bounds = arrays.find_run_offsets(*keys).tolist()
            for start, stop in zip(bounds, bounds[1:], strict=False):
                yield keys[:, start].tolist(), batch.slice(start, stop - start)

    def to_record_batch(results: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.hstack(results)), names=["item", "root", "links"]
        )

    results = []
    for _, tile_slices in groupby(iter_tile_slices(), itemgetter(0)):
        results.append(
            _verify_tile(
                pa.concat_batches([tile_slice for _, tile_slice in tile_slices]),
                threshold,
            )
        )
        if len(results) == _DECODE_BATCH_SIZE:
            yield to_record_batch(results)
            results = []
    if results:
        yield to_record_batch(results)


def _verify_tile(tile: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Return the item id, minimum reachable item id and linked row count of each linked vector."""
    unit_vectors = _normalize_vectors(tile["vector"])
    sides = tile["side"].to_numpy()
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold, 1) & (
        sides[:, None] == -sides
    )
    adjacency |= adjacency.T

    lower_filters, offsets = arrays.flatten_list_column(tile["lower_filters"])
    unique_filters, filter_indices = np.unique(lower_filters, return_inverse=True)
    membership = np.zeros((len(tile), len(unique_filters)), np.float32)
    membership[arrays.lengths_to_run_ids(np.diff(offsets)), filter_indices] = 1
    adjacency &= membership @ membership.T == 0

    item_ids = tile["item"].to_numpy()
    link_counts = adjacency @ tile["copies"].to_numpy()
    roots, previous_roots = item_ids, None
    while not np.array_equal(roots, previous_roots):
        roots, previous_roots = (
            np.where(adjacency, roots, roots[:, None]).min(axis=1),
            roots,
        )
    return np.stack([item_ids, roots, link_counts])[:, link_counts > 0]


def _assign_components(
    all_vectors: DataFrame,
    distinct_vectors: DataFrame,
    verified_links: DataFrame,
    roots: DataFrame,
) -> DataFrame:
    with_roots = distinct_vectors.join(roots.toDF("item", "root"), "item", "left")
    with_roots = with_roots.withColumn("root", F.coalesce("root", "item"))
    representatives = with_roots.groupBy("root").agg(F.min("least_id").alias("leader"))
    labels = join_on_skewed_keys(with_roots, representatives, "root")
    labels = labels.join(
        verified_links.groupBy("item").agg(F.sum("links").alias("links")),
        "item",
        "left",
    )
    component_id = F.coalesce("leader", "vec_id")
    return all_vectors.join(labels, "vector", "left").select(
        "vec_id",
        F.zeroifnull(F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
