"""Find the hash keys that occur more than once in a corpus, and count them.

A corpus yields a posting every few bytes, and most are unique. Postings are therefore shuffled in
packed binary blocks, at a few bytes each, and only those with a shared key are expanded into rows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    find_run_offsets,
)
from moodlake.llm.frames import Steps, join_on_skewed_keys

POSTINGS_PER_BUCKET = 500_000

# A key with more than this many postings in a task's buffer is hot and is salted across buckets.
HOT_COPIES = 100

_BLOCK_SCHEMA = (
    "bucket long, fingerprints binary, detours binary, items binary, payloads binary"
)
_POSTING_SCHEMA = "key long, item long, payload int, copies long, first_item long"


class Postings(NamedTuple):
    """Parallel arrays of uint64 hash keys, int64 item IDs and int32 payloads."""

    keys: np.ndarray
    items: np.ndarray
    payloads: np.ndarray


def find_shared_postings(
    rows: DataFrame,
    extract_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]],
    expected_postings: int,
    steps: Steps,
) -> tuple[DataFrame, DataFrame]:
    """Return the postings whose key occurs at least twice, and the table they are read from.

    `rows` has an `item` column and yields about `expected_postings` postings. The result has `key`,
    `item`, `payload`, and each key's count (`copies`) and minimum item (`first_item`). Keys are
    truncated to a bucket and 32 bits, so about one in ten thousand collides, at any corpus size.
    Equal keys always match; callers must verify matches to rule out false positives.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_size = POSTINGS_PER_BUCKET
    hot_threshold = HOT_COPIES
    num_buckets = max(4 * num_partitions, expected_postings // bucket_size)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in _rebatch_postings(extract_postings(batches), 2 * bucket_size):
            yield _blocks(postings, num_buckets, hot_threshold)

    def count_postings(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_bucket(blocks, num_buckets, 4 * bucket_size, hot_threshold)

    # Sort for determinism, so that a retried task salts its hot keys the same way.
    blocks_df = rows.sortWithinPartitions("item").mapInArrow(
        pack_postings, _BLOCK_SCHEMA
    )
    postings_df = steps.table(
        blocks_df.groupBy("bucket").applyInArrow(count_postings, _POSTING_SCHEMA),
        "postings",
    )

    hot_df = postings_df.filter(F.col("copies") == 0).drop("copies", "first_item")
    totals_df = hot_df.groupBy("key").agg(
        F.count("*").alias("copies"), F.min("item").alias("first_item")
    )
    counted_hot_df = join_on_skewed_keys(hot_df, totals_df, "key")
    return (
        postings_df.filter(F.col("copies") > 0).unionByName(counted_hot_df),
        postings_df,
    )


def _rebatch_postings(batches: Iterable[Postings], min_size: int) -> Iterator[Postings]:
    buffer, num_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        num_buffered += len(batch.keys)
        if num_buffered >= min_size:
            yield Postings(*_concat_columns(buffer))
            buffer, num_buffered = [], 0
    if num_buffered:
        yield Postings(*_concat_columns(buffer))


def _concat_columns(chunks: list) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*chunks, strict=True)]


def _find_hot_key_indices(
    keys: np.ndarray, hot_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all hot-key postings, and the index of each hot key's first posting."""
    sorted_keys = np.sort(keys)
    hot_keys = np.unique(
        sorted_keys[hot_threshold:][
            sorted_keys[hot_threshold:] == sorted_keys[:-hot_threshold]
        ]
    )
    if not len(hot_keys):
        return np.zeros(0, int), np.zeros(0, int)
    indices = np.flatnonzero(hot_keys[np.searchsorted(hot_keys[:-1], keys)] == keys)
    return indices, indices[np.unique(keys[indices], return_index=True)[1]]


def _blocks(postings: Postings, num_buckets: int, hot_threshold: int) -> pa.RecordBatch:
    """Pack postings into one row per bucket, salting hot keys with a bucket offset (`detours`).

    One posting per hot key gets a salt of `num_buckets`, which wraps around to the key's home
    bucket and marks the key as hot there, since that bucket's count is incomplete.
    """
    hot_indices, marker_indices = _find_hot_key_indices(postings.keys, hot_threshold)
    salts = np.zeros(len(postings.keys), np.uint32)
    salts[hot_indices] = 1 + np.arange(len(hot_indices)) % num_buckets
    salts[marker_indices] = num_buckets
    bucket_ids = (((postings.keys >> 32) + salts) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bounds = find_run_offsets(bucket_ids[order])
    columns = {
        "fingerprints": postings.keys.astype(np.uint32),
        "detours": salts,
        "items": postings.items.astype(np.int64, copy=False),
        "payloads": postings.payloads.astype(np.int32, copy=False),
    }
    packed = {
        name: to_binary_column(values[order], bounds)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64), **packed}
    )


def _unpack_blocks(blocks: pa.RecordBatch, num_buckets: int) -> list[np.ndarray]:
    def unpack_column(name: str, dtype: type) -> np.ndarray:
        return flatten_binary_column(blocks[name])[0].view(dtype)

    salts = unpack_column("detours", np.uint32).astype(np.int64)
    home_buckets = blocks["bucket"][0].as_py() - salts
    home_buckets[home_buckets < 0] += num_buckets
    keys = home_buckets << 32 | unpack_column("fingerprints", np.uint32)
    return [
        keys,
        unpack_column("items", np.int64),
        unpack_column("payloads", np.int32),
        salts > 0,
    ]


def _count_bucket(
    blocks: Iterator[pa.RecordBatch],
    num_buckets: int,
    buffer_limit: int,
    hot_threshold: int,
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's shared postings. Hot keys get `copies` = 0 and are counted later in Spark."""
    buffer = []
    for batch in blocks:
        buffer.append(_unpack_blocks(batch, num_buckets))
        if sum(len(chunk[0]) for chunk in buffer) > buffer_limit:
            # A key can be hot overall without being hot in any one task.
            keys, items, payloads, is_hot = _concat_columns(buffer)
            hot_indices, marker_indices = _find_hot_key_indices(keys, hot_threshold)
            flush_mask = np.zeros(len(keys), bool)
            (
                flush_mask[hot_indices],
                flush_mask[marker_indices],
                is_hot[marker_indices],
            ) = (True, False, True)
            placeholders = np.zeros(flush_mask.sum(), np.int64)
            yield _to_record_batch(
                keys[flush_mask],
                items[flush_mask],
                payloads[flush_mask],
                placeholders,
                placeholders,
            )
            buffer = [
                [column[~flush_mask] for column in (keys, items, payloads, is_hot)]
            ]
            buffer_limit = max(buffer_limit, 2 * len(buffer[0][0]))

    columns = _concat_columns(buffer)
    order = np.argsort(columns[0])
    keys, items, payloads, is_hot = (column[order] for column in columns)
    bounds = find_run_offsets(keys)
    counts = np.diff(bounds)
    copies = np.repeat(
        np.where(np.logical_or.reduceat(is_hot, bounds[:-1]), 0, counts), counts
    )
    first_items = np.repeat(np.minimum.reduceat(items, bounds[:-1]), counts)
    shared_indices = np.flatnonzero(copies != 1)
    yield _to_record_batch(
        *(
            column[shared_indices]
            for column in (keys, items, payloads, copies, first_items)
        )
    )


def _to_record_batch(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        list(columns), names=["key", "item", "payload", "copies", "first_item"]
    )
