"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window is a substring of `min_length` bytes. Its anchor (minimizer) is the minimum hash of its
shorter substrings. Equal windows have equal anchors, so routing the text around all occurrences of
an anchor to one shard puts every pair of equal windows in the same suffix array. Text with a unique
anchor cannot be a duplicate and is not sent to a shard.

Hot anchors are salted across several shards to limit skew. The first occurrence in each shard is
reprocessed with a longer anchor, and finally with the full window hash, until no anchor is split.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once
from moodlake.llm import arrays
from moodlake.llm.frames import (
    DOCUMENT_KEY,
    Steps,
    document_key_columns,
    total_text_bytes,
    join_document_results,
)
from moodlake.llm.postings import Postings, find_shared_postings
from moodlake.llm.suffix_array import permuted_lcp, build_suffix_array

SHARD_BYTES = 1 << 18

# Texts are split into chunks of this many windows so that long texts don't produce oversized rows.
WINDOWS_PER_CHUNK = 1 << 13

# Anchor lengths for the initial passes, as fractions of the window. Later passes use all of it.
_ANCHOR_SHARES = (1 / 3, 5 / 6)
_HASH_BATCH_BYTES = 1 << 16

_CHUNK_SCHEMA = "doc_id long, text_hash long, start long, bytes binary"
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text_hash": "int64",
        "start": "int64",
        "bytes": "binary",
        "end": "int64",
    }
)

# Sentinel for a window that would overrun its region. Sorts after every valid position.
_NO_POSITION = np.iinfo(np.int64).max


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 100, copies_per_shard: int = 512
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that also starts at an earlier position.

    Positions follow corpus order (see `frames`), then offset within the document. Matches are
    found in the original input, may overlap, and never cross documents. The result is exact;
    `copies_per_shard` only controls how many copies of a passage go into one suffix array.

    Every row is returned, with these columns added or replaced:

    - `n_bytes`: the size of the original text; 0 for null.
    - `removed_spans`: the maximal removed spans as (start, end) byte offsets, end exclusive.
    - `kept_bytes`: the remaining bytes; empty for null.
    - `text`: the remaining text, without characters split by a span boundary. Null stays null.
    """
    if min_length < 8 or copies_per_shard < 4:
        raise ValueError(
            "min_length must be at least 8, and copies_per_shard at least 4"
        )
    with Steps(docs.sparkSession) as steps:
        chunks, total_bytes, spans = (
            _split_into_chunks(docs, min_length),
            total_text_bytes(docs, "text"),
            None,
        )
        for anchor_fraction in chain(_ANCHOR_SHARES, repeat(1)):
            anchor = max(8, int(anchor_fraction * min_length))
            results = _run_search_pass(
                chunks, total_bytes, anchor, min_length, copies_per_shard, steps
            )
            duplicate_spans = results.filter(F.isnull("bytes")).drop("bytes")
            spans = duplicate_spans if spans is None else spans.union(duplicate_spans)
            chunks = results.filter(F.isnotnull("bytes")).drop("end")
            if not (total_bytes := total_text_bytes(chunks, "bytes")):
                break
        merged_spans = steps.result(_merge_spans(spans), "repeated-spans")

    empty_spans = F.array().cast(merged_spans.schema["spans"].dataType)
    docs_with_spans = join_document_results(
        docs,
        merged_spans,
        lambda result: {"removed_spans": F.coalesce(result.spans, empty_spans)},
    )
    retained_pieces = bind_once(
        F.coalesce("text", F.lit("")).cast("binary"), _extract_retained_bytes
    )
    valid_utf8_pieces = F.transform(retained_pieces, _trim_partial_characters)
    return docs_with_spans.withColumns(
        {
            "n_bytes": F.zeroifnull(F.octet_length("text")).cast("long"),
            "kept_bytes": F.array_join(retained_pieces, "").cast("binary"),
            "text": F.when(F.isnotnull("text"), F.array_join(valid_utf8_pieces, "")),
        }
    )


def _split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping chunks so that exactly one chunk fully contains each window."""

    def split_text(data: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length(data) - window, F.lit(WINDOWS_PER_CHUNK))
        return F.transform(
            starts,
            lambda start: F.struct(
                start.cast("long").alias("start"),
                F.substring(data, start + 1, WINDOWS_PER_CHUNK + window - 1).alias(
                    "bytes"
                ),
            ),
        )

    eligible_docs = docs.filter(F.octet_length("text") >= window).select(
        *document_key_columns(), "text"
    )
    return eligible_docs.select(
        *DOCUMENT_KEY, F.inline(bind_once(F.col("text").cast("binary"), split_text))
    )


def _run_search_pass(
    chunks: DataFrame,
    total_bytes: int,
    anchor: int,
    window: int,
    copies_per_shard: int,
    steps: Steps,
) -> DataFrame:
    """Run one search pass, returning duplicate spans (null `bytes`) and unresolved chunks."""
    chunks = chunks.withColumn("item", F.xxhash64(*DOCUMENT_KEY, "start"))
    anchors, postings_table = find_shared_postings(
        chunks.select("item", "bytes"),
        partial(_build_anchor_postings, anchor=anchor, window=window),
        2 * total_bytes // (window - anchor + 2),
        steps,
    )
    # Route each anchor by the smallest chunk ID that contains it, to keep copied passages together.
    is_hot = F.col("copies") > copies_per_shard
    num_salts = F.pow(2, F.ceil(F.log2(F.col("copies") / copies_per_shard))).cast(
        "long"
    )
    partition_key = F.xxhash64("first_item", F.when(is_hot, F.pmod("item", num_salts)))
    assignment = F.struct(
        "payload", partition_key.alias("route"), is_hot.alias("crowded")
    )
    chunk_assignments = (
        anchors.repartition("item")
        .groupBy("item")
        .agg(F.collect_set(assignment).alias("orders"))
    )

    regions = chunks.join(chunk_assignments, "item").mapInArrow(
        partial(_extract_regions, window=window),
        f"{_CHUNK_SCHEMA}, route long, crowded boolean",
    )
    shards = regions.repartition("route").sortWithinPartitions("route")
    results = shards.mapInArrow(
        partial(_search_shards, window=window), f"{_CHUNK_SCHEMA}, end long"
    )
    results = steps.table(results, "repeats")
    steps.release(postings_table)
    return results


def _build_anchor_postings(
    batches: Iterator[pa.RecordBatch], anchor: int, window: int
) -> Iterator[Postings]:
    """Emit a posting per run of windows sharing an anchor, with its first and last start offset."""
    for batch in arrays.split_batches(batches, "bytes", _HASH_BATCH_BYTES):
        data, offsets = arrays.flatten_binary_column(batch["bytes"])
        hashes = _hash_substrings(data, anchor)
        minimizers = _sliding_minimum(hashes, window - anchor + 1)
        stops = offsets[1:] - window + 1
        bounds = np.unique(
            np.concatenate([arrays.find_run_offsets(minimizers), offsets[:-1], stops])
        )
        # In periodic text an anchor is replaced by its own copy. An extra posting records this.
        recurrences = (
            np.flatnonzero(hashes[: len(minimizers) - 1] == minimizers[1:]) + 1
        )
        first_per_run = np.unique(
            np.searchsorted(bounds, recurrences), return_index=True
        )[1]
        bounds = np.union1d(bounds, recurrences[first_per_run])
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        in_bounds = bounds[:-1] < stops[rows]
        first_starts = bounds[:-1][in_bounds]
        last_starts = bounds[1:][in_bounds] - 1
        rows = rows[in_bounds]
        payloads = (
            (first_starts - offsets[rows]) * WINDOWS_PER_CHUNK
            + last_starts
            - offsets[rows]
        )
        yield Postings(
            arrays.mix64(minimizers[first_starts]),
            batch["item"].to_numpy()[rows],
            payloads,
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    multiplier = np.uint64(0x9E3779B97F4A7C15)
    words = arrays.sliding_uint64(data) * multiplier
    words ^= words >> 29
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= multiplier
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_regions(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Extract each chunk's candidate windows, merging adjacent ones with the same partition key."""
    for batch in arrays.split_batches(batches, "bytes", 8 * SHARD_BYTES):
        rows = arrays.lengths_to_run_ids(batch["orders"].value_lengths().to_numpy())
        payloads, partition_keys, is_hot = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["orders"].flatten().flatten()
        )
        order = np.lexsort((payloads, rows))
        first_starts, last_starts = np.divmod(payloads[order], WINDOWS_PER_CHUNK)
        cumulative_gaps = arrays.lengths_to_offsets(
            first_starts[1:] != last_starts[:-1] + 1
        )
        bounds = arrays.find_run_offsets(rows, partition_keys[order], cumulative_gaps)
        run_starts = bounds[:-1]
        rows = rows[run_starts]
        first_starts = first_starts[run_starts]
        ends = last_starts[bounds[1:] - 1] + window
        texts = batch["bytes"].to_pylist()
        slices = zip(rows.tolist(), first_starts.tolist(), ends.tolist(), strict=True)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "text_hash": batch["text_hash"].take(rows),
                "start": batch["start"].to_numpy()[rows] + first_starts,
                "bytes": pa.array(
                    [texts[row][start:end] for row, start, end in slices], pa.binary()
                ),
                "route": partition_keys[order[run_starts]],
                "crowded": is_hot[order[run_starts]],
            }
        )


class _Region(NamedTuple):
    """A contiguous byte range of a document. Regions sort in corpus order."""

    unnumbered: bool
    doc_id: int | None
    text_hash: int
    start: int
    bytes: bytes
    route: int
    crowded: bool


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Group distinct regions into shards, never splitting a partition key, and search each."""

    def iter_regions() -> Iterator[_Region]:
        for batch in arrays.split_batches(batches, "bytes", SHARD_BYTES):
            doc_ids = batch["doc_id"].to_pylist()
            other_columns = (
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns[1:]
            )
            yield from map(
                _Region, (doc_id is None for doc_id in doc_ids), doc_ids, *other_columns
            )

    shard, shard_bytes = set(), 0
    for _, group in groupby(iter_regions(), attrgetter("route")):
        for region in group:
            shard.add(region)
            shard_bytes += len(region.bytes)
        if shard_bytes >= SHARD_BYTES:
            yield _search_shard(sorted(shard), window)
            shard, shard_bytes = set(), 0
    if shard:
        yield _search_shard(sorted(shard), window)


def _search_shard(regions: list[_Region], window: int) -> pa.RecordBatch:
    """Return the shard's duplicate spans, plus unmatched hot-anchor spans for the next pass."""
    results, first_by_content = [], {}
    for region in regions:
        # Index identical regions once in the suffix array, and remove later copies entirely.
        if first_by_content.setdefault(region.bytes, region)[:4] != region[:4]:
            results.append((*region[1:4], None, region.start + len(region.bytes)))
    regions, doc_ranks = list(first_by_content.values()), {}
    positions = [
        (doc_ranks.setdefault(r[:3], len(doc_ranks)) << 32) + r.start for r in regions
    ]
    lengths = np.array(list(map(len, first_by_content)))
    offsets = arrays.lengths_to_offsets(lengths)
    positions = arrays.concat_ranges(np.array(positions), lengths)
    positions[(offsets[1:, None] - np.arange(1, window)).ravel()] = _NO_POSITION
    in_bounds = positions != _NO_POSITION

    is_duplicate = in_bounds & _mark_duplicate_windows(
        np.frombuffer(b"".join(first_by_content), np.uint8), positions, window
    )
    is_unresolved = (
        in_bounds
        & ~is_duplicate
        & np.repeat([region.crowded for region in regions], lengths)
    )
    for mask in (is_duplicate, is_unresolved):
        bounds = arrays.find_run_offsets(mask)
        run_mask = mask[bounds[:-1]]
        span_starts = bounds[:-1][run_mask]
        sizes = np.diff(bounds)[run_mask] + window - 1
        rows = np.searchsorted(offsets, span_starts, "right") - 1
        for row, offset, size in np.column_stack(
            [rows, span_starts - offsets[rows], sizes]
        ).tolist():
            _, doc_id, text_hash, start, data, *_ = regions[row]
            text = data[offset : offset + size] if mask is is_unresolved else None
            results.append(
                (doc_id, text_hash, start + offset, text, start + offset + size)
            )
    return pa.record_batch(
        list(zip(*results, strict=True)) or [[]] * len(_SEARCH_RESULT_SCHEMA),
        _SEARCH_RESULT_SCHEMA,
    )


def _mark_duplicate_windows(
    data: np.ndarray, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of the windows that also occur at an earlier corpus position."""
    suffix_array = build_suffix_array(data)
    group_starts = np.flatnonzero(
        (permuted_lcp(data, suffix_array) < window).take(suffix_array)
    )
    positions = positions.take(suffix_array)
    min_positions = np.minimum.reduceat(positions, group_starts).repeat(
        np.diff(group_starts, append=len(data))
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = positions > min_positions
    return is_duplicate


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    runs = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    ).withColumn("run", F.count_if("opens").over(doc_window))
    merged_spans = runs.groupBy(*DOCUMENT_KEY, "run").agg(
        F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span")
    )
    return merged_spans.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def _extract_retained_bytes(data: Column) -> Column:
    """Return the byte ranges outside `removed_spans`, as strings that may not be valid UTF-8."""
    starts = F.array_prepend("removed_spans.end", F.lit(0).cast("long"))
    ends = F.array_append("removed_spans.start", F.length(data).cast("long"))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )


def _trim_partial_characters(piece: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(piece), F.lit("\N{REPLACEMENT CHARACTER}"))
    return F.coalesce(F.try_validate_utf8(piece), trimmed)
