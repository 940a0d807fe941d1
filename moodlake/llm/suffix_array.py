"""Build suffix arrays (SA-IS) and permuted longest common prefix (PLCP) arrays for one shard.

The algorithms are from Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting", DCC 2009, and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix
Array", CPM 2009. Their element-wise scans are vectorized here to process a block at a time.
"""

import numpy as np

from moodlake.llm.arrays import sliding_uint64, concat_ranges, find_run_offsets

_UNFILLED = -1
_MIN_LOOKAHEAD = 512
_WORDS_PER_COMPARISON = 1 << 14


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic suffix order."""
    symbols = np.zeros(len(data) + 1, np.uint16)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.intp)
    is_s_type = _classify_suffixes(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_ranks = _rank_lms_substrings(symbols, lms_positions)
    all_distinct = int(lms_ranks.max()) + 1 == len(lms_ranks)
    lms_order = np.argsort(lms_ranks) if all_distinct else _sort_suffixes(lms_ranks)
    return _induced_sort(symbols, is_s_type, lms_positions.take(lms_order))


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of one symbol shares a type."""
    bounds = find_run_offsets(symbols)
    run_symbols = symbols[bounds[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(bounds)
    )


def _rank_lms_substrings(symbols: np.ndarray, lms_positions: np.ndarray) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring.

    LMS substrings are short, so they are sorted as packed integers, one machine word at a time. A
    prefix of another substring sorts after it, as it ends on an S-type where the other is L-type.
    """
    padding = int(symbols.max()) + 1
    symbol_bits = padding.bit_length()
    ranks = np.zeros(len(lms_positions), np.int64)
    tied, starts, remaining = (
        np.arange(len(lms_positions)),
        lms_positions,
        np.append(np.diff(lms_positions) + 1, 1),
    )
    key_width = 63 // symbol_bits
    while len(tied):
        keys = ranks.take(tied)
        for offset in range(key_width):
            keys <<= symbol_bits
            keys |= symbols[min(offset, len(symbols) - 1) :].take(starts, mode="clip")
        keys |= (1 << symbol_bits * np.maximum(key_width - remaining, 0)) - 1
        order = keys.argsort()
        keys, tied, starts, remaining = (
            values.take(order) for values in (keys, tied, starts, remaining)
        )

        old_ranks = keys >> symbol_bits * key_width
        old_bounds = find_run_offsets(old_ranks)
        new_bounds = find_run_offsets(keys)
        group_sizes = np.diff(new_bounds)
        ranks[tied] = (
            old_ranks
            + new_bounds[:-1].repeat(group_sizes)
            - old_bounds[:-1].repeat(np.diff(old_bounds))
        )
        unresolved = np.flatnonzero(
            (group_sizes > 1).repeat(group_sizes) & (remaining >= key_width)
        )
        tied, starts, remaining = (
            tied[unresolved],
            starts[unresolved] + key_width,
            remaining[unresolved] - key_width,
        )
        key_width = (63 - len(ranks).bit_length()) // symbol_bits

    is_used = np.zeros(len(ranks), bool)
    is_used[ranks] = True
    dense_ranks = np.cumsum(is_used) - 1
    return dense_ranks.astype(np.min_scalar_type(dense_ranks[-1])).take(ranks)


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes, then the S-type ones, from sorted LMS suffixes."""
    size = len(symbols)
    alphabet_size = int(symbols.max()) + 1
    type_counts = np.bincount(
        2 * symbols.astype(np.intp) + is_s_type, minlength=2 * alphabet_size
    )
    bucket_sizes = type_counts[::2] + type_counts[1::2]
    bucket_ends = np.cumsum(bucket_sizes)
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), type_counts)
    prev_symbols = np.roll(symbols, 1)
    prev_is_s_type = np.roll(is_s_type, 1)

    # Suffix 0 induces nothing, so it serves as a placeholder in slots that the first pass skips.
    suffix_array = np.where(is_s_slot, 0, _UNFILLED)
    lms_counts = np.bincount(symbols[sorted_lms], minlength=len(bucket_sizes))
    suffix_array[concat_ranges(bucket_ends - lms_counts, lms_counts)] = sorted_lms
    _induce_pass(
        suffix_array, bucket_ends - bucket_sizes, prev_symbols * ~prev_is_s_type
    )

    is_s_slot[0] = False
    reversed_array = np.where(is_s_slot[::-1], _UNFILLED, suffix_array[::-1])
    _induce_pass(reversed_array, size - bucket_ends, prev_symbols * prev_is_s_type)
    return reversed_array[::-1].copy()


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, target_buckets: np.ndarray
) -> None:
    """Scan the array and insert each suffix's predecessor into its bucket in `target_buckets`.

    All slots before the next unfilled one are final, so they are processed in one vectorized step.
    """
    position, lookahead = 0, _MIN_LOOKAHEAD
    while position < len(suffix_array):
        block = suffix_array[position : position + lookahead]
        if block[first_unfilled := block.argmin()] == _UNFILLED:
            block = block[:first_unfilled]
        position += len(block)
        lookahead = max(_MIN_LOOKAHEAD, 4 * len(block))

        buckets = target_buckets.take(block)
        indices = (buckets > 0).nonzero()[0]
        if not len(indices):
            continue
        indices = indices.take(buckets.take(indices).argsort(kind="stable"))
        buckets = buckets.take(indices)
        is_boundary = np.ones(len(buckets) + 1, bool)
        np.not_equal(buckets[1:], buckets[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        updated_buckets = buckets.take(bounds[:-1])
        insert_counts = bounds[1:] - bounds[:-1]
        first_slots = bucket_heads.take(updated_buckets)
        slots = (first_slots - bounds[:-1]).repeat(insert_counts) + np.arange(
            len(indices)
        )
        suffix_array[slots] = block.take(indices) - 1
        bucket_heads[updated_buckets] = first_slots + insert_counts


def permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in the suffix array, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous text
    position. Only the remaining (irreducible) values need a direct comparison.
    """
    size = len(data)
    if not size:
        return np.zeros(0, np.int64)
    prev_bytes = np.append(np.int16(-1), data[:-1]).take(suffix_array)
    irreducible = find_run_offsets(prev_bytes)[:-1]
    starts = suffix_array.take(irreducible)
    predecessors = suffix_array.take(irreducible - 1)
    predecessors[0] = size
    match_ends = np.zeros(size, np.int64)
    match_ends[starts] = starts + _common_prefix_lengths(data, starts, predecessors)
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute LCP lengths of suffix pairs by 8-byte words, with longer strides as fewer match."""
    size = len(data)
    words = sliding_uint64(data).copy()
    max_lengths = size - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words.take(left) ^ words.take(right)).astype(
        np.int64
    )
    matching, bytes_compared = np.flatnonzero(lengths == 8), 8
    while len(matching):
        offsets = bytes_compared + 8 * np.arange(
            max(1, _WORDS_PER_COMPARISON // len(matching))
        )
        left_words, right_words = (
            words.take(starts[matching, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        differences = left_words ^ right_words
        first_mismatch = (differences != 0).argmax(axis=1)
        mismatch_bits = differences[np.arange(len(matching)), first_mismatch]
        bytes_compared = offsets[-1] + 8
        lengths[matching] = np.where(
            mismatch_bits,
            offsets[first_mismatch] + _count_trailing_zero_bytes(mismatch_bits),
            bytes_compared,
        )
        matching = matching[
            (mismatch_bits == 0) & (bytes_compared < max_lengths[matching])
        ]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(words: np.ndarray) -> np.ndarray:
    """Count consecutive zero bytes in each word, starting from the least significant byte."""
    return np.bitwise_count(~words & (words - 1)) >> 3
