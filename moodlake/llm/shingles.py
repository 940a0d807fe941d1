"""Compute word shingle sets for a batch of texts, as 64-bit hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodlake.llm.arrays import (
    flatten_binary_column,
    sliding_uint64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than `width`
    words yields a single shingle of all its words. Nulls and texts without words yield none.
    """
    word_hashes, word_counts = _hash_words(texts)
    # Zero padding after each text terminates its last shingle and completes a short text's shingle.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[i : i + len(hashes)]

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(hashes[concat_ranges(padded_offsets[:-1], shingle_counts)])
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return hashes[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    data, offsets = flatten_binary_column(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash up to 8 bytes per block, mixing in the remaining word length to encode position."""
        excess_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            mix64(blocks[positions] << excess_bits) + remaining.view(np.uint64)
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) >> 3
    block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    tail_hashes = hash_blocks(
        starts[long_words].repeat(extra_blocks) + block_offsets,
        lengths[long_words].repeat(extra_blocks) - block_offsets,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))
