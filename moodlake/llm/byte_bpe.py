"""Byte-level BPE as Spark expressions that apply ranked merges to the bytes of each word.

All merging is done by `encode_word`, in the JVM, against a literal map of ranks. The most frequent
words in the corpus are encoded once and their token ids are broadcast. The remaining words are
encoded within their document's row, so document text is never shuffled.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.columns import bind_once, with_pushdown_barrier
from moodlake.llm import arrays
from moodlake.llm.frames import Steps, extend_schema, nested_literal
from moodlake.llm.tokens import (
    BATCH_BYTES,
    CHUNKS_PER_OUTPUT,
    SPLIT_PATTERN,
    split_distinct_chunks,
)

MAX_COMMON_WORD_LENGTH = 32

# Spark map lookups are linear scans, so the ranks are bucketed into a prime number of small maps.
_RANK_BUCKETS = 16_381


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary: token bytes by rank (also the token id), and merge ranks by id pair."""

    pieces: dict[int, bytes]
    merges: dict[tuple[int, int], int]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a rank file on the driver. Each line has a token in base64 and its rank."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")
        merges = {
            _find_last_merge(token, ranks): ranks[token]
            for token in ranks
            if len(token) > 1
        }
        return cls({rank: token for token, rank in ranks.items()}, merges)

    @property
    def size(self) -> int:
        """The maximum token id plus one."""
        return max(self.pieces) + 1


def _find_last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Apply lower-ranked merges to the token's bytes to find the only id pair that can form it."""
    token_rank = ranks[token]
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in pairwise(parts)
        ]
        if (min_rank := min(pair_ranks)) >= token_rank:
            raise ValueError(
                f"token {token_rank} is no merge of two tokens of lower rank"
            )
        i = pair_ranks.index(min_rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, max_common_words: int = 1_000_000
) -> DataFrame:
    """Tokenise each row's full text, returning `doc_id` and `ids`. Null or empty text has no ids.

    There are no special tokens. At most `max_common_words` words of up to 32 bytes are pre-encoded
    and broadcast. This limit bounds the broadcast size and never changes the result.
    """
    texts = docs.select("doc_id", "text")
    word_lookup = _encode_common_words(texts, vocabulary, max_common_words)
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(word_lookup)

    def look_up_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            yield from _split_known_and_rare_words(batch, *broadcast_lookup.value)

    schema = extend_schema(
        texts.select("doc_id"), "known array<array<int>>, rare array<binary>"
    )
    ids = F.zip_with(
        "known",
        "rare",
        lambda known_ids, rare_word: F.when(rare_word.isNull(), known_ids).otherwise(
            F.concat(known_ids, encode_word(rare_word, vocabulary))
        ),
    )
    return texts.mapInArrow(look_up_words, schema).select(
        "doc_id", with_pushdown_barrier(F.flatten(ids)).alias("ids")
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; unknown ids become U+FFFD."""
    pieces = [vocabulary.pieces.get(rank) for rank in range(vocabulary.size)]
    base64_pieces = [
        None if piece is None else base64.b64encode(piece).decode() for piece in pieces
    ]
    # Cast to strings, which need not be valid UTF-8, to concatenate the pieces in linear time.
    piece_lookup = nested_literal(base64_pieces, "array<binary>").cast("array<string>")
    decoded_pieces = F.transform(ids, lambda token_id: F.get(piece_lookup, token_id))
    return F.array_join(decoded_pieces, "", "\N{REPLACEMENT CHARACTER}").cast("binary")


def encode_word(word: Column, vocabulary: Vocabulary) -> Column:
    """Encode one non-empty binary word as token ids.

    Each iteration finds the lowest-ranked pair of adjacent ids and applies that merge throughout
    the word, so a long word takes one iteration per distinct merge.
    """
    vocab_size = vocabulary.size
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for (left, right), rank in vocabulary.merges.items():
        buckets[(left * vocab_size + right) % _RANK_BUCKETS][
            left * vocab_size + right
        ] = rank
    rank_map = nested_literal(buckets, "array<map<string,int>>").cast(
        "array<map<bigint,int>>"
    )
    byte_tokens = sorted(
        (piece, rank) for rank, piece in vocabulary.pieces.items() if len(piece) == 1
    )
    byte_ids = nested_literal([rank for _, rank in byte_tokens], "array<int>")

    def get_merge_rank(left: Column, right: Column) -> Column:
        pair_key = left.cast("long") * vocab_size + right
        return F.get(rank_map, (pair_key % _RANK_BUCKETS).cast("int"))[pair_key]

    def make_state(ids: Column, done: bool) -> Column:
        return F.struct(ids.alias("ids"), F.lit(done).alias("done"))

    def update_state(state: Column, _: Column) -> Column:
        ids = state.ids

        def merge_lowest_rank(pair_ranks: Column) -> Column:
            return bind_once(
                F.array_min(pair_ranks),
                lambda min_rank: F.when(
                    min_rank.isNull(), make_state(ids, True)
                ).otherwise(make_state(_apply_merge(ids, pair_ranks, min_rank), False)),
            )

        pair_ranks = F.transform(
            ids, lambda left, i: get_merge_rank(left, F.get(ids, i + 1))
        )
        return F.when(state.done, state).otherwise(
            bind_once(pair_ranks, merge_lowest_rank)
        )

    characters = F.split(F.decode(word, "ISO-8859-1"), "")
    initial_ids = F.transform(characters, lambda byte: F.get(byte_ids, F.ascii(byte)))
    iterations = F.array_repeat(
        F.lit(0), F.least(F.length(word) - 1, F.lit(len(vocabulary.merges)))
    )
    return F.aggregate(
        iterations,
        make_state(initial_ids, False),
        update_state,
        lambda state: state.ids,
    )


def _apply_merge(ids: Column, pair_ranks: Column, min_rank: Column) -> Column:
    """Merge all non-overlapping pairs with rank `min_rank`, from left to right."""
    merged = F.transform(
        ids,
        lambda token_id, i: F.when(F.get(pair_ranks, i) == min_rank, min_rank)
        .when(F.get(pair_ranks, i - 1) == min_rank, -1)
        .otherwise(token_id),
    )
    first_position = F.array_position(pair_ranks, min_rank).cast("int")
    left = F.get(ids, first_position - 1)
    right = F.get(ids, first_position)
    # Pairs overlap in a run of identical tokens. String replacement skips the overlapping matches.
    serialized_ids = F.concat(
        F.lit("<"), F.array_join(ids.cast("array<string>"), "><"), F.lit(">")
    )
    search = F.format_string("<%d><%d>", left, left)
    replacement = F.format_string("<%d>", min_rank)
    merged_runs = F.regexp_extract_all(
        F.replace(serialized_ids, search, replacement), F.lit(r"\d+"), 0
    )
    return F.when(left == right, merged_runs.cast("array<int>")).otherwise(
        F.array_remove(merged, -1)
    )


def _split_words(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split chunks into an ordered binary array of words, with the word offset of each chunk."""
    needs_split = ~pc.match_substring_regex(chunks, r"^ ?\pL+$").to_numpy(
        zero_copy_only=False
    )
    find_words = regex.compile(SPLIT_PATTERN).findall
    chunk_words = [
        find_words(chunk)
        for chunk in chunks.filter(needs_split).to_numpy(zero_copy_only=False)
    ]
    word_counts = np.ones(len(chunks), np.int64)
    word_counts[needs_split] = list(map(len, chunk_words))
    data, chunk_offsets = arrays.flatten_binary_column(chunks)
    lengths = np.repeat(np.diff(chunk_offsets), word_counts)
    lengths[np.repeat(needs_split, word_counts)] = [
        len(word.encode()) for word in chain(*chunk_words)
    ]
    return arrays.to_binary_column(
        data, arrays.lengths_to_offsets(lengths)
    ), arrays.lengths_to_offsets(word_counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
        chunks, chunk_ids, _ = split_distinct_chunks(batch["text"])
        words, offsets = _split_words(chunks)
        frequencies = np.repeat(
            np.bincount(chunk_ids, minlength=len(chunks)), np.diff(offsets)
        )
        yield pa.record_batch({"word": words, "uses": frequencies})


def _encode_common_words(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode up to `max_words` of the most frequent words, returning (words, flat ids, offsets)."""
    word_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, uses long"
    )
    short_words = word_counts.filter(F.length("word") <= MAX_COMMON_WORD_LENGTH)
    with Steps(texts.sparkSession) as steps:
        # A histogram of at most 256 log-frequency levels gives the cutoff without sorting words.
        level = F.floor(4 * F.log2(F.sum("uses"))).alias("level")
        words = steps.table(short_words.groupBy("word").agg(level), "words")
        histogram = sorted(words.groupBy("level").count().collect(), reverse=True)
        cutoff = int(np.sum(np.cumsum([count for _, count in histogram]) <= max_words))
        common_words = words.filter(
            F.col("level").isin([level for level, _ in histogram[:cutoff]])
        )
        common_words = common_words.repartition(
            texts.sparkSession.sparkContext.defaultParallelism
        )
        table = common_words.select(
            "word", encode_word(F.col("word"), vocabulary).alias("ids")
        ).toArrow()
    return table["word"].combine_chunks(), *arrays.flatten_list_column(
        table["ids"].combine_chunks()
    )


def _split_known_and_rare_words(
    batch: pa.RecordBatch,
    common_words: pa.Array,
    common_ids: np.ndarray,
    common_offsets: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Split each text into rare words and the runs of known ids before, between and after them."""
    chunks, chunk_ids, offsets = split_distinct_chunks(batch["text"])
    words, word_offsets = _split_words(chunks)
    # Rare words map to an empty sentinel entry past the end of the lookup table.
    lookup_indices = (
        pc.index_in(words, value_set=common_words)
        .fill_null(len(common_words))
        .to_numpy()
    )
    ids, id_offsets = arrays.gather_runs(
        common_ids, np.append(common_offsets, len(common_ids)), lookup_indices
    )
    is_rare = lookup_indices == len(common_words)
    word_indices = np.arange(len(words))

    for start, stop in arrays.split_row_ranges(offsets, CHUNKS_PER_OUTPUT):
        selected_chunk_ids = chunk_ids[offsets[start] : offsets[stop]]
        word_sequence, chunk_bounds = arrays.gather_runs(
            word_indices, word_offsets, selected_chunk_ids
        )
        text_bounds = chunk_bounds[offsets[start : stop + 1] - offsets[start]]
        known_ids, known_offsets = arrays.gather_runs(ids, id_offsets, word_sequence)
        rare_positions = np.flatnonzero(is_rare[word_sequence])
        rare_bounds = np.searchsorted(rare_positions, text_bounds)
        known_runs = arrays.to_list_column(
            known_ids, known_offsets[np.sort(np.append(rare_positions, text_bounds))]
        )
        yield pa.record_batch(
            {
                "doc_id": batch.column(0)[start:stop],
                "known": arrays.to_list_column(
                    known_runs, rare_bounds + np.arange(len(rare_bounds))
                ),
                "rare": arrays.to_list_column(
                    words.take(word_sequence[rare_positions]), rare_bounds
                ),
            }
        )
