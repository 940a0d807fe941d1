"""Text tokenization, with chunking that lets byte-level BPE encode repeated chunks only once."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from moodlake.llm import arrays
from moodlake.llm.frames import extend_schema

# Pre-tokenization regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger batches contain more duplicate chunks, so fewer chunks need encoding.
BATCH_BYTES = 16 << 20
CHUNKS_PER_OUTPUT = 1 << 15

_SCAN_BATCH_BYTES = 1 << 17

# Never occurs within a chunk, so it can delimit chunks that are encoded in a single call.
_SEPARATOR = "a."

# Rank-based merging is quadratic in word length, unlike merging in the `tokenizers` library.
_MAX_RANKED_CHUNK_LENGTH = 50_000

_OTHER, _LETTER, _STOP, _VISIBLE, _SPACE, _NEWLINE = range(6)


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def split_distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into roughly word-sized chunks at boundaries where byte-level BPE always splits.

    A text's tokens are thus its chunks' tokens concatenated. Returns the distinct chunks, the
    dictionary index of each occurrence, and per-text offsets into the indices. Null has no chunks.
    """
    data, offsets = arrays.flatten_binary_column(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    # The scan has a two-byte lookbehind, so prepend a neutral byte to check the second byte.
    is_boundary[1 : min(len(data), 2)] = _find_safe_boundaries(
        np.insert(data[:2], 0, 0)
    )
    for start in range(0, len(data), _SCAN_BATCH_BYTES):
        batch_mask = _find_safe_boundaries(data[start : start + _SCAN_BATCH_BYTES + 2])
        is_boundary[start + 2 : start + 2 + len(batch_mask)] = batch_mask
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = arrays.to_binary_column(data, chunk_offsets).dictionary_encode()
    chunks = encoded.dictionary.cast(pa.string())
    return chunks, encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, offsets)


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Flag the bytes, from the third onward, that start a word regardless of the wider context.

    These are whitespace after a visible ASCII character, any of `.,!?;:` after an ASCII letter,
    an ASCII letter after a single newline, and a space before a visible ASCII character.
    """
    class_table = np.full(256, _OTHER, np.uint8)
    class_table[0x21:0x7F] = _VISIBLE
    class_table[ord("A") : ord("Z") + 1] = class_table[ord("a") : ord("z") + 1] = (
        _LETTER
    )
    class_table[list(b".,!?;:")], class_table[ord(" ")], class_table[ord("\n")] = (
        _STOP,
        _SPACE,
        _NEWLINE,
    )
    classes = np.append(class_table.take(data), np.uint8(_OTHER))
    is_visible = (classes != _OTHER) & (classes <= _VISIBLE)
    previous, current = classes[1:-2], classes[2:-1]
    return (
        is_visible[1:-2] & (current >= _SPACE)
        | (previous == _LETTER) & (current == _STOP)
        | is_visible[:-3] & (previous == _NEWLINE) & (current == _LETTER)
        | (current == _SPACE) & is_visible[3:]
    )


def tokenize(docs: DataFrame, tokenizer_path: str, eos_token_id: int) -> DataFrame:
    """Replace `text` with binary token `ids` ending in `eos_token_id`, and a `doc_tokens` count.

    The tokenizer file uses the `tokenizers` format and is read on the driver. No other special
    tokens are added, and special-token strings in the input are encoded as ordinary text. Null is
    treated as empty. IDs are stored little-endian in the smallest type that fits the vocabulary.

    Plain byte-level BPE uses a fast path that produces the same IDs several times faster: each
    distinct chunk in a batch is encoded once, using merge ranks.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(
        *Tokenizer.from_str(tokenizer_json).get_vocab().values(), eos_token_id
    )
    id_dtype = np.min_scalar_type(max_token_id).newbyteorder("<")
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(
        (tokenizer_json, _extract_byte_ranks(json.loads(tokenizer_json)))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            remaining = batch.drop_columns("text")
            for ids, offsets in _encode_texts(
                batch["text"], *broadcast_tokenizer.value
            ):
                ids = np.insert(ids.astype(id_dtype), offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
                rows = remaining.slice(0, len(offsets) - 1)
                remaining = remaining.slice(len(offsets) - 1)
                rows = rows.append_column("doc_tokens", pa.array(np.diff(offsets)))
                yield rows.append_column("ids", arrays.to_binary_column(ids, offsets))

    return docs.mapInArrow(
        encode_batches, extend_schema(docs.drop("text"), "doc_tokens long, ids binary")
    )


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to IDs for a plain byte-level BPE with IDs in merge order; otherwise None."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "dropout",
        "ignore_merges",
    )
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in config.get("added_tokens", ()))
    )
    if not is_plain_bpe:
        return None
    # Visible bytes map to their Latin-1 characters; the rest map to code points from 256 upward.
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = sorted(set(range(256)).difference(visible_bytes))
    char_to_byte = {chr(byte): byte for byte in visible_bytes}
    char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _encode_texts(
    texts: pa.Array, tokenizer_json: str, ranks: dict[bytes, int] | None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Encode texts in batches, yielding flattened token IDs and per-text offsets."""
    if ranks:
        chunks, chunk_indices, offsets = split_distinct_chunks(texts)
        max_chunk_length = np.diff(arrays.flatten_binary_column(chunks)[1]).max(
            initial=0
        )
        if max_chunk_length <= _MAX_RANKED_CHUNK_LENGTH and (
            encoded := _encode_chunks(chunks, ranks)
        ):
            ids, chunk_offsets = encoded
            for start, stop in arrays.split_row_ranges(offsets, CHUNKS_PER_OUTPUT):
                batch_ids, token_offsets = arrays.gather_runs(
                    ids, chunk_offsets, chunk_indices[offsets[start] : offsets[stop]]
                )
                yield batch_ids, token_offsets[
                    offsets[start : stop + 1] - offsets[start]
                ]
            return

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    for start, stop in arrays.split_row_ranges(
        arrays.flatten_binary_column(texts)[1], _SCAN_BATCH_BYTES
    ):
        batch_texts = texts[start:stop].fill_null("").to_pylist()
        ids = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch_texts
        ]
        yield arrays.flatten_list_column(pa.array(ids, pa.list_(pa.uint32())))


def _encode_chunks(
    chunks: pa.Array, ranks: dict[bytes, int]
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return flattened token IDs and chunk offsets, or None if a chunk contains the separator."""
    separator_id = max(ranks.values()) + 1
    encoding = tiktoken.Encoding(
        "chunks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: separator_id},
    )
    text = _SEPARATOR.join(["", *chunks.to_numpy(zero_copy_only=False), ""])
    ids = encoding.encode_to_numpy(text, allowed_special="all")
    separator_positions = np.flatnonzero(ids == separator_id)
    if len(separator_positions) != len(chunks) + 1:
        return None
    return ids[ids != separator_id], separator_positions - np.arange(
        len(separator_positions)
    )
