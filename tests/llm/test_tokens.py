"""Tests for byte-level BPE in Spark expressions and token packing into context windows."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlake.llm import byte_bpe, packing, tokens
from tests.builders import table
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

_TEXT_FRAGMENTS = [
    *" \n\t\r\xa0　\x1c\x85.,!'sa1é日😀\x00",
    "'ll",
    "the",
    "  ",
    "\n\n",
    "́",
]


def make_edge_case_texts() -> list:
    rng = random.Random(5)
    random_texts = ["".join(rng.choices(_TEXT_FRAGMENTS, k=40)) for _ in range(150)]
    runs = ["a" * 7, "a" * 30_001, "=" * 333, " " * 50, "ab" * 999, "<|endoftext|>"]
    return [
        None,
        "",
        generate_text(1, 9000),
        generate_text(2, 300).replace(" ", ""),
        *runs,
        *random_texts,
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=30).map("".join))
def test_chunks_split_only_at_word_boundaries(text):
    chunks, indices, _ = tokens.split_distinct_chunks(pa.array([text]))
    split = regex.compile(tokens.SPLIT_PATTERN).findall
    words = [
        word for chunk in chunks.take(indices).to_pylist() for word in split(chunk)
    ]
    assert words == split(text)


@pytest.mark.parametrize(
    "name, common_words",
    [("byte_bpe_50k.tiktoken", 200), ("byte_bpe_multi_50k.tiktoken", 0)],
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name, common_words):
    path = tokens.get_vocabulary_path(name)
    texts = make_edge_case_texts()
    vocabulary = byte_bpe.Vocabulary.load(path)
    encoding = brute_force.load_tiktoken_encoding(path)
    docs = with_conflicting_columns(documents(spark, texts))
    encoded = byte_bpe.encode(docs, vocabulary, common_words)
    rows = collect_sorted(
        encoded.withColumn("decoded", byte_bpe.decode(F.col("ids"), vocabulary))
    )
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == encoding.encode_ordinary(text or "")
        assert row.decoded == (text or "").encode()


def test_splits_period_after_first_letter_of_batch():
    chunks, indices, _ = tokens.split_distinct_chunks(pa.array([None, "a. First"]))
    assert chunks.take(indices).to_pylist() == ["a", ".", " First"]


@pytest.mark.parametrize("separator", [tokens._SEPARATOR, "item"])
def test_texts_containing_separator_encode_correctly(
    monkeypatch, tokenizer_path, separator
):
    monkeypatch.setattr(tokens, "_SEPARATOR", separator)
    texts = ["a. First item", "b. Second item"]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer_json = tokenizer.to_str()
    ranks = tokens._extract_byte_ranks(json.loads(tokenizer_json))
    [(ids, offsets)] = tokens._encode_texts(pa.array(texts), tokenizer_json, ranks)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        ranks
        and [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
        == expected
    )


def test_decode_handles_unknown_ids_and_partial_utf8(spark):
    vocabulary = byte_bpe.Vocabulary({0: b"a", 1: b"\xc3"}, {})
    ids = table(spark, "ids array<int>", [([0, 1],), ([0, 7, -1],), (None,)])
    decoded = [
        row[0]
        for row in ids.select(byte_bpe.decode(F.col("ids"), vocabulary)).collect()
    ]
    assert decoded == [b"a\xc3", "a��".encode(), None]


@pytest.mark.parametrize("block", [1, 7, 64])
def test_positions_match_sequential_deficit_round_robin(block):
    totals = np.array([900, 0, 35, 2000])
    quanta = np.array([20.25, 0, 0.375, 11.375])
    deficits = np.zeros(4)
    emitted = [0] * 4
    order = []
    while sum(emitted) < totals.sum():
        for queue in range(4):
            deficits[queue] += quanta[queue]
            n_tokens = min(
                int(deficits[queue] // block) * block, totals[queue] - emitted[queue]
            )
            order += [(emitted[queue] + n, queue) for n in range(n_tokens)]
            deficits[queue] -= n_tokens
            emitted[queue] += n_tokens
    schedule, (indices, queues) = (
        packing.RoundRobinSchedule(totals, quanta, block),
        np.array(order).T,
    )
    positions = schedule.position(indices, queues, schedule.round_of(indices, queues))
    assert positions.tolist() == list(range(len(order)))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_packs_every_token_exactly_once_without_gaps(spark, name):
    path = tokens.get_vocabulary_path(name)
    texts = make_edge_case_texts()
    sources = [[None, "a", "b", "c", "d"][n % 5] for n in range(len(texts))]
    docs = with_conflicting_columns(documents(spark, texts, source=sources))
    pieces = packing.pack_documents(docs, path, window=256, block=16, max_queues=2)
    windows = collect_sorted(packing.assemble_sequences(pieces, 256), "sequence_id")
    assert [window.n_tokens for window in windows[:-1]] == [256] * windows[
        -1
    ].sequence_id
    last = windows[-1]
    assert len(last.ids) == 4 * (
        last.n_tokens if last.n_tokens.bit_count() == 1 else 256
    )

    ids = defaultdict(list)
    for piece in sorted(pieces.collect(), key=lambda piece: piece.start):
        assert piece.start == len(ids[piece.doc_id])
        assert (
            windows[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
            == piece.ids
        )
        ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        assert ids[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_windows_preserve_source_mixture_regardless_of_partitioning(
    spark, tokenizer_path
):
    texts = [generate_text(n % 80, 200) for n in range(90)]
    docs = documents(spark, texts, ids=[None] * 90, source=["web", "code", "rest"] * 30)

    def pack(df) -> list:
        weights = {"web": 0.6, "code": 0.3}
        return packing.pack_documents(
            df, tokenizer_path, weights, 500, block=8
        ).collect()

    pieces, mixture = pack(docs), Counter()
    for piece in pieces:
        mixture[piece.sequence_id, piece.source] += piece.length
    for source, target in {"web": 300, "code": 150, "rest": 50}.items():
        assert all(
            abs(mixture[window, source] - target) <= 3 * 8 for window in range(35)
        )
        assert (
            abs(sum(mixture[window, source] - target for window in range(35))) <= 3 * 8
        )
    assert sorted(map(repr, pack(docs.coalesce(1)))) == sorted(map(repr, pieces))


def test_shared_queue_preserves_source_proportions(spark, tokenizer_path):
    texts = [generate_text(n % 20, 400) for n in range(30)]
    docs = documents(spark, texts, ids=[None] * 30, source=[None, *"abcd"] * 6)

    def pack(df) -> list:
        pieces = packing.pack_documents(
            df, tokenizer_path, window=500, block=8, max_queues=1
        )
        return sorted(
            pieces.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
        )

    pieces = pack(docs)
    totals = Counter()
    emitted = Counter()
    for piece in pieces:
        totals[piece.source] += piece.length
    for piece in pieces:
        if piece.offset == 0:
            progress = emitted.total() / totals.total()
            assert (
                max(
                    abs(emitted[source] - progress * totals[source])
                    for source in totals
                )
                <= 3 * 8
            )
        emitted[piece.source] += piece.length
    assert pack(docs.coalesce(1)) == pieces


def test_rejects_weights_that_give_a_source_zero_share(spark, tokenizer_path):
    with pytest.raises(ValueError, match="no share"):
        packing.pack_documents(
            documents(spark, "xy", source="ab"), tokenizer_path, {"a": 1.0}
        )
