"""A minimal synthetic ONNX model and tokenizer for tests, with reference scoring in DuckDB SQL."""

import json
from pathlib import Path

import numpy as np

from moodlake.queries import shared_sql as shared

# Score each silver text as the mean over its 512-word windows, weighted by window size.
NETWORK_SCORES_SQL = f"""
WITH uses AS (
    SELECT digest, unnest(words) AS word, (generate_subscripts(words, 1) - 1) // 512 AS part
    FROM (SELECT DISTINCT md5(clean_content) AS digest, {shared.WORDS} AS words FROM silver_posts)),
windows AS (
    SELECT digest, count(*) AS size, coalesce(sum(weight), 0) AS s
    FROM uses LEFT JOIN (FROM model_weights WHERE model_version = 'm2') USING (word)
    GROUP BY digest, part),
scores AS (
    SELECT digest, sum(size * (exp(s) - exp(-s)) / (exp(s) + 1 + exp(-s))) / sum(size) AS score
    FROM windows GROUP BY digest)
SELECT clean_content, coalesce(score, 0)
FROM silver_posts LEFT JOIN scores ON digest = md5(clean_content)
"""

# ONNX tensor element types.
_FLOAT, _INT64 = 1, 7


def export_network(weights: dict[str, float], output_dir: Path) -> None:
    """Write a model and tokenizer with logits (-s, 0, s), where s sums the text's word weights."""
    words = sorted(weights)
    embedding = np.outer([0.0, *(weights[word] for word in words)], [-1, 0, 1]).astype(
        "<f4"
    )
    (output_dir / "model.onnx").write_bytes(_build_embedding_bag_model(embedding))
    (output_dir / "tokenizer.json").write_bytes(
        _build_word_tokenizer(["[UNK]", *words])
    )


def _build_word_tokenizer(vocabulary: list[str]) -> bytes:
    split_config = {
        "pattern": {"Regex": r"[^\p{L}\p{N}]+"},
        "behavior": "Removed",
        "invert": False,
    }
    ids = {word: index for index, word in enumerate(vocabulary)}
    tokenizer = {
        "version": "1.0",
        "normalizer": {"type": "Lowercase"},
        "pre_tokenizer": {"type": "Split", **split_config},
        "model": {"type": "WordLevel", "vocab": ids, "unk_token": vocabulary[0]},
    }
    return json.dumps(tokenizer).encode()


def _build_embedding_bag_model(embedding: np.ndarray) -> bytes:
    def encode_node(op_type: str, inputs: list[str], output: str) -> bytes:
        return _encode_protobuf_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    def encode_tensor(name: str, elem_type: int, values: np.ndarray) -> bytes:
        dims = ((1, size) for size in values.shape)
        return _encode_protobuf_message(
            *dims, (2, elem_type), (8, name), (9, values.tobytes())
        )

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_protobuf_message(
            (1, name),
            (
                2,
                _encode_protobuf_message((1, _encode_protobuf_message((1, elem_type)))),
            ),
        )

    graph = _encode_protobuf_message(
        (1, encode_node("Gather", ["embedding", "input_ids"], "vectors")),
        (1, encode_node("ReduceSum", ["vectors", "token_axis"], "logits")),
        (2, "embedding_bag"),
        (5, encode_tensor("embedding", _FLOAT, embedding)),
        (5, encode_tensor("token_axis", _INT64, np.array([1], "<i8"))),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("logits", _FLOAT)),
    )
    ir_version, opset_version = 8, 13
    return _encode_protobuf_message(
        (1, ir_version), (7, graph), (8, _encode_protobuf_message((2, opset_version)))
    )


def _encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            data = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
