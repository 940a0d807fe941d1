"""Scoring with a user-supplied Python model, scoring service or pretrained ONNX network."""

import logging
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.sources import files

PredictFn = Callable[[Sequence[str]], Sequence[float]]

log = logging.getLogger(__name__)

# A text that any working model can score.
_HEALTH_CHECK_TEXT = "This is a test."

_ONNX_FILES = ("model.onnx", "tokenizer.json")


class PythonModel:
    """A scorer that wraps any text-scoring function, such as a neural network or service client.

    `load` runs once per task and returns that function, which receives batches of texts through
    Arrow. If it raises, the batch is recursively bisected to isolate the failing texts; only those
    and texts with non-finite scores get null. The job fails if the model cannot be loaded, or if it
    fails on an entire batch and then fails a health check.
    """

    def __init__(
        self, load: Callable[[], PredictFn], version: str, batch_size: int = 256
    ) -> None:
        self.version = version
        self._load = load
        self._batch_size = batch_size

    def score(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Return all rows with the score of `text` in `output_col`."""
        load, batch_size = self._load, self._batch_size

        @F.pandas_udf("double")
        def score_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            predict = load()
            for texts in batches:
                # Deduplicate to score each text once, and sort by length to minimize padding.
                unique_texts = sorted(set(texts.dropna()), key=lambda s: (len(s), s))
                scores = []
                for start in range(0, len(unique_texts), batch_size):
                    scores += _predict_with_health_check(
                        predict, unique_texts[start : start + batch_size]
                    )
                yield texts.map(dict(zip(unique_texts, scores, strict=True))).astype(
                    "float64"
                )

        return df.withColumn(output_col, score_texts(F.make_valid_utf8(text)))


def _predict_with_health_check(predict: PredictFn, texts: Sequence[str]) -> list[float]:
    scores = _predict_best_effort(predict, texts)
    if np.isnan(scores).all() and not np.isfinite(predict([_HEALTH_CHECK_TEXT])).all():
        raise RuntimeError("the model gives no score for any text")
    return scores


def _predict_best_effort(predict: PredictFn, texts: Sequence[str]) -> list[float]:
    try:
        scores = np.asarray(predict(texts), dtype="float64").reshape(len(texts))
    except Exception as error:
        if len(texts) == 1:
            log.warning("the model failed on a text: %r", error)
            return [np.nan]
        halves = texts[: len(texts) // 2], texts[len(texts) // 2 :]
        return [
            score for half in halves for score in _predict_best_effort(predict, half)
        ]
    return np.where(np.isfinite(scores), scores, np.nan).tolist()


def build_onnx_model(
    spark: SparkSession, model_dir: str, version: str, max_tokens: int = 512
) -> PythonModel:
    """A text classifier exported as `model.onnx` and `tokenizer.json` in a shared folder.

    The network takes `input_ids`, and `attention_mask` and `token_type_ids` if it wants them. It
    returns either one score per text, or logits for classes from most negative to most positive,
    which are turned into their expected position between -1 and 1.

    Each task reads both files from the folder, whatever their size; nothing passes through the
    driver. The executors need the `onnxruntime` and `tokenizers` packages, and a folder that Arrow
    can open. A text longer than `max_tokens` is scored in full, window by window.
    """
    locations = [
        files.qualify_path(spark, f"{model_dir}/{name}") for name in _ONNX_FILES
    ]
    if missing := [
        location for location in locations if not files.exists(spark, location)
    ]:
        raise FileNotFoundError(", ".join(missing))
    return PythonModel(partial(_load_onnx, locations, max_tokens), version)


def _read_bytes(location: str) -> bytes:
    file_system, path = fs.FileSystem.from_uri(quote(location, safe=":/@"))
    with file_system.open_input_stream(path) as stream:
        return stream.read()


def _load_onnx(locations: Sequence[str], max_tokens: int) -> PredictFn:
    import onnxruntime
    from tokenizers import Tokenizer

    network_bytes, tokenizer_bytes = map(_read_bytes, locations)
    tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
    # Use a single thread, since Spark already runs one task per core.
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    network = onnxruntime.InferenceSession(network_bytes, options)
    return WindowedClassifier(tokenizer, network, max_tokens)


class WindowedClassifier:
    """Scores texts of any length by splitting them into windows that fit the network's input.

    A text's score is the mean of its window scores, weighted by token count.
    """

    def __init__(
        self, tokenizer, network, max_tokens: int, windows_per_run: int = 64
    ) -> None:
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._network = network
        self._text_tokens = max_tokens - tokenizer.num_special_tokens_to_add(False)
        self._windows_per_run = windows_per_run

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_indices, windows = [], []
        for text_index, text in enumerate(texts):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            if len(encoding) == 0:
                continue
            encoding.truncate(self._text_tokens)
            with_special_tokens = self._tokenizer.post_process(encoding)
            for window in (with_special_tokens, *with_special_tokens.overflowing):
                text_indices.append(text_index)
                windows.append(window.ids)
        if not windows:
            return np.zeros(len(texts))
        batch_size = self._windows_per_run
        batch_scores = [
            self._run(windows[i : i + batch_size])
            for i in range(0, len(windows), batch_size)
        ]
        lengths = np.array([len(window) for window in windows])
        weighted_sums = np.bincount(
            text_indices, np.concatenate(batch_scores) * lengths, len(texts)
        )
        return weighted_sums / np.maximum(
            np.bincount(text_indices, lengths, len(texts)), 1
        )

    def _run(self, windows: Sequence[Sequence[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype="int64")
        ids[mask] = np.concatenate(windows)
        available_inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype("int64"),
            "token_type_ids": np.zeros_like(ids),
        }
        inputs = {
            spec.name: available_inputs[spec.name]
            for spec in self._network.get_inputs()
        }
        logits = (
            self._network.run(None, inputs)[0]
            .reshape(len(windows), -1)
            .astype("float64")
        )
        if logits.shape[1] == 1:
            return logits[:, 0]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits @ np.linspace(-1, 1, logits.shape[1]) / exp_logits.sum(axis=1)


# Pickle this module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
