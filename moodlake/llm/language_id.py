"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored with one bit per language in each slot, so a single lookup returns a bitmask
of all languages that contain an n-gram. The predicted language is the one with the most hits in a
text, after subtracting its filter's expected false positives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlake.llm import arrays
from moodlake.llm.frames import Steps, extend_schema, nested_literal

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_NUM_HASHES = 3
_BATCH_BYTES = 1 << 17
_COUNT_BATCH_BYTES = 1 << 21


@dataclass(frozen=True)
class LanguageFilters:
    """Languages, most frequent first, and their Bloom filters.

    The filter for language l is stored in bit l % 8 of `planes[l // 8, slot]`.
    """

    languages: tuple[str, ...]
    planes: np.ndarray
    sizes: tuple[int, ...]

    def false_positive_rates(self) -> np.ndarray:
        """Estimate the false positive rate of each language's Bloom filter."""
        set_bit_counts = [
            np.count_nonzero(self.planes[lang_index // 8] & (1 << lang_index % 8))
            for lang_index in range(len(self.languages))
        ]
        return (np.array(set_bit_counts) / self.planes.shape[1]) ** _NUM_HASHES


def train_language_filters(
    docs: DataFrame,
    sizes: Sequence[int] = (2, 4),
    slot_bits: int = 22,
    min_rate: float = 2e-6,
    min_rate_ratio: float = 0.25,
) -> LanguageFilters:
    """Build the Bloom filters from the full `text` of all rows with a non-null `lang`.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate` and at
    least `min_rate_ratio` times its highest rate in any language. The first threshold bounds filter
    load at any corpus size; the second excludes n-grams seen only in quotes from other languages.
    The filters take 2 ** `slot_bits` bytes per 8 languages. Texts without letters are ignored.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text"
    )
    schema = "lang string, gram long, uses long"
    partial_counts = labelled.mapInArrow(partial(_count_ngrams, sizes=sizes), schema)
    with Steps(docs.sparkSession) as steps:
        counts = steps.table(
            partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses")),
            "grams",
        )
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("uses"))
        totals = dict(totals.orderBy(F.desc("uses"), "lang").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        lang_index = (
            F.array_position(
                nested_literal(list(totals), "array<string>"), F.col("lang")
            )
            - 1
        )
        total = F.get(nested_literal(list(totals.values()), "array<long>"), "number")
        rates = counts.withColumn("number", lang_index.cast("int"))
        rates = rates.withColumn("rate", F.col("uses") / total).filter(
            F.col("rate") >= min_rate
        )
        rates = rates.withColumn(
            "top_rate", F.max("rate").over(Window.partitionBy("gram"))
        )
        selected_ngrams = rates.filter(
            F.col("rate") >= min_rate_ratio * F.col("top_rate")
        )

        def build_bloom_filter(ngrams: pa.Table) -> pa.Table:
            bits = np.zeros(1 << slot_bits, bool)
            for slots in _bloom_slots(
                ngrams["gram"].to_numpy().view(np.uint64), slot_bits
            ):
                bits[slots] = True
            return pa.table(
                {"number": ngrams["number"][:1], "bits": [np.packbits(bits).tobytes()]}
            )

        by_language = selected_ngrams.select("number", "gram").groupBy("number")
        filters = by_language.applyInArrow(
            build_bloom_filter, "number int, bits binary"
        ).collect()

    planes = np.zeros((-(-len(totals) // 8), 1 << slot_bits), np.uint8)
    for lang_index, bits in filters:
        planes[lang_index // 8] |= (
            np.unpackbits(np.frombuffer(bits, np.uint8)) << lang_index % 8
        )
    return LanguageFilters(tuple(totals), planes, tuple(sizes))


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every row, based only on its full `text`.

    The score is the predicted language's share of all hits, corrected for false positives. Ties go
    to the more frequent language, so a text with no hits gets the most frequent one and a score of 0.
    Null texts and texts without letters get `und` and 0, as do all texts if no language was learned.
    """
    broadcast_planes = docs.sparkSession.sparkContext.broadcast(filters.planes)
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates()
    sizes = filters.sizes

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", _BATCH_BYTES):
            letters, offsets = _extract_letters(batch["text"])
            hits, ngram_counts = _count_filter_hits(
                letters, offsets, broadcast_planes.value, sizes
            )
            corrected_hits = np.zeros((len(batch), len(labels)))
            excess_hits = hits[:, : len(fp_rates)] - ngram_counts[:, None] * fp_rates
            corrected_hits[:, :-1] = np.maximum(excess_hits, 0) / np.maximum(
                1 - fp_rates, 1e-9
            )
            scores = corrected_hits.max(axis=1) / np.maximum(
                corrected_hits.sum(axis=1), 1e-9
            )
            has_letter = np.diff(offsets) > 1
            predictions = labels[
                np.where(has_letter, corrected_hits.argmax(axis=1), -1)
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "lang_pred": predictions,
                    "score": scores * has_letter,
                }
            )

    texts = docs.select("doc_id", "text")
    schema = extend_schema(texts.select("doc_id"), "lang_pred string, score double")
    return texts.mapInArrow(predict_batches, schema)


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-case letter code points, with a 0 around each word, and per-text offsets."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lowercase_lookup = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(lowercase_lookup)
    lowercase_lookup[unique_code_points] = [
        ord(c.lower()[0]) if c.isalpha() else 0
        for c in map(chr, unique_code_points.tolist())
    ]
    code_points = lowercase_lookup.take(code_points)

    offsets = arrays.lengths_to_offsets(list(map(len, padded)))
    keep = code_points != 0
    keep[1:] |= code_points[:-1] != 0
    keep[offsets[:-1]] = True
    keep = np.flatnonzero(keep)
    return code_points[keep], np.searchsorted(keep, offsets)


def _hash_ngrams(
    letters: np.ndarray, offsets: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the concatenated hashes and the n-gram count per text."""
    hashes = np.ones(len(letters), np.uint64)
    for size in range(1, max(sizes) + 1):
        next_letters = letters[size - 1 :]
        hashes = (
            hashes[: len(next_letters)] * np.uint64(0x9E3779B97F4A7C15) + next_letters
        )
        if size in sizes:
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            yield hashes[arrays.concat_ranges(offsets[:-1], counts)], counts


def _bloom_slots(ngram_hashes: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    hashes = arrays.mix64(ngram_hashes)
    for _ in range(_NUM_HASHES):
        yield (hashes >> (64 - slot_bits)).view(np.int64)
        hashes *= np.uint64(0xD6E8FEB86659FD93)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], sizes: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            for chunk in arrays.split_batches(
                [language_batch], "text", _COUNT_BATCH_BYTES
            ):
                for hashes, _ in _hash_ngrams(*_extract_letters(chunk["text"]), sizes):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    languages = pa.repeat(language, len(ngrams))
                    yield pa.record_batch(
                        {"lang": languages, "gram": ngrams, "uses": counts}
                    )


def _count_filter_hits(
    letters: np.ndarray, offsets: np.ndarray, planes: np.ndarray, sizes: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hit count per language and its total n-gram count."""
    num_texts = len(offsets) - 1
    slot_bits = planes.shape[1].bit_length() - 1
    mask_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    hits = np.zeros((num_texts, len(planes), 8))
    totals = np.zeros(num_texts)
    for ngram_hashes, counts in _hash_ngrams(letters, offsets, sizes):
        totals += counts
        slots, bin_offsets = list(_bloom_slots(ngram_hashes, slot_bits)), np.repeat(
            256 * np.arange(num_texts), counts
        )
        for plane_index, plane in enumerate(planes):
            masks = np.bitwise_and.reduce([plane.take(indices) for indices in slots])
            histogram = np.bincount(
                bin_offsets + masks, minlength=256 * num_texts
            ).reshape(num_texts, 256)
            hits[:, plane_index] += histogram @ mask_to_bits
    return hits.reshape(num_texts, -1), totals
