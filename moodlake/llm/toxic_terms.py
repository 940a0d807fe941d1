"""Language-agnostic mining of words and word stems that indicate toxic documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm import arrays

# A term is a whole word or a stem: a longer word's prefix of one of these lengths, plus a hyphen.
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERM_LENGTH = 40

# A term is selected only if it reaches this rank or better in at least one toxic document.
MAX_RANK = 8

BATCH_BYTES = 4 << 20


def extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct lowercase words (letter runs) and each occurrence's word and row index."""
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    chunks = split_texts.flatten().dictionary_encode()
    lowercased = pc.utf8_lower(chunks.dictionary)
    has_non_letters = pc.invert(pc.utf8_is_alpha(lowercased))
    normalized = pc.replace_substring_regex(
        lowercased.filter(has_non_letters), r"[^\pL\pM]+", " "
    )
    letter_runs = pc.ascii_split_whitespace(
        pc.replace_with_mask(lowercased, has_non_letters, normalized)
    )
    words = letter_runs.flatten().dictionary_encode()

    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    chunk_offsets = arrays.lengths_to_offsets(is_word)[
        arrays.lengths_to_offsets(letter_runs.value_lengths().to_numpy())
    ]
    word_indices, word_offsets = arrays.gather_runs(
        indices[is_word], chunk_offsets, chunks.indices.to_numpy()
    )
    words_per_row = np.diff(
        word_offsets[arrays.lengths_to_offsets(split_texts.value_lengths().to_numpy())]
    )
    return words.dictionary, word_indices, arrays.lengths_to_run_ids(words_per_row)


def generate_word_forms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length (null unless the word is longer).

    Words and stems are distinct terms, so a benign word doesn't mask insults that start with it.
    """
    yield words
    word_lengths = pc.utf8_length(words)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_replace_slice(words, stem_length, 1 << 30, "-")
        yield pc.if_else(pc.greater(word_lengths, stem_length), stems, None)


def lookup_term_indices(words: pa.Array, terms: pa.Array) -> np.ndarray:
    """Return one row per word with the index in `terms` of each of its forms, or -1 if absent."""
    indices_by_form = [
        pc.index_in(form, value_set=terms).fill_null(-1)
        for form in generate_word_forms(words)
    ]
    return np.column_stack([indices.to_numpy() for indices in indices_by_form])


def count_terms(
    term_indices: np.ndarray, word_indices: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, term) pairs and their occurrence counts."""
    has_term = (term_indices >= 0).any(axis=1)[word_indices]
    terms = term_indices[word_indices[has_term]]
    pairs, counts = np.unique(
        (rows[has_term, None] << 32 | terms)[terms >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def mine_terms(labeled_df: DataFrame, limit: int) -> list[tuple[str, int]]:
    """Return up to `limit` (term, rank) pairs by descending score, from `text` and boolean `toxic`.

    A term's score is the log-likelihood ratio of its toxic rate against the overall rate. Terms are
    ranked by score within each toxic document and keep their best rank. Words that merely co-occur
    with an insult in a few duplicated documents thus rank below it and are mostly filtered out.
    """
    prior = labeled_df.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    if prior in (None, 0, 1):
        return []
    partial_counts = labeled_df.mapInArrow(
        _count_term_documents, "term string, toxic long, clean long, uses long"
    )
    totals = partial_counts.filter(F.length("term") <= MAX_TERM_LENGTH).groupBy("term")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean", "uses"))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    score = toxic * F.log(toxic_rate / prior) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - prior))
    )
    predictive_terms = totals.filter((toxic >= 2) & (toxic_rate >= (1 + prior) / 2))
    sorted_terms = predictive_terms.orderBy(
        score.desc(), F.desc("uses"), "term"
    ).select("term")
    candidates = [row.term for row in sorted_terms.take(MAX_RANK * limit)]
    broadcast_terms = labeled_df.sparkSession.sparkContext.broadcast(
        pa.array(candidates, pa.string())
    )

    def rank_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text", BATCH_BYTES):
            words, word_indices, rows = extract_words(batch["text"])
            rows, terms, _ = count_terms(
                lookup_term_indices(words, broadcast_terms.value), word_indices, rows
            )
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
            yield pa.record_batch({"number": terms, "rank": ranks}).filter(
                ranks <= MAX_RANK
            )

    ranked_df = (
        labeled_df.filter("toxic")
        .select("text")
        .mapInArrow(rank_terms, "number long, rank long")
    )
    best_ranks = sorted(
        ranked_df.groupBy("number").agg(F.min("rank")).collect(),
        key=lambda row: row[::-1],
    )
    return [(candidates[index], rank) for index, rank in sorted(best_ranks[:limit])]


def _count_term_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each term's toxic and clean documents and its occurrences in toxic ones, per batch."""
    for batch in arrays.split_batches(batches, "text", 4 * BATCH_BYTES):
        words, word_indices, rows = extract_words(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        for form in generate_word_forms(words):
            encoded = form.dictionary_encode()
            term_indices = encoded.indices.fill_null(-1).to_numpy()[:, None]
            doc_indices, terms, counts = count_terms(term_indices, word_indices, rows)
            in_toxic_doc = is_toxic[doc_indices]
            sums = {
                name: np.bincount(terms, weights, len(encoded.dictionary)).astype(
                    np.int64
                )
                for name, weights in (
                    ("toxic", in_toxic_doc),
                    ("clean", ~in_toxic_doc),
                    ("uses", in_toxic_doc * counts),
                )
            }
            yield pa.record_batch({"term": encoded.dictionary, **sums})
