"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions (voters) either fire or abstain on each document. A generative
model (see `label_model`) estimates their accuracies and correlations from the votes over the whole
corpus and assigns each document a posterior label. A linear classifier on term features is trained
on those labels and produces the score. See Ratner et al., "Data Programming", NIPS 2016.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.llm import arrays, toxic_terms
from moodlake.llm.frames import Steps, extend_schema, nested_literal
from moodlake.llm.label_model import LabelModel, fit_label_model, sigmoid

# Common abusive English words by category, one voter each. Other languages use mined lexicons.
SEED_LEXICONS = {
    "insults": "idiot idiots moron morons imbecile loser losers scum jerk cretin dimwit",
    "contempt": "stupid dumb pathetic worthless disgusting vile filthy despicable",
    "profanity": "fuck fucking shit bitch asshole bastard crap",
}

# Each pattern is a voter, in RE2 syntax.
PATTERNS = {
    "threat": r"(?i)\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "name_calling": r"(?i)\byou(?: are|'re) (?:such an?|an? (?:complete|total)|nothing but)\b",
    "masked_word": r"(?i)\b[a-z]{1,2}[*@$]{1,3}[a-z]{1,4}\b",
    "shouting": r"[A-Z]{3}!* [A-Z]{3,}!* [A-Z]{3,}!",
}

# Mined lexicons as (maximum rank, term type).
MINED_LEXICONS = {
    "leading_terms": (1, None),
    "strong_words": (3, "word"),
    "strong_stems": (3, "stem"),
    "mined_terms": (toxic_terms.MAX_RANK, None),
}

LEXICONS = (*SEED_LEXICONS, *MINED_LEXICONS)

# Lexicon voters as (lexicon, minimum hit count, minimum fraction of the document's words).
LEXICON_VOTERS = {
    **{name: (name, 1, 0.0) for name in LEXICONS},
    "leading_terms_twice": ("leading_terms", 2, 0.0),
    "leading_terms_dense": ("leading_terms", 1, 0.005),
    "mined_terms_dense": ("mined_terms", 2, 0.01),
}

VOTERS = (*LEXICON_VOTERS, *PATTERNS)

_TRAINING_STEPS = 300
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Vocabulary, per-term `LEXICONS` bitmasks, label model of `VOTERS` and classifier weights."""

    terms: tuple[str, ...]
    lexicons: np.ndarray
    label_model: LabelModel
    weights: np.ndarray


def train_and_score(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 30_000,
    lexicon_size: int = 4096,
) -> tuple[ToxicityModel, DataFrame]:
    """Train a model on `docs` and `labels` (`doc_id`, `toxic` 0/1), and score all `docs`.

    Up to `lexicon_size` terms are mined from at most `sample_size` labeled documents, and the
    classifier is fitted on at most `sample_size` documents with posterior labels. Votes are counted
    over all documents. Null labels are ignored, and conflicting labels resolve to toxic. Unless
    both classes are present, mining is skipped and only the seed lexicons and patterns vote.

    The scores match those of `score_toxicity`, but reuse the features extracted for training.
    """
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(is_toxic)
    )
    texts = docs.select("doc_id", "text")
    with Steps(docs.sparkSession) as steps:
        matched_labels = doc_labels.join(texts, "doc_id", "left_semi")
        label_sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            sample_size
        )
        examples = (
            texts.join(F.broadcast(label_sample), "doc_id")
            .select("text", "toxic")
            .distinct()
        )
        mined_terms = toxic_terms.mine_terms(
            steps.table(examples, "examples"), lexicon_size
        )
        terms, lexicons = _build_lexicon_masks(dict(mined_terms))
        features_df = steps.result(
            _extract_features(texts, terms, lexicons), "toxicity-evidence"
        )

    # One row per (votes, label) combination, so the number of voters bounds the collected size.
    vote_counts = (
        features_df.join(doc_labels, "doc_id", "left").groupBy("votes", "toxic").count()
    )
    vote_counts = np.array(
        vote_counts.orderBy("votes", "toxic").collect(), float
    ).reshape(-1, 3)
    label_model = fit_label_model(
        _vote_matrix(vote_counts[:, 0]), vote_counts[:, 2], vote_counts[:, 1]
    )

    sample = (
        features_df.orderBy(F.xxhash64("doc_id", "values")).limit(sample_size).toArrow()
    )
    posteriors = label_model.posterior(_vote_matrix(sample["votes"].to_numpy()))
    weights = _fit_classifier(sample, posteriors, _num_summary_features() + len(terms))
    return ToxicityModel(terms, lexicons, label_model, weights), _compute_scores(
        features_df, weights
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, a `score` from 0 to 1, and the `voters` that fired.

    Only the full `text` column is used. Null and empty texts score the same as any text with no
    term or pattern matches.
    """
    features_df = _extract_features(
        docs.select("doc_id", "text"), model.terms, model.lexicons
    )
    return _compute_scores(features_df, model.weights)


def _build_lexicon_masks(ranks: dict[str, int]) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the sorted terms and, for each, a bitmask of the `LEXICONS` that contain it."""
    term_sets = [set(words.split()) for words in SEED_LEXICONS.values()]
    for max_rank, term_type in MINED_LEXICONS.values():
        candidates = [
            term
            for term in ranks
            if term_type in (None, "stem" if term[-1] == "-" else "word")
        ]
        term_sets.append({term for term in candidates if ranks[term] <= max_rank})
    terms = tuple(sorted(set().union(*term_sets)))
    masks = [
        sum(1 << bit for bit, term_set in enumerate(term_sets) if term in term_set)
        for term in terms
    ]
    return terms, np.array(masks)


def _num_summary_features() -> int:
    """Count the features that precede the terms: an intercept, two per lexicon, one per pattern."""
    return 1 + 2 * len(LEXICONS) + len(PATTERNS)


def _extract_features(
    texts: DataFrame, terms: tuple[str, ...], lexicons: np.ndarray
) -> DataFrame:
    """Return each row's `votes` bitmask and sparse vector of `features` indices and `values`."""
    fields = "votes long, features array<long>, values array<double>"
    schema = extend_schema(texts.select("doc_id"), fields)
    return texts.mapInArrow(
        partial(_featurize_batches, terms=pa.array(terms), lexicons=lexicons), schema
    )


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], terms: pa.Array, lexicons: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, "text", toxic_terms.BATCH_BYTES):
        num_rows, texts = len(batch), batch["text"].fill_null("")
        words, word_ids, row_ids = toxic_terms.extract_words(texts)
        term_indices = toxic_terms.lookup_term_indices(words, terms)
        masks = np.bitwise_or.reduce(np.append(lexicons, 0)[term_indices], axis=1)[
            word_ids
        ]
        hit_indices = np.flatnonzero(masks)
        doc_lengths = np.maximum(np.bincount(row_ids, minlength=num_rows), 1)
        hits = {
            name: np.bincount(
                row_ids[hit_indices], masks[hit_indices] >> bit & 1, num_rows
            )
            for bit, name in enumerate(LEXICONS)
        }
        pattern_votes = [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in PATTERNS.values()
        ]
        lexicon_votes = [
            hits[name] >= np.maximum(min_hits, min_fraction * doc_lengths)
            for name, min_hits, min_fraction in LEXICON_VOTERS.values()
        ]

        # Saturate counts with tanh: a second hit adds signal, while a tenth adds almost none.
        scaled_counts = [np.tanh(hit_counts / 2) for hit_counts in hits.values()]
        densities = [
            np.tanh(100 * hit_counts / doc_lengths) for hit_counts in hits.values()
        ]
        summary = np.column_stack(
            [np.ones(num_rows), *scaled_counts, *densities, *pattern_votes]
        )
        summary_rows, summary_features = summary.nonzero()
        term_rows, term_features, counts = toxic_terms.count_terms(
            term_indices, word_ids, row_ids
        )
        feature_rows = np.append(summary_rows, term_rows)
        order = np.argsort(feature_rows, kind="stable")
        offsets = arrays.lengths_to_offsets(np.bincount(feature_rows))
        features = np.append(summary_features, term_features + summary.shape[1])
        values = np.append(summary[summary_rows, summary_features], np.tanh(counts / 2))
        yield pa.record_batch(
            {
                "doc_id": batch.column(0),
                "votes": np.column_stack(lexicon_votes + pattern_votes)
                @ (1 << np.arange(len(VOTERS))),
                "features": arrays.to_list_column(features[order], offsets),
                "values": arrays.to_list_column(values[order], offsets),
            }
        )


def _vote_matrix(masks: np.ndarray) -> np.ndarray:
    return masks.astype(np.int64)[:, None] >> np.arange(len(VOTERS)) & 1


def _fit_classifier(
    sample: pa.Table, posteriors: np.ndarray, num_features: int
) -> np.ndarray:
    """Fit an L2-regularized logistic regression to soft labels using full-batch Adam."""
    features, offsets = arrays.flatten_list_column(sample["features"].combine_chunks())
    values = arrays.flatten_list_column(sample["values"].combine_chunks())[0]
    row_ids = arrays.lengths_to_run_ids(np.diff(offsets))
    weights, first_moment, second_moment = np.zeros((3, num_features))
    for step in range(1, _TRAINING_STEPS + 1):
        errors = (
            sigmoid(np.bincount(row_ids, weights[features] * values, len(sample)))
            - posteriors
        )
        gradient = (
            np.bincount(features, errors[row_ids] * values, num_features)
            + _L2_PENALTY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (_TRAINING_STEPS + 1))
        weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def _compute_scores(features_df: DataFrame, weights: np.ndarray) -> DataFrame:
    weights_col = nested_literal(weights.tolist(), "array<double>")
    products = F.zip_with(
        "features", "values", lambda i, x: F.get(weights_col, i.cast("int")) * x
    )
    log_odds = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    fired_voters = F.filter(
        nested_literal(VOTERS, "array<string>"), lambda _, i: F.getbit("votes", i) == 1
    )
    score = 0.5 + 0.5 * F.tanh(log_odds / 2)
    return features_df.select(
        "doc_id", score.alias("score"), fired_voters.alias("voters")
    )
