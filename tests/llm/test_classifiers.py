"""Tests for language identification and toxicity scoring. The abusive sentences are synthetic."""

import numpy as np
import pytest

from moodlake.llm import language_id, toxic_terms, toxicity
from moodlake.llm.label_model import fit_label_model
from tests.builders import table
from tests.llm.corpus import (
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)

# Ten synthetic languages, so the language bitmask needs more than one byte.
SYLLABLES = {
    f"l{n}": " ".join(
        c + v for c in "bdkmnprstvжшя日"[n : n + 5] for v in "aeéiou"[n % 4 :][:3]
    )
    for n in range(10)
}


@pytest.mark.parametrize("slot_bits", [22, 11])
def test_identifies_language_of_unseen_texts_despite_filter_collisions(
    spark, slot_bits
):
    langs = [*SYLLABLES] * 3
    texts = [generate_text(n, 400, SYLLABLES[lang]) for n, lang in enumerate(langs)]
    train_df = documents(
        spark, [*texts, None, "42", "zzz"], lang=[*langs, "l0", "digits", None]
    )
    filters = language_id.train_language_filters(train_df, slot_bits=slot_bits)
    assert sorted(filters.languages) == sorted(SYLLABLES)

    unseen = [
        generate_text("new", 60, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mixed_text = (
        generate_text(1, 2000, SYLLABLES["l0"])
        + " "
        + generate_text(1, 90_000, SYLLABLES["l9"])
    )
    docs_df = documents(spark, [*unseen, mixed_text, None, "", "12 … 😀", "ω"])
    *rows, unknown_script_row = collect_sorted(
        language_id.identify_language(with_conflicting_columns(docs_df), filters)
    )
    assert [row.lang_pred for row in rows] == [*SYLLABLES, "l9", "und", "und", "und"]
    assert unknown_script_row.lang_pred in SYLLABLES and all(
        0 <= row.score <= 1 for row in rows
    )


def test_label_model_estimates_accuracies_and_discounts_correlated_voters_without_labels():
    rng = np.random.default_rng(4)
    y_true = rng.random(40_000) < 0.2
    tpr = np.array([0.9, 0.8, 0.6, 0.7])
    fpr = np.array([0.02, 0.05, 0.01, 0.2])
    votes = rng.random((len(y_true), 4)) < np.where(y_true[:, None], tpr, fpr)
    votes = np.column_stack([votes, votes[:, 3], votes[:, 3]]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))

    assert model.accuracies[1, :4] == pytest.approx(tpr, abs=0.08)
    assert model.accuracies[0, :4] == pytest.approx(1 - fpr, abs=0.03)
    assert model.correlations[3, 4] > 0.95 and abs(model.correlations[0, 3]) < 0.1
    correlated, independent = model.posterior(
        np.array([[0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0]])
    )
    assert correlated < 0.1 and independent > 0.9


def test_learns_toxic_terms_in_unknown_language_from_few_labels(spark):
    def make_toxic_text(n: int) -> str:
        return f"{generate_text(n, 30)} Grumph{generate_text(n, 1)}, {generate_text(-n, 20)} grumph{generate_text(n + 1, 1)}!"

    texts = [
        make_toxic_text(n) if n % 6 == 0 else generate_text(n, 50) for n in range(300)
    ]
    texts += [generate_text("long", 60_000) + " grumphox" * 600, None, ""]
    labels = [
        *((n, int(n % 6 == 0)) for n in range(90)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    model, scores_df = toxicity.train_and_score(
        docs_df, table(spark, "doc_id long, toxic int", labels)
    )
    rows = collect_sorted(scores_df)
    assert [row.score >= 0.5 for row in rows] == [n % 6 == 0 for n in range(len(texts))]
    assert collect_sorted(toxicity.score_toxicity(docs_df, model)) == rows


def test_mines_toxic_prefix_that_is_also_a_benign_word(spark):
    rows = [(f"some grumbox{suffix}", True) for suffix in "aeiou"] + [
        ("some grumbox", False)
    ] * 20
    terms = toxic_terms.mine_terms(table(spark, "text string, toxic boolean", rows), 10)
    assert terms == [("grumbox-", 1)]


def test_falls_back_to_seed_voters_without_labels(spark):
    toxic_text = "Shut up, you are such a stupid idiot, worthless crap."
    texts = [generate_text(n, 30) + " " + toxic_text * (n % 5 == 0) for n in range(100)]
    empty_labels_df = table(spark, "doc_id long, toxic int", [])
    rows = collect_sorted(
        toxicity.train_and_score(documents(spark, texts), empty_labels_df)[1]
    )
    assert [row.score >= 0.5 for row in rows] == [n % 5 == 0 for n in range(100)]
    assert {"insults", "dismissal"} < set(rows[0].voters) and rows[1].voters == []
