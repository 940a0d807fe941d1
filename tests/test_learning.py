"""Tests for model training: held-out quality, data leakage and insufficient training data."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from moodlake import schemas
from moodlake.models import bots, complaints, engagement, text_classifier, valences
from moodlake.operators import ratings
from moodlake.operators.scoring import RuleScorer
from moodlake.queries import learning, scores_sql
from moodlake.sources.scratch import materialize
from moodlake.sources.tables import read_table, get_table_path
from tests.builders import LEXICON, at, day, enriched, make_post, silver, table
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows

LABELED_TEXTS_SQL = f"""
SELECT max(clean_content), truth FROM silver_posts JOIN ({scores_sql.MAJORITY_VERDICTS})
USING (post_id) GROUP BY post_id, truth
"""


def assert_near_optimal_loss(
    weights_df, labeled_texts: list[tuple], min_posts: int = 5
) -> None:
    """Assert that the loss is within 1% of the closed-form ridge regression optimum."""
    word_sets = [
        set(regex.findall(r"[\p{L}\p{N}]+", text.lower())) for text, _ in labeled_texts
    ]
    doc_freqs = Counter(word for words in word_sets for word in words)
    rows = collect_rows(weights_df, "word", "posts", "weight")
    assert {row[0]: row[1] for row in rows} == {
        w: n for w, n in doc_freqs.items() if n >= min_posts
    }
    x = np.array([[word in words for word, _, _ in rows] for words in word_sets], float)
    y = np.array(
        [
            {"positive": 1, "neutral": 0, "negative": -1}[label]
            for _, label in labeled_texts
        ]
    )
    optimal_weights = np.linalg.solve(x.T @ x + 5 * np.eye(len(rows)), x.T @ y)
    fitted_weights = np.array([weight for _, _, weight in rows])
    optimal_loss, fitted_loss = (
        ((x @ w - y) ** 2).sum() + 5 * (w**2).sum()
        for w in (optimal_weights, fitted_weights)
    )
    assert fitted_loss <= 1.01 * optimal_loss


@pytest.mark.parametrize("size, lead", [("sf0.01", 0.0), ("sf0.1", 0.2)])
def test_classifier_beats_majority_class_baseline_on_test_split(
    spark, data_root, size, lead
):
    dataset_dir = str(data_root / size)
    result_df = learning.train_sentiment_classifier(spark, dataset_dir)
    expected_sql = f"""
        SELECT post_id, CASE WHEN truth IS NULL THEN 'unlabeled'
            WHEN min(event_date) >= DATE '2025-01-17' THEN 'test' ELSE 'train' END, truth
        FROM silver_posts LEFT JOIN ({scores_sql.MAJORITY_VERDICTS}) USING (post_id)
        WHERE post_id IS NOT NULL GROUP BY post_id, truth"""
    assert_rows_equal(
        result_df.select("post_id", "split", "truth"),
        fetch_sql_rows(dataset_dir, expected_sql),
    )
    posts = result_df.toPandas()
    train, test = (posts[posts.split == name] for name in ("train", "test"))
    baseline_accuracy = (test.truth == train.truth.mode()[0]).mean()
    assert (test.truth == test.predicted).mean() > baseline_accuracy + lead
    assert posts.predicted.notna().all() and posts.confidence.between(0, 1).all()


def test_classifier_trains_without_labels_and_rejects_existing_version(spark, tmp_path):
    posts = silver(spark, [make_post("1", clean_content="hello")])
    votes = table(spark, schemas.VOTE, [])
    predictions_df = text_classifier.train_and_label(
        posts, votes, day(5), str(tmp_path), "v1"
    )
    assert predictions_df.first().confidence == pytest.approx(1 / 3)
    with pytest.raises(Exception, match="already exists"):
        text_classifier.train_and_label(posts, votes, day(5), str(tmp_path), "v1")


def test_word_weights_reach_near_optimal_loss(spark, data_dir):
    weights_df = learning.learn_word_valences(spark, data_dir)
    assert_near_optimal_loss(weights_df, fetch_sql_rows(data_dir, LABELED_TEXTS_SQL))


@pytest.mark.parametrize("other_verdict", ["negative", "positive"])
def test_learn_valences_handles_constant_feature_and_single_class(
    spark, lexicon, other_verdict
):
    labeled_texts = [("so zesty, good", "positive")] * 9 + [
        ("so blorky", other_verdict)
    ] * 6
    posts = silver(
        spark,
        [
            make_post(str(n), clean_content=text)
            for n, (text, _) in enumerate(labeled_texts)
        ],
    )
    votes = [
        {"post_id": str(n), "verdict": label}
        for n, (_, label) in enumerate(labeled_texts)
    ]
    weights_df = valences.learn_valences(
        posts, table(spark, schemas.VOTE, votes), lexicon
    )
    assert_near_optimal_loss(weights_df, labeled_texts)
    assert collect_rows(weights_df.where("NOT in_lexicon"), "word") == [
        ("blorky",),
        ("zesty",),
    ]


def test_extend_lexicon_rescales_new_word_weights_to_valences(spark, lexicon):
    known_words = [("good", True, 0.5, 0.1), ("very", True, 0.9, 0.1)]
    slang_words = [("zesty", False, 0.4, 0.1), ("blorky", False, -3.0, 0.3)]
    noise_words = [("table", False, 0.1, 0.01), ("seldom", False, 0.6, 0.3)]
    schema = "word string, in_lexicon boolean, weight double, standard_error double"
    weights_df = table(spark, schema, known_words + slang_words + noise_words)
    added = [("zesty", "word", 1.6, True), ("blorky", "word", -4.0, True)]
    unchanged = [(*entry, False) for entry in LEXICON]
    assert_rows_equal(valences.extend_lexicon(lexicon, weights_df), unchanged + added)


def test_learned_slang_improves_rule_accuracy_on_another_dataset(spark, data_root):
    extended_lexicon = materialize(
        learning.lexicon_with_slang(spark, str(data_root / "sf0.1")), "lexicon"
    )
    assert (
        extended_lexicon.count() == extended_lexicon.select("token").distinct().count()
    )
    eval_dir = str(data_root / "sf0.01")
    posts, votes = (
        read_table(spark, eval_dir, name)
        for name in ("silver_posts", "sentiment_labels")
    )

    def compute_accuracy(lexicon) -> float:
        return (
            ratings.threshold_sweep(posts, votes, RuleScorer(lexicon), [0.05])
            .first()
            .accuracy
        )

    assert (
        compute_accuracy(extended_lexicon)
        > compute_accuracy(extended_lexicon.where("NOT learnt")) + 0.02
    )


@pytest.mark.parametrize("size, least_area", [("sf0.01", 0.65), ("sf0.1", 0.8)])
def test_bot_classifier_meets_minimum_auc_on_held_out_authors(
    spark, data_root, size, least_area
):
    dataset_dir = str(data_root / size)
    result_df = learning.bot_account_classifier(spark, dataset_dir)
    expected_sql = """
        SELECT author_id, bool_or(is_bot),
               CASE WHEN md5(author_id) < '4' THEN 'test' ELSE 'train' END
        FROM enriched_posts WHERE author_id IS NOT NULL GROUP BY author_id"""
    assert_rows_equal(
        result_df.drop("bot_probability"), fetch_sql_rows(dataset_dir, expected_sql)
    )
    test = result_df.where("split = 'test'").toPandas()
    bot_scores, human_scores = (
        test.bot_probability[test.declared_bot == b].to_numpy() for b in (1, 0)
    )
    auc = (bot_scores[:, None] > human_scores).mean()
    assert auc >= least_area and test.bot_probability.between(0, 1).all()
    assert bots.roc_auc(result_df.where("split = 'test'")) == pytest.approx(
        auc, abs=0.01
    )


def test_bot_probability_is_zero_without_declared_bots(spark):
    result_df = bots.predict_bot_probabilities(
        enriched(spark, [make_post("1", created_at=None)])
    )
    assert (
        collect_rows(result_df, "bot_probability") == [(0.0,)]
        and bots.roc_auc(result_df) is None
    )


def test_declared_bot_flag_takes_precedence_over_prediction(spark):
    predictions = [("open", True, 0.1), ("hidden", False, 0.5), ("ann", False, 0.49)]
    authors = table(
        spark,
        "author_id string, declared_bot boolean, bot_probability double",
        predictions,
    )
    scores = {"open": 0.1, "hidden": 0.2, "ann": 0.3, "unjudged": 0.5, None: 0.6}
    posts = [
        make_post(str(author), author_id=author, sentiment_score=score)
        for author, score in scores.items()
    ]
    assert_rows_equal(
        bots.sentiment_by_account_kind(enriched(spark, posts * 2), authors).drop(
            "event_date"
        ),
        [
            ("declared_bot", 1, 0.1),
            ("suspected_bot", 1, 0.2),
            ("person", 2, 0.4),
            ("unknown", 1, 0.6),
        ],
    )


def test_sentiment_by_account_kind_matches_pandas_groupby(spark, data_dir):
    authors = (
        learning.bot_account_classifier(spark, data_dir)
        .toPandas()
        .set_index("author_id")
    )
    conditions = [authors.declared_bot, authors.bot_probability >= 0.5]
    authors["kind"] = np.select(conditions, ["declared_bot", "suspected_bot"], "person")
    posts = pd.read_parquet(get_table_path(data_dir, "enriched_posts"))
    posts["kind"] = posts.author_id.map(authors.kind).fillna("unknown")
    max_scores = posts.groupby(["event_date", "kind", "post_id"]).sentiment_score.max()
    expected = (
        max_scores.groupby(["event_date", "kind"]).agg(["size", "mean"]).reset_index()
    )
    result_df = learning.sentiment_by_account_kind(spark, data_dir)
    assert_rows_equal(result_df, expected.itertuples(index=False))


def test_forecast_beats_training_mean_baseline_on_test_split(spark, data_dir):
    result_df = learning.engagement_forecast(spark, data_dir)
    expected_sql = """
        SELECT post_id, CASE WHEN min(event_date) >= DATE '2025-01-17' THEN 'test' ELSE 'train' END,
               ln(1 + greatest(0, max(reblogs_count::BIGINT + favourites_count + replies_count
                                      + quotes_count)))
        FROM enriched_posts WHERE post_id IS NOT NULL GROUP BY post_id"""
    assert_rows_equal(
        result_df.drop("predicted"), fetch_sql_rows(data_dir, expected_sql)
    )
    posts = result_df.toPandas()
    train, test = (posts[posts.split == name] for name in ("train", "test"))
    baseline_mae = (test.actual - train.actual.mean()).abs().mean()
    assert (test.actual - test.predicted).abs().mean() <= 0.9 * baseline_mae
    assert np.isfinite(posts.predicted).all() and (posts.predicted >= 0).all()


def test_held_out_engagement_does_not_leak_into_predictions(spark):
    train_posts = [
        make_post(str(n), author_followers_count=n * n, replies_count=n - 3)
        for n in range(30)
    ]

    def get_predictions(replies: int) -> pd.Series:
        test_posts = [
            make_post(
                "later",
                created_at=at(9),
                author_followers_count=1,
                replies_count=replies,
            ),
            make_post(
                "later", created_at=at(9), author_followers_count=900, replies_count=50
            ),
        ]
        forecast_df = engagement.forecast_engagement(
            enriched(spark, train_posts + test_posts), day(9)
        )
        return forecast_df.toPandas().set_index("post_id").predicted.sort_index()

    pd.testing.assert_series_equal(get_predictions(0), get_predictions(1_000_000))


def test_complaint_topics_recovers_synthetic_topics(spark):
    topic_keywords = [
        ["battery", "charger", "drains"],
        ["refund", "invoice", "billing"],
    ]
    topic_posts = [
        make_post(
            f"{keywords[0]}-{n}",
            clean_content=f"The Acme {' '.join(keywords)}",
            sentiment_score=-0.5,
        )
        for keywords in topic_keywords
        for n in range(4)
    ]
    generic_posts = [
        make_post(str(n), clean_content="Acme, again", sentiment_score=-0.1)
        for n in range(42)
    ]
    positive_post = make_post(
        "praise", clean_content="Acme battery", sentiment_score=0.9
    )
    brand_terms = table(spark, schemas.BRAND_TERM, [("A", "acme")])
    posts = enriched(spark, [*topic_posts, *generic_posts, positive_post])
    topics_df = complaints.complaint_topics(posts, brand_terms, topics=2)
    assert_rows_equal(
        topics_df.select("keywords", "posts", "share"),
        [
            *((", ".join(sorted(keywords)), 4, 0.08) for keywords in topic_keywords),
            ("", 42, 0.84),
        ],
    )


def test_complaint_topics_keeps_dominant_topic_and_short_tokens(spark):
    texts = ["Acme 5G outage"] * 60 + ["Acme billing, don't"] * 40
    posts = [
        make_post(str(n), clean_content=text, sentiment_score=-0.5)
        for n, text in enumerate(texts)
    ]
    brand_terms = table(spark, schemas.BRAND_TERM, [("A", "acme")])
    topics_df = complaints.complaint_topics(enriched(spark, posts), brand_terms)
    assert_rows_equal(
        topics_df.select("keywords", "posts"), [("5g, outage", 60), ("billing", 40)]
    )
