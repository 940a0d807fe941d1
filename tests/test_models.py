"""Tests for model serving: fallbacks, A/B splits and Python models."""

import hashlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from moodlake import schemas
from moodlake.models import pretrained, serving
from moodlake.models.pretrained import PythonModel, WindowedClassifier
from moodlake.models.word_model import WordModel
from moodlake.plans import enrich
from moodlake.queries.scores import score_with_pretrained_model
from moodlake.sources import layers
from tests import networks
from tests.builders import make_post, silver, table
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def weights(spark):
    rows = [("old", "up", 0.1), ("new", "up", 0.9), ("new", "down", -0.3)]
    return table(spark, schemas.MODEL_WEIGHT, rows)


def texts(spark, *contents):
    return table(
        spark, "clean_content string", [(text,) for text in contents]
    ).coalesce(1)


def test_word_model_falls_back_for_out_of_vocabulary_text(spark, weights, scorer):
    posts = texts(spark, "UP up, down!", "good", " ")
    assert_rows_equal(
        serving.score_with_model(posts, WordModel(weights, "new"), scorer),
        [
            ("UP up, down!", 0.5, "new", False),
            ("good", 0.4588, "rules", True),
            (" ", 0.0, "rules", True),
        ],
    )


def test_prediction_failure_does_not_affect_other_texts(spark, scorer):
    def load_model():
        def predict(batch):
            if "bad" in batch:
                raise RuntimeError("made-up model failure")
            return [
                float("inf") if text == "good" else len(text) / 10 for text in batch
            ]

        return predict

    posts = texts(spark, "a", "bad", "good", "abc", "a", None)
    model = PythonModel(load_model, "v1")
    assert_rows_equal(
        serving.score_with_model(posts, model, scorer).drop("used_fallback"),
        [
            ("a", 0.1, "v1"),
            ("a", 0.1, "v1"),
            ("abc", 0.3, "v1"),
            ("bad", -0.4588, "rules"),
            ("good", 0.4588, "rules"),
            (None, 0.0, "rules"),
        ],
    )
    no_fallback_df = serving.score_with_model(texts(spark, "bad"), model)
    assert_rows_equal(no_fallback_df, [("bad", None, None, True)])


def test_model_load_error_fails_job(spark):
    def load_model():
        raise FileNotFoundError("made-up missing model")

    with pytest.raises(Exception, match="made-up missing model"):
        serving.score_with_model(
            texts(spark, "a"), PythonModel(load_model, "v1")
        ).collect()


def test_unavailable_service_fails_job_even_with_fallback(spark, scorer):
    def predict(_):
        raise ConnectionError("made-up dead service")

    with pytest.raises(Exception, match="made-up dead service"):
        unavailable_model = PythonModel(lambda: predict, "v1")
        serving.score_with_model(texts(spark, "a"), unavailable_model, scorer).collect()


def test_enrich_stores_model_version_and_preserves_layer_when_no_rows_are_scored(
    spark, weights, tmp_path
):
    source = f"{tmp_path}/silver"
    target = f"{tmp_path}/enriched"
    layers.write_layer(
        silver(spark, [make_post("1", clean_content="up"), make_post("2")]), source
    )
    enrich.enrich_with_model(spark, source, target, WordModel(weights, "new"))
    with pytest.raises(RuntimeError, match="scored none"):
        enrich.enrich_with_model(spark, source, target, WordModel(weights, "other"))
    enriched_df = layers.read_layer(spark, target, schemas.ENRICHED)
    assert_rows_equal(
        enriched_df.select("model_version", "sentiment_score"),
        [("new", 0.9), (None, None)],
    )


def test_onnx_model_scores_match_reference_sql(spark, data_dir, tmp_path):
    weights_sql = "SELECT word, weight FROM model_weights WHERE model_version = 'm2'"
    networks.export_network(dict(fetch_sql_rows(data_dir, weights_sql)), tmp_path)
    model = pretrained.build_onnx_model(spark, str(tmp_path), "net")
    scored_rows = score_with_pretrained_model(spark, data_dir, model).collect()
    expected_rows = fetch_sql_rows(data_dir, networks.NETWORK_SCORES_SQL)
    assert len(scored_rows) == len(expected_rows)
    assert {(row.model_version, row.used_fallback) for row in scored_rows} == {
        ("net", False)
    }
    score_by_text = dict(expected_rows)
    expected_scores = [score_by_text[row.clean_content] for row in scored_rows]
    np.testing.assert_allclose(
        [row.sentiment_score for row in scored_rows], expected_scores, atol=1e-5
    )


def test_ab_assignment_depends_only_on_post_id(spark, weights):
    post_ids = [None, "é", *map(str, range(60))]

    def get_expected_row(post_id):
        in_arm_b = (
            post_id is not None
            and int(hashlib.md5(post_id.encode()).hexdigest()[:8], 16) % 100 < 30
        )
        return (post_id, "b", "new", 0.9) if in_arm_b else (post_id, "a", "old", 0.1)

    posts = silver(
        spark, [make_post(post_id, clean_content="up") for post_id in post_ids]
    )
    scored_df = serving.score_ab(
        posts, WordModel(weights, "old"), WordModel(weights, "new"), 30
    )
    result_df = scored_df.select("post_id", "arm", "model_version", "sentiment_score")
    assert_rows_equal(result_df, map(get_expected_row, post_ids))


def test_unknown_model_version_returns_null_score(spark, weights):
    scored_df = WordModel(weights, "other").score(
        texts(spark, "up"), F.col("clean_content"), "score"
    )
    assert collect_rows(scored_df, "score") == [(None,)]


def test_windowed_classifier_scores_every_window_of_long_text():
    vocabulary = {"[UNK]": 0, "[CLS]": 1, "good": 2, "bad": 3}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        "[CLS] $A", None, [("[CLS]", 1)]
    )

    def run(_, inputs):
        ids = inputs["input_ids"]
        assert ids.shape[1] <= 4 and (ids[:, 0] == 1).all()
        return [
            50.0 * np.stack([(ids == 3).sum(axis=1), (ids == 2).sum(axis=1)], axis=1)
        ]

    input_specs = [
        SimpleNamespace(name="input_ids"),
        SimpleNamespace(name="attention_mask"),
    ]
    fake_session = SimpleNamespace(run=run, get_inputs=lambda: input_specs)
    classifier = WindowedClassifier(
        tokenizer, fake_session, max_tokens=4, windows_per_run=2
    )
    scores = classifier(["good", "", "x x x x x x x x bad", "x"])
    assert scores.tolist() == pytest.approx([1, 0, -1 / 3, 0])
