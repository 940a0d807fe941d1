"""Queries that score silver posts with rules and models and evaluate the scorers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.posts import sentiment_label
from moodlake.models import serving
from moodlake.models.pretrained import build_onnx_model
from moodlake.models.word_model import WordModel
from moodlake.operators import ratings, scoring
from moodlake.operators.full_rules import FullRuleScorer
from moodlake.plans import enrich
from moodlake.schemas import ENRICHED
from moodlake.sources import files
from moodlake.sources.layers import read_layer_or_empty
from moodlake.sources.scratch import allocate_scratch_dir
from moodlake.sources.tables import (
    resolve_table_path,
    read_optional_table,
    read_table_parallel,
    read_table,
)

CURRENT_MODEL = "m1"
NEXT_MODEL = "m2"
NEXT_MODEL_PERCENT = 20

# Optional subdirectory of the data directory containing an ONNX model and its tokenizer.
NETWORK_FOLDER = "sentiment_network"


def rule_scorer(spark: SparkSession, data_dir: str) -> scoring.RuleScorer:
    """Build a rule-based scorer from the lexicon in `data_dir`."""
    return scoring.RuleScorer(read_table(spark, data_dir, "valence_lexicon"))


def word_model(spark: SparkSession, data_dir: str, version: str) -> WordModel:
    """Load the given word model version from the weights in `data_dir`."""
    return WordModel(read_table(spark, data_dir, "model_weights"), version)


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_parallel(spark, data_dir, "silver_posts")


def enrich_sentiment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all silver posts, write them to an enriched layer, and return that layer."""
    path = allocate_scratch_dir(spark, "enriched")
    source_path = resolve_table_path(spark, data_dir, "silver_posts")
    enrich.enrich_layer(spark, source_path, path, rule_scorer(spark, data_dir))
    return read_layer_or_empty(spark, path, ENRICHED)


def enrich_new_posts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally score, write and return the silver posts not yet in `enriched_posts`."""
    path = allocate_scratch_dir(spark, "enriched")
    existing_posts = read_table(spark, data_dir, "enriched_posts")
    enrich.enrich_new_posts(
        _read_silver(spark, data_dir),
        path,
        rule_scorer(spark, data_dir),
        existing_posts,
    )
    new_posts = read_layer_or_empty(spark, path, ENRICHED)
    return new_posts.select("post_id", "event_date", "clean_content", "sentiment_score")


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver scores and polarity shares using idiom, emoji and special negation rules."""
    posts = _read_silver(spark, data_dir).select(
        "post_id", "event_date", "clean_content"
    )
    scorer = FullRuleScorer(
        read_table(spark, data_dir, "valence_lexicon"),
        idioms=read_optional_table(spark, data_dir, "idiom_valences"),
        emoji=read_optional_table(spark, data_dir, "emoji_valences"),
    )
    return scorer.polarity(posts, F.col("clean_content"), "sentiment_score")


def label_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each scored post as positive, neutral or negative."""
    label = sentiment_label(F.col("sentiment_score")).alias("sentiment_label")
    posts = read_table(spark, data_dir, "enriched_posts")
    return posts.select("post_id", "event_date", "sentiment_score", label)


def score_with_model_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score silver posts with the next word model, falling back to rules where it fails."""
    posts = _read_silver(spark, data_dir).select(
        "post_id", "event_date", "clean_content"
    )
    model = word_model(spark, data_dir, NEXT_MODEL)
    return serving.score_with_model(posts, model, rule_scorer(spark, data_dir))


def score_with_pretrained_model(
    spark: SparkSession, data_dir: str, model: serving.VersionedModel | None = None
) -> DataFrame:
    """Score silver posts with the given local or remote model and record the model version.

    Defaults to the ONNX model in `sentiment_network` if that directory exists, otherwise to the
    current stored word model. Falls back to the rule-based scorer for posts the model fails on.
    """
    model_dir = f"{data_dir}/{NETWORK_FOLDER}"
    if model is None and files.exists(spark, model_dir):
        model = build_onnx_model(spark, model_dir, NETWORK_FOLDER)
    model = model or word_model(spark, data_dir, CURRENT_MODEL)
    posts = _read_silver(spark, data_dir).select(
        "post_id", "event_date", "clean_content"
    )
    return serving.score_with_model(posts, model, rule_scorer(spark, data_dir))


def sentiment_ab_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score silver posts in a deterministic A/B split between the current and next word models."""
    model_a, model_b = (
        word_model(spark, data_dir, version) for version in (CURRENT_MODEL, NEXT_MODEL)
    )
    scored = serving.score_ab(
        _read_silver(spark, data_dir), model_a, model_b, NEXT_MODEL_PERCENT
    )
    return scored.select(
        "post_id", "event_date", "arm", "model_version", "sentiment_score"
    )


def model_version_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the label changes between the current and next word models."""
    current_model, next_model = (
        word_model(spark, data_dir, version) for version in (CURRENT_MODEL, NEXT_MODEL)
    )
    return serving.compare_model_versions(
        _read_silver(spark, data_dir), current_model, next_model
    )


def scorer_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based scorer's confusion matrix against human ratings."""
    human_labels = read_table(spark, data_dir, "sentiment_labels")
    return ratings.label_agreement(
        _read_silver(spark, data_dir), human_labels, rule_scorer(spark, data_dir)
    )


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule-based scorer's accuracy and error counts on rated posts per threshold."""
    human_labels = read_table(spark, data_dir, "sentiment_labels")
    return ratings.threshold_sweep(
        _read_silver(spark, data_dir), human_labels, rule_scorer(spark, data_dir)
    )


def lexicon_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent out-of-vocabulary words in posts with no lexicon coverage."""
    lexicon = read_table(spark, data_dir, "valence_lexicon")
    return scoring.lexicon_gaps(_read_silver(spark, data_dir), lexicon)
