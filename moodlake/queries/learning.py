"""Queries that train and apply models on posts and ratings, logging test set metrics."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.models import bots, engagement, text_classifier, valences
from moodlake.sources.scratch import allocate_scratch_dir
from moodlake.sources.tables import read_table_parallel, read_table

log = logging.getLogger(__name__)

TEST_FROM = dt.date(2025, 1, 17)


def _filter_test_split(df: DataFrame) -> DataFrame:
    return df.filter(F.col("split") == "test")


def _read_training_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    labels_and_lexicon = (
        read_table(spark, data_dir, name)
        for name in ("sentiment_labels", "valence_lexicon")
    )
    return read_table_parallel(spark, data_dir, "silver_posts"), *labels_and_lexicon


def train_sentiment_classifier(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Train a classifier on human ratings, save it, and predict a label for each silver post."""
    posts = read_table(spark, data_dir, "silver_posts")
    human_labels = read_table(spark, data_dir, "sentiment_labels")
    models_path = allocate_scratch_dir(spark, "models")
    version = f"until-{test_from}"
    return text_classifier.train_and_label(
        posts, human_labels, test_from, models_path, version
    )


def learn_word_valences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit word weights to human ratings and flag the words already in the lexicon."""
    weights = valences.learn_valences(*_read_training_inputs(spark, data_dir))
    return weights.drop("standard_error")


def lexicon_with_slang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon extended with sentiment words learned from human ratings."""
    return valences.learn_slang(*_read_training_inputs(spark, data_dir))


def bot_account_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each author's bot probability using only behavioural features."""
    predictions = bots.predict_bot_probabilities(
        read_table(spark, data_dir, "enriched_posts")
    )
    log.info(
        "area under the ROC curve on test authors: %s",
        bots.roc_auc(_filter_test_split(predictions)),
    )
    return predictions


def sentiment_by_account_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily post counts and mean sentiment for humans, declared bots and suspected bots."""
    posts = read_table(spark, data_dir, "enriched_posts")
    return bots.sentiment_by_account_kind(posts, bots.predict_bot_probabilities(posts))


def engagement_forecast(
    spark: SparkSession, data_dir: str, test_from: dt.date = TEST_FROM
) -> DataFrame:
    """Return each post's actual and predicted engagement on a log scale."""
    posts = read_table(spark, data_dir, "enriched_posts")
    forecast = engagement.forecast_engagement(posts, test_from)
    mae = engagement.mean_absolute_error(_filter_test_split(forecast))
    log.info("mean absolute error on test posts: %s", mae)
    return forecast
