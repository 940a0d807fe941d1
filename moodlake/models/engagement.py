"""Regression model for predicting post engagement."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.posts import engagement
from moodlake.models.features import log_count, post_features
from moodlake.sources.scratch import materialize


def forecast_engagement(posts: DataFrame, test_from: dt.date) -> DataFrame:
    """Return each post's `actual` and `predicted` engagement, both as ln(1 + engagement).

    The model is trained on posts first seen before `test_from`. To avoid target leakage, no feature
    depends on any post's engagement, even through how deliveries are deduplicated. With so few
    features, ridge regression is solved exactly from the normal equations in a single pass.
    """
    features = post_features()
    features["followers_squared"] = F.pow(features["followers"], 2)
    features["bot"] = F.col("is_bot").cast("double")
    features["bot_followers"] = features["bot"] * features["followers"]
    split = F.when(F.min("event_date") >= F.lit(test_from), "test").otherwise("train")
    features_df = (
        posts.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            split.alias("split"),
            log_count(F.max(engagement())).alias("actual"),
            *(F.max(feature).alias(name) for name, feature in features.items()),
        )
    )
    examples = materialize(features_df, "post-features")
    train_df = examples.filter(F.col("split") == "train")
    min_label, max_label = train_df.agg(F.min("actual"), F.max("actual")).first()
    if min_label == max_label:
        scored_df = examples.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LinearRegression(labelCol="actual", solver="normal", regParam=1e-3),
        ]
        scored_df = Pipeline(stages=stages).fit(train_df).transform(examples)
    predicted = F.greatest("prediction", F.lit(0.0))
    return scored_df.select("post_id", "split", "actual", predicted.alias("predicted"))


def mean_absolute_error(forecast: DataFrame) -> float | None:
    """Return the mean absolute error of `predicted` against `actual`, or None for empty input."""
    return forecast.agg(F.avg(F.abs(F.col("predicted") - F.col("actual")))).first()[0]
