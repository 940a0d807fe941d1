"""Bot detection from account behavior features."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.posts import engagement
from moodlake.functions.times import DAY, HOUR
from moodlake.models.features import log_count, post_features
from moodlake.operators.joins import join_lookup
from moodlake.operators.marts import mean_sentiment
from moodlake.sources.scratch import materialize

_CLIENT_BUCKETS = 32


def author_behaviour(posts: DataFrame) -> DataFrame:
    """Return one row per author with `declared_bot` and numeric behavior features.

    No feature uses the id, name or bot flag. All are built from means and counts, so map-side
    aggregation keeps very active accounts from skewing the shuffle.
    """
    client_bucket = F.pmod(F.xxhash64("application_name"), _CLIENT_BUCKETS)
    features = {
        **post_features(),
        "engagement": log_count(engagement()),
        "unlisted": F.col("visibility") != "public",
        **{
            f"client_{bucket}": F.col("client") == bucket
            for bucket in range(_CLIENT_BUCKETS)
        },
    }
    return (
        posts.filter(F.col("author_id").isNotNull())
        .withColumn("client", client_bucket)
        .groupBy("author_id")
        .agg(
            F.bool_or("is_bot").alias("declared_bot"),
            log_count(F.count("*")).alias("rows"),
            _periodicity_score(DAY).alias("daily_rhythm"),
            _periodicity_score(HOUR).alias("hourly_rhythm"),
            *(
                F.zeroifnull(F.avg(col.cast("double"))).alias(name)
                for name, col in features.items()
            ),
        )
    )


def _periodicity_score(period_seconds: int) -> Column:
    """Return 1 if all posts share the same phase of the period, and near 0 if evenly spread."""
    angle = F.pmod(F.unix_seconds("created_at"), period_seconds) * (
        math.tau / period_seconds
    )
    return F.zeroifnull(F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle))))


def predict_bot_probabilities(posts: DataFrame) -> DataFrame:
    """Predict each author's `bot_probability`, using self-declared bots as positive labels.

    A deterministic 25% of authors, selected by id hash, is held out as the `test` split.
    """
    features_df = materialize(author_behaviour(posts), "author-behaviour")
    feature_cols = features_df.drop("author_id", "declared_bot").columns
    is_test = F.substring(F.md5("author_id"), 1, 1) < "4"
    authors = features_df.withColumns(
        {
            "split": F.when(is_test, "test").otherwise("train"),
            "label": F.col("declared_bot").cast("double"),
        }
    )
    train_df = authors.filter(F.col("split") == "train")
    bot_rate = train_df.agg(F.avg("label")).first()[0] or 0.0
    if 0 < bot_rate < 1:
        stages = [
            VectorAssembler(inputCols=feature_cols, outputCol="features"),
            LogisticRegression(regParam=0.05, maxIter=20),
        ]
        authors = Pipeline(stages=stages).fit(train_df).transform(authors)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit(bot_rate)
    return authors.select(
        "author_id", "declared_bot", "split", probability.alias("bot_probability")
    )


def sentiment_by_account_kind(
    posts: DataFrame, authors: DataFrame, min_probability: float = 0.5
) -> DataFrame:
    """Return daily post counts and mean sentiment by `account_kind`, so bots can be excluded.

    `authors` is the output of `predict_bot_probabilities`. An account is a `declared_bot`, a
    `suspected_bot` or a `person`; posts without an author are `unknown`.
    """
    is_suspected = F.col("bot_probability") >= min_probability
    bot_kind = F.when(F.col("declared_bot"), "declared_bot").when(
        is_suspected, "suspected_bot"
    )
    bots = materialize(
        authors.select("author_id", bot_kind.alias("account_kind")).dropna(), "bots"
    )
    default_kind = F.when(F.isnull("author_id"), "unknown").otherwise("person")
    joined_df = join_lookup(posts, bots, "author_id", "left")
    classified_df = joined_df.withColumn(
        "account_kind", F.coalesce("account_kind", default_kind)
    )
    return mean_sentiment(classified_df, "event_date", "account_kind")


def roc_auc(authors: DataFrame) -> float | None:
    """Return the ROC AUC of `bot_probability`, or None if either class is missing."""
    labeled_df = authors.withColumn("label", F.col("declared_bot").cast("double"))
    if not 0 < (labeled_df.agg(F.avg("label")).first()[0] or 0) < 1:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="bot_probability").evaluate(
        labeled_df
    )
