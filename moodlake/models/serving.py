"""Serving versioned models: fallbacks, A/B splits and version comparison.

Each model receives only the texts routed to it, with the others masked as null, so scoring takes
a single pass over the posts with no split, join or shuffle.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.posts import sentiment_label
from moodlake.operators.scoring import Scorer


class VersionedModel(Scorer, Protocol):
    """A scorer whose version is recorded with every score it produces."""

    version: str


def score_with_model(
    posts: DataFrame,
    model: VersionedModel,
    fallback: Scorer | None = None,
    fallback_name: str = "rules",
) -> DataFrame:
    """Add `sentiment_score`, `model_version` and `used_fallback` to every post.

    Rows on which the model fails go to the fallback scorer. Without one, their score and
    `model_version` are null, so a failure is never mistaken for a neutral post.
    """
    primary_df = model.score(posts, F.col("clean_content"), "_model")
    scored_df = _with_fallback(
        primary_df, F.lit(model.version), fallback, fallback_name
    )
    return scored_df.withColumn("used_fallback", F.isnull("_model")).drop("_model")


def _with_fallback(
    primary_df: DataFrame, version: Column, fallback: Scorer | None, fallback_name: str
) -> DataFrame:
    failed = F.isnull("_model")
    if fallback is None:
        fallback_df = primary_df.withColumn("_fallback", F.col("_model"))
    else:
        fallback_df = fallback.score(
            primary_df, F.when(failed, F.col("clean_content")), "_fallback"
        )
    return fallback_df.withColumns(
        {
            "sentiment_score": F.coalesce("_model", "_fallback"),
            "model_version": F.when(~failed, version).otherwise(
                fallback and fallback_name
            ),
        }
    ).drop("_fallback")


def traffic_bucket(post_id: Column) -> Column:
    """Hash the id to a bucket from 0 to 99 that is reproducible in any system."""
    return F.conv(F.substring(F.md5(post_id), 1, 8), 16, 10).cast("long") % 100


def score_ab(
    posts: DataFrame,
    model_a: VersionedModel,
    model_b: VersionedModel,
    percent_b: int,
    fallback: Scorer | None = None,
    fallback_name: str = "rules",
) -> DataFrame:
    """Score a deterministic `percent_b` percent of posts with `model_b`, the rest with `model_a`.

    All deliveries of a post share an `arm`; rows without an id go to arm a. A row on which its
    model fails keeps its arm and goes to the fallback scorer; without one it scores 0.
    """
    text = F.col("clean_content")
    is_arm_b = F.col("arm") == "b"
    arm = F.when(traffic_bucket(F.col("post_id")) < percent_b, "b").otherwise("a")
    scored_a_df = model_a.score(
        posts.withColumn("arm", arm), F.when(~is_arm_b, text), "_a"
    )
    scored_ab_df = model_b.score(scored_a_df, F.when(is_arm_b, text), "_b")
    score = F.coalesce("_a", "_b", F.lit(None if fallback else 0.0))
    version = F.when(is_arm_b, model_b.version).otherwise(model_a.version)
    scored_df = _with_fallback(
        scored_ab_df.withColumn("_model", score), version, fallback, fallback_name
    )
    return scored_df.drop("_a", "_b", "_model")


def compare_model_versions(
    posts: DataFrame, old_model: Scorer, new_model: Scorer
) -> DataFrame:
    """Count the rows for each label transition from `old_model` to `new_model`.

    Failures score 0. Scores are rounded to nine decimals so summation order can't flip a label.
    """
    text = F.col("clean_content")
    scored_df = new_model.score(
        old_model.score(posts.select(text), text, "old"), text, "new"
    )
    scores = scored_df.select(
        *(F.round(F.zeroifnull(col), 9).alias(col) for col in ("old", "new"))
    )
    transitions = scores.groupBy(
        sentiment_label(F.col("old")).alias("old_label"),
        sentiment_label(F.col("new")).alias("new_label"),
    ).agg(
        F.count("*").alias("row_count"),
        F.avg(F.col("new") - F.col("old")).alias("avg_shift"),
    )
    # The unpartitioned window is safe because there are at most nine rows.
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy())
    return transitions.select(
        "old_label", "new_label", "row_count", share.alias("share"), "avg_shift"
    )
