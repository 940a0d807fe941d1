"""Evaluation of scorers against ground truth from human ratings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.posts import sentiment_label
from moodlake.operators.joins import join_lookup
from moodlake.operators.marts import post_scores
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.sources.scratch import materialize

LABELS = ("negative", "neutral", "positive")

THRESHOLDS = tuple(step / 20 for step in range(1, 20))


def majority_verdicts(votes: DataFrame) -> DataFrame:
    """Return each post's most frequent verdict as `truth`, dropping ties and skipped-only posts."""
    vote_counts = votes.groupBy("post_id").agg(
        *(F.count_if(F.col("verdict") == label).alias(label) for label in LABELS)
    )
    majority_labels = [
        F.when(
            F.col(label) > F.greatest(*(other for other in LABELS if other != label)),
            label,
        )
        for label in LABELS
    ]
    return vote_counts.select(
        "post_id", F.coalesce(*majority_labels).alias("truth")
    ).dropna()


def rated_posts(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the deliveries of posts that have a majority verdict, added as `truth`."""
    return join_lookup(
        posts, materialize(majority_verdicts(votes), "verdicts"), "post_id"
    )


def label_agreement(posts: DataFrame, votes: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute a scorer's confusion matrix against the ratings, with recall and precision shares.

    Only rated posts are scored. Each post counts once, using its maximum score across deliveries.
    """
    scores = post_scores(enrich_posts(rated_posts(posts, votes), scorer), "truth")
    predicted = sentiment_label(F.col("sentiment_score")).alias("predicted")
    confusion_matrix = scores.groupBy("truth", predicted).agg(
        F.count("*").alias("posts")
    )
    return confusion_matrix.withColumns(
        {
            f"share_of_{axis}": F.col("posts")
            / F.sum("posts").over(Window.partitionBy(axis))
            for axis in ("truth", "predicted")
        }
    )


def threshold_sweep(
    posts: DataFrame,
    votes: DataFrame,
    scorer: Scorer,
    thresholds: Sequence[float] = THRESHOLDS,
) -> DataFrame:
    """Evaluate a scorer's labels against the ratings at each neutral-band threshold.

    A wider band gives fewer `false_complaints` and more `missed_complaints`. Posts are deduplicated
    as in `label_agreement` and pre-aggregated by score before being exploded across thresholds.
    """
    scores = post_scores(enrich_posts(rated_posts(posts, votes), scorer), "truth")
    score_counts = scores.groupBy("truth", "sentiment_score").count()
    by_threshold = score_counts.withColumn(
        "threshold", F.explode(F.lit(list(thresholds)))
    )
    truth = F.col("truth")
    predicted = sentiment_label(F.col("sentiment_score"), F.col("threshold"))

    def count_posts(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return by_threshold.groupBy("threshold").agg(
        F.sum("count").alias("posts"),
        (count_posts(predicted == truth) / F.sum("count")).alias("accuracy"),
        count_posts((predicted == "negative") & (truth != "negative")).alias(
            "false_complaints"
        ),
        count_posts((predicted != "negative") & (truth == "negative")).alias(
            "missed_complaints"
        ),
    )
