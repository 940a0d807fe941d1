"""Approximate aggregates with bounded error, for when an exact result would shuffle every row."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodlake.functions.times import week_start
from moodlake.operators.marts import explode_tags

# Frequency sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def tag_authors(posts: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct authors per hashtag, both weekly and overall (null `week_start`).

    HyperLogLog sketches are exact and compact at low cardinality; at 14 bits, large counts have a
    standard error of 0.8%. The overall estimate merges the weekly sketches.
    """
    post_tags = explode_tags(posts.filter(F.col("author_id").isNotNull()))
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("author_id"), precision_bits)
    weekly = post_tags.groupBy(
        "tag_name", week_start(F.col("event_date")).alias("week")
    ).agg(sketch.alias("sketch"))
    periods = weekly.withColumn("week_start", F.explode(F.array("week", F.lit(None))))
    return periods.groupBy("tag_name", "week_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_authors")
    )


def sentiment_quantiles(posts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate daily p10, p50 and p90 scores with a relative rank error of at most `rank_error`."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        "sentiment_score", list(probabilities.values()), math.ceil(1 / rank_error)
    )
    return posts.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def frequent_tags(
    posts: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find all hashtags with at least `min_share` of tag uses, and none below `min_share - error`.

    Each task keeps one fixed-size frequency sketch, so the long tail of tags is never shuffled.
    With m counters, the sketch's error is at most 3.5 / m of all uses. It is sized for `error / 2`,
    and the cutoff is `min_share - error / 2`.
    """
    num_counters = math.ceil(2 * 3.5 / error)
    top_k = math.ceil(1 / (min_share - error))
    groups = explode_tags(posts).groupBy(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    )
    partial_sketches = groups.agg(
        F.expr(f"approx_top_k_accumulate(tag_name, {num_counters})").alias("sketch"),
        F.count("*").alias("uses"),
    )
    # Grouping by a constant gives no row, instead of an empty sketch, when there are no tags.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("uses").alias("total_uses"),
    )
    estimates = merged_sketch.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_uses"
    ).toDF("tag_name", "approx_uses", "total_uses")
    return estimates.filter(
        F.col("approx_uses") >= (min_share - error / 2) * F.col("total_uses")
    )
