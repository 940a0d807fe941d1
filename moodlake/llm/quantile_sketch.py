"""A mergeable quantile sketch, stored as a table of counts in logarithmic buckets.

Implements Masson, Rim and Lee, "DDSketch", VLDB 2019. Sketches merge by summing counts, so they
cover every row, are independent of partitioning, and can be persisted and updated incrementally.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

# Values up to this threshold fall into the lowest bucket, which represents zero.
MIN_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Sketch a non-negative column as a `count` per group and `bucket`, ignoring nulls."""
    scaled = F.greatest(F.col(value_col) / MIN_VALUE, F.lit(1.0))
    bucket = F.ceil(F.log(scaled) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial sketches into one sketch per group."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's `count` and the named quantiles, accurate to within `RELATIVE_ERROR`."""
    group_window = Window.partitionBy(*group_cols)
    bucket = F.col("bucket")
    bucket_value = (
        MIN_VALUE * F.pow(_BUCKET_GROWTH_FACTOR, bucket) * (1 - RELATIVE_ERROR)
    )
    cumulative_df = sketches.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy(bucket))
            / F.sum("count").over(group_window),
            "middle": F.when(bucket > 0, bucket_value).otherwise(0.0),
        }
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= probability, F.col("middle"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )
