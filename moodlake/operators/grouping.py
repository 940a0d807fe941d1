"""Per-group row selection that avoids shuffling an entire group to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def max_row_per_key(
    df: DataFrame, key: Column | str, order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key; nulls sort lowest.

    Partial aggregation means each task shuffles only one row per key. All columns are shuffled,
    so select the ones you need first.
    """
    other_cols = [name for name in df.columns if name not in order_by]
    max_rows = df.groupBy(key).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("best")
    )
    return max_rows.select(*(F.col("best")[name].alias(name) for name in df.columns))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank` column.

    Spark applies the limit in each task before the shuffle, so large groups don't cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null if `fill_missing`."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)
