"""Lookup joins that handle skewed join keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from moodlake.sources.scratch import materialize

Join = Callable[[DataFrame, DataFrame, str, str], DataFrame]

BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
HOT_KEYS = 10_000

# Maximum number of keys pushed down to the Parquet reader, which skips non-matching pages.
MAX_PUSHDOWN_KEYS = 1000


def fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast threshold."""
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Return an upper bound on the number of bytes a value occupies in a Spark row."""
    fixed_bytes = F.lit(16).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return fixed_bytes + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in kind),
            fixed_bytes,
        )
    if isinstance(kind, ArrayType | MapType | VariantType):
        raise ValueError(
            f"cannot measure a nested column of type {kind.simpleString()}"
        )
    return fixed_bytes


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's measured size fits. For joins without key skew."""
    return F.broadcast(table) if fits_broadcast(table) else table


def filter_by_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to rows whose `key` occurs in `batch`, which is read more than once."""
    keys = batch.select(key).dropna()
    if isinstance(keys.schema[key].dataType, StringType):
        key_values = [row[0] for row in keys.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            return table.filter(F.col(key).isin(sorted(set(key_values))))
    return table.join(broadcast_if_small(keys), key, "left_semi")


def choose_join(lookup: DataFrame) -> Join:
    """Choose a join strategy for this lookup table, reusable for any table that is no larger."""
    return _broadcast_join if fits_broadcast(lookup) else _skew_join


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a lookup table on `key`; `how` is inner, left, left_semi or left_anti.

    The lookup is broadcast if its measured size is small enough. Otherwise, rows with hot keys
    are broadcast-joined to their few lookup rows, and only the remaining, evenly distributed rows
    are shuffled. The lookup is read more than once, so materialize it if it is expensive.
    """
    return choose_join(lookup)(rows, lookup, key, how)


def _broadcast_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    return rows.join(F.broadcast(lookup), key, how)


def _skew_join(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    if rows.isStreaming:
        # A stream's keys cannot be counted in advance; AQE handles skew per micro-batch instead.
        return rows.join(lookup, key, how)
    key_counts = rows.groupBy(F.col(key).alias("hot_key")).count()
    top_keys = (
        key_counts.orderBy(F.desc("count"), "hot_key").limit(HOT_KEYS).select("hot_key")
    )
    hot_keys = F.broadcast(materialize(top_keys, "hot-keys"))
    is_hot = F.col(key).eqNullSafe(F.col("hot_key"))

    hot_lookup = materialize(lookup.join(hot_keys, is_hot, "left_semi"), "hot-lookup")
    hot_rows = rows.join(hot_keys, is_hot, "left_semi").join(
        broadcast_if_small(hot_lookup), key, how
    )
    other_rows = rows.join(hot_keys, is_hot, "left_anti").join(lookup, key, how)
    return hot_rows.unionByName(other_rows)
