"""Helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it.

    Spark would otherwise re-evaluate the expression for every reference, and for every element
    inside a `transform` or `aggregate` lambda.
    """
    # Aggregating an empty array passes the initial value to `finish` without allocating an array.
    empty_array = F.array().cast("array<int>")
    return F.aggregate(empty_array, value, lambda acc, _: acc, lambda acc: func(acc))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap `value` in a generator so downstream filters read it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the column's full expression at every
    reference. Predicates on a generator's output cannot be pushed down this way.
    """
    return F.explode(F.array(value))
