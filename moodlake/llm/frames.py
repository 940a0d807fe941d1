"""DataFrame helpers shared by the corpus operators: document keys and intermediate tables.

A document's key is its `doc_id` together with a hash of its `text`. Rows with the same key are one
document and get the same result; rows that only share an id are different documents. Corpus order
is by `doc_id` with nulls last, then by the text hash.
"""

import json
from collections.abc import Callable, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake.functions.columns import with_pushdown_barrier
from moodlake.session import job_settings
from moodlake.sources.scratch import (
    delete_owned_dir,
    allocate_scratch_dir,
    scratch_scope,
)

DOCUMENT_KEY = ("doc_id", "text_hash")

_STEP_SPARK_CONF = {
    # Once a step's table is written, its shuffle files only waste executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def document_key_columns() -> list[Column]:
    """Return the `DOCUMENT_KEY` columns, derived from `doc_id` and `text`."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def corpus_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts rows with a `DOCUMENT_KEY` by corpus order, then `tiebreakers`."""
    return F.struct(F.isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY, *tiebreakers)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join per-document results to add or replace columns, preserving all other columns.

    `results` must have at most one row per `DOCUMENT_KEY`. `build_columns` receives that row as a
    struct, or null for an unmatched document. It may add a column named `unused_column_name(docs)`.
    """
    temp_name = unused_column_name(
        docs.withColumn(unused_column_name(docs), F.lit(None))
    )
    result, (doc_id, text_hash) = F.col(temp_name), document_key_columns()
    join_condition = result.doc_id.eqNullSafe(doc_id) & (result.text_hash == text_hash)
    joined = docs.join(
        results.select(F.struct("*").alias(temp_name)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(result))).drop(temp_name)


def rewrite_texts(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace `text` with the operator's output, keeping only the original columns."""
    passthrough = F.struct(docs.drop("text")["*"]).alias("own")
    rewritten = operator(docs.select("doc_id", "text", passthrough))
    rewritten = rewritten.select(
        "own", with_pushdown_barrier(F.col("text")).alias("text")
    )
    original = F.col("own")
    columns = [
        name if name == "text" else original[name].alias(name) for name in docs.columns
    ]
    return rewritten.select(columns)


def unused_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in docs.columns}
    return next(name for n in count() if (name := f"working_{n}") not in existing_names)


def join_on_skewed_keys(
    df: DataFrame, aggregated: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate grouped by the same, possibly skewed, join keys.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly
    from a shuffle. Adding the keys' hash to the join keys forces a reshuffle of the aggregate.
    """
    hashed = [side.withColumn("key_hash", F.hash(*keys)) for side in (df, aggregated)]
    return hashed[0].join(hashed[1], [*keys, "key_hash"], how).drop("key_hash")


def nested_literal(value: object, data_type: str) -> Column:
    """Build a large nested literal, sent to the JVM as one JSON string and constant-folded."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the DataFrame's schema with the fields from a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(fields_ddl)])


def total_text_bytes(df: DataFrame, column: str) -> int:
    """Return the total size in bytes of a string or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


class Steps:
    """The intermediate tables of one operator, in the shared folder `spark.checkpoint.dir`.

    Each cuts the lineage, so a lost executor costs one step at most. They are discarded when the
    `with` block ends, apart from those that the operator's lazy result reads.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *_) -> None:
        self.release(*(table for table, _ in self._folders))

    def table(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise a DataFrame for use inside the `with` block."""
        return self.stage(lambda: df, label)

    def stage(self, operator: Callable[[], DataFrame], label: str) -> DataFrame:
        """Materialise an operator's output like `table`, then delete its intermediate tables."""
        path = allocate_scratch_dir(self._spark, label)
        with scratch_scope(self._spark), job_settings(self._spark, _STEP_SPARK_CONF):
            df = operator()
            df.write.parquet(path, compression="zstd")
        table = self._spark.read.schema(df.schema).parquet(path)
        self._folders.append((table, path))
        return table

    def result(self, df: DataFrame, label: str) -> DataFrame:
        """Materialise a DataFrame as a table that lasts until the `scratch_scope` exits."""
        table = self.table(df, label)
        self._folders.pop()
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables early. DataFrames that this object did not write are ignored."""
        released_ids = {id(table) for table in tables}
        for table, path in self._folders:
            if id(table) in released_ids:
                delete_owned_dir(self._spark, path)
        self._folders = [
            entry for entry in self._folders if id(entry[0]) not in released_ids
        ]
