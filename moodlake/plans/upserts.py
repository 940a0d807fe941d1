"""Batch upserts into tables with one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake import schemas
from moodlake.operators.authors import SNAPSHOT_ORDER, get_latest_snapshots
from moodlake.operators.grouping import max_row_per_key
from moodlake.operators.joins import broadcast_if_small, filter_by_keys
from moodlake.sources import appends, files, layers
from moodlake.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from moodlake.sources.scratch import materialize, scratch_scope

AUTHOR_BUCKETS = 16

# Ordering used to deduplicate posts. Counters mostly increase, so the greatest is taken as latest.
_FACT_ORDER = (
    "favourites_count",
    "reblogs_count",
    "replies_count",
    "quotes_count",
    "event_date",
    "sentiment_score",
    "author_id",
)

_CHANGES_DIR = "_changes"
_MERGED_PREFIX = "_merged_"


@dataclass(frozen=True)
class KeyedTable:
    """A partitioned, merge-on-read Parquet table with one row per non-null `key`.

    With `newer_by`, an incoming row replaces a stored one only if it is strictly greater by those
    columns. Without it, the incoming row always replaces the stored one.

    `upsert` appends a versioned batch to a hidden change log. `read` applies the changes to the
    base table at query time, and `compact`, run on a schedule, merges them in. Until then, direct
    Parquet readers see only the base table. `merge` does both steps at once, for small tables.
    All three write operations are safe to retry after an interruption at any point.
    """

    path: str
    schema: StructType
    key: str
    partition_by: str = layers.DATE_COLUMN
    newer_by: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows (none before the first upsert), shuffling only changed keys."""
        base = self._base(spark)
        if not files.exists(spark, self._changes_path(spark)):
            return base
        changes = self._changes(spark)
        changed_keys = broadcast_if_small(changes.select(self.key))
        latest = self._winners(base.join(changed_keys, self.key, "left_semi"), changes)
        unchanged = base.join(changed_keys, self.key, "left_anti")
        return latest.select(*self.schema.names).unionByName(unchanged)

    def look_up(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given keys."""
        spark = keys.sparkSession
        self._finish_earlier_work(spark)
        latest = self._winners(self._base(spark), self._changes(spark), keys)
        return latest.select(*self.schema.names)

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch with unique keys, without reading or rewriting existing data.

        Returns the changed keys, marked `inserted` or `updated`. The table is scanned only if
        that result is evaluated.
        """
        spark = batch.sparkSession
        batch = batch.select(*self.schema.names)
        version = self._finish_earlier_work(spark) + 1
        if not layers.is_partitioned(spark, self.path, self.partition_by):
            batch_count = appends.count_batches(spark, self.path)
            appends.append_idempotent(batch, self.path, batch_count, self.partition_by)
            return self._base(spark).select(
                self.key, F.lit("inserted").alias("outcome")
            )

        versioned = batch.withColumn("version", F.lit(version)).sortWithinPartitions(
            self.key
        )
        appends.append_idempotent(
            versioned, self._changes_path(spark), version, partition_by=None
        )
        changes = self._changes(spark)
        keys = changes.filter(F.col("version") == version).select(self.key)
        latest = self._winners(
            self._base(spark).join(keys, self.key, "left_semi"), changes
        )
        outcome = F.when(F.col("versions") == 1, "inserted").otherwise("updated")
        return latest.filter(F.col("version") == version).select(
            self.key, outcome.alias("outcome")
        )

    def compact(self, spark: SparkSession) -> None:
        """Merge the change log into the base table, rewriting only the affected partitions."""
        if not self._finish_earlier_work(spark):
            return
        changes = self._changes(spark)
        generation = self._generation(spark)
        self._rewrite_with(changes)
        files.touch(spark, f"{self.path}/{_CHANGES_DIR}/{_MERGED_PREFIX}{generation}")

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch with unique keys so that direct Parquet readers see it immediately."""
        spark = batch.sparkSession
        self.compact(spark)
        if layers.is_partitioned(spark, self.path, self.partition_by):
            versioned = batch.select(*self.schema.names, F.lit(1).alias("version"))
            self._rewrite_with(materialize(versioned, "batch"))
        else:
            self.upsert(batch)

    def with_outcomes(self, changes: DataFrame) -> DataFrame:
        """Return the current rows with their upsert outcome: `inserted`, `updated` or `kept`."""
        current = self.read(changes.sparkSession)
        return current.join(changes, self.key, "left").fillna({"outcome": "kept"})

    def _base(self, spark: SparkSession) -> DataFrame:
        return layers.read_layer_or_empty(spark, self.path, self.schema)

    def _generation(self, spark: SparkSession) -> int:
        return files.count_glob_matches(
            spark, f"{self.path}/{_CHANGES_DIR}", f"{_MERGED_PREFIX}*"
        )

    def _changes_path(self, spark: SparkSession) -> str:
        """Return the current change log directory.

        Each compaction starts a new one. Earlier directories are never read and can be purged.
        """
        return f"{self.path}/{_CHANGES_DIR}/{self._generation(spark)}"

    def _changes(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*self.schema, *schemas.VERSION])
        return layers.read_layer_or_empty(spark, self._changes_path(spark), schema)

    def _finish_earlier_work(self, spark: SparkSession) -> int:
        """Recover interrupted writes and return the number of unmerged batches."""
        appends.recover_pending_appends(spark, self.path)
        recover_pending_rewrites(spark, self.path, self.partition_by)
        return appends.count_batches(spark, self._changes_path(spark))

    def _winners(
        self, base: DataFrame, changes: DataFrame, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return each key's latest row with its `version`, `versions` count and `old_partition`."""
        combined = base.withColumn("version", F.lit(0)).unionByName(changes)
        combined = (
            combined if keys is None else filter_by_keys(combined, keys, self.key)
        )
        version = F.col("version")
        ordering = F.struct(*self.newer_by, -version if self.newer_by else version)
        latest = combined.groupBy(self.key).agg(
            F.max_by(F.struct(*combined.columns), ordering).alias("row"),
            F.count("*").alias("versions"),
            F.max(F.when(version == 0, F.col(self.partition_by))).alias(
                "old_partition"
            ),
        )
        return latest.select("row.*", "versions", "old_partition")

    def _rewrite_with(self, changes: DataFrame) -> None:
        spark = changes.sparkSession
        base = self._base(spark)
        with scratch_scope(spark):
            updates = self._winners(base, changes, keys=changes).filter(
                F.col("version") > 0
            )
            updates = materialize(updates, "changes")
            if partitions := layers.collect_partition_values(
                updates, self.partition_by, "old_partition"
            ):
                existing = base.filter(F.col(self.partition_by).isin(partitions))
                changed_keys = broadcast_if_small(updates.select(self.key))
                unchanged = existing.join(changed_keys, self.key, "left_anti")
                merged = updates.select(*self.schema.names).unionByName(unchanged)
                rewrite_partitions(merged, self.path, self.partition_by, partitions)


def hash_bucket(key: str, num_buckets: int) -> Column:
    """Return a deterministic hash bucket for partitioning tables that have no natural date."""
    return F.pmod(F.xxhash64(key), num_buckets).cast("int")


def post_facts_table(path: str) -> KeyedTable:
    """Return the fact table with one row per post, partitioned by date."""
    return KeyedTable(path, schemas.POST_FACT, "post_id")


def upsert_post_facts(posts: DataFrame, path: str) -> DataFrame:
    """Upsert scored posts into the fact table, replacing existing rows even if the date changed."""
    facts = posts.filter(F.col("post_id").isNotNull()).select(*schemas.POST_FACT.names)
    return post_facts_table(path).upsert(max_row_per_key(facts, "post_id", _FACT_ORDER))


def authors_table(path: str) -> KeyedTable:
    """Return the dimension with one row per author; older profiles never overwrite newer ones."""
    return KeyedTable(
        path, schemas.AUTHOR_SNAPSHOT, "author_id", "bucket", SNAPSHOT_ORDER
    )


def upsert_authors(posts: DataFrame, path: str) -> DataFrame:
    """Upsert each author's latest profile from `posts` into the author dimension."""
    profiles = get_latest_snapshots(posts)
    bucket = hash_bucket("author_id", AUTHOR_BUCKETS)
    return authors_table(path).upsert(profiles.withColumn("bucket", bucket))
