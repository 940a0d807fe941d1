"""Incrementally maintained aggregates over distinct posts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodlake import schemas
from moodlake.functions.posts import is_negative, is_positive
from moodlake.operators.joins import filter_by_keys
from moodlake.operators.marts import explode_tags
from moodlake.session import run_concurrently
from moodlake.sources import appends, layers
from moodlake.sources.rewrites import recover_pending_rewrites, rewrite_partitions
from moodlake.sources.scratch import materialize, scratch_scope

_MAX_VALUE_COLUMNS = ("sentiment_score", "engagement")
_VALUE_SCHEMAS = {"ledger": schemas.LEDGER_ENTRY, "summary": schemas.RUNNING_TOTALS}


@dataclass(frozen=True)
class IncrementalAggregate:
    """A summary table under `root` that counts each post once per group, at its maximum score.

    Duplicates can arrive arbitrarily late, so a ledger table records each post's first occurrence
    in a group and every increase in its score or engagement. A load looks up its posts in the
    ledger, then appends new entries to the ledger and signed deltas to the summary. Loads are
    therefore idempotent, and write volume is proportional to the batch size. `read` sums the
    deltas at query time, and `compact`, run on a schedule, merges them in storage.

    The table is partitioned by date if `group` includes `event_date`. Supported `measures` are
    `posts`, `avg_sentiment`, `positive_posts`, `neutral_posts`, `negative_posts` and `engagement`.
    """

    root: str
    group: StructType
    measures: tuple[str, ...]

    def load(self, df: DataFrame) -> None:
        """Load a batch containing the grouping columns, `post_id` and the measures' inputs."""
        spark = df.sparkSession
        batch_count = self._finish_earlier_work(spark)
        aligned = df.unionByName(self._empty(spark, "ledger"), allowMissingColumns=True)
        with scratch_scope(spark):
            batch = materialize(
                self._peaks(aligned.withColumn("bucket", F.lit(0))), "batch"
            )
            if not (
                partitions := layers.collect_partition_values(batch, self._partition)
            ):
                return
            ledger = self._stored(spark, "ledger").filter(
                F.col(self._partition).isin(partitions)
            )
            updates = self._news(
                batch,
                filter_by_keys(ledger, batch, "post_id") if batch_count else ledger,
            )
            updates = materialize(updates, "news") if batch_count else updates
            outputs = {"ledger": updates.drop("old"), "summary": self._changes(updates)}

            def write_table(folder: str, name: str) -> None:
                sorted_df = self._arranged(outputs[name])
                layers.save(
                    sorted_df,
                    f"{folder}/{name}",
                    "append",
                    self._partition,
                    grouped=True,
                )

            def write_tables(folder: str) -> None:
                run_concurrently(
                    spark, [partial(write_table, folder, name) for name in outputs]
                )

            appends.add_files_idempotent(spark, self.root, batch_count, write_tables)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per group with its measures."""
        non_neutral_posts = F.col("positive_posts") + F.col("negative_posts")
        derived = {
            "avg_sentiment": F.try_divide("score_sum", "scored_posts"),
            "neutral_posts": F.col("scored_posts") - non_neutral_posts,
        }
        totals = self._totals(self._stored(spark, "summary"))
        return totals.withColumns(derived).select(*self.group.names, *self.measures)

    def compact(self, spark: SparkSession) -> None:
        """Compact appended partitions to one summary row per group and one ledger row per post."""
        self._finish_earlier_work(spark)
        for name, aggregate in {"ledger": self._peaks, "summary": self._totals}.items():
            path = f"{self.root}/{name}"
            if partitions := layers.list_appended_partitions(
                spark, path, self._partition
            ):
                compacted = aggregate(
                    self._stored(spark, name).filter(
                        F.col(self._partition).isin(partitions)
                    )
                )
                rewrite_partitions(
                    compacted, path, self._partition, partitions, self._arranged
                )

    def clear(self, spark: SparkSession) -> None:
        """Truncate the ledger and summary. If interrupted, rerun before the next load."""
        self._finish_earlier_work(spark)
        for name in _VALUE_SCHEMAS:
            layers.write_layer(
                self._empty(spark, name), f"{self.root}/{name}", self._partition
            )

    @property
    def _partition(self) -> str:
        return (
            layers.DATE_COLUMN if layers.DATE_COLUMN in self.group.names else "bucket"
        )

    @property
    def _key(self) -> StructType:
        bucket = schemas.BUCKET if self._partition == "bucket" else []
        return StructType([*self.group, *bucket])

    def _empty(self, spark: SparkSession, name: str) -> DataFrame:
        return layers.create_empty_df(
            spark, StructType([*self._key, *_VALUE_SCHEMAS[name]])
        )

    def _stored(self, spark: SparkSession, name: str) -> DataFrame:
        schema = StructType([*self._key, *_VALUE_SCHEMAS[name]])
        return layers.read_layer_or_empty(spark, f"{self.root}/{name}", schema)

    def _finish_earlier_work(self, spark: SparkSession) -> int:
        """Recover interrupted writes and return the number of batches loaded."""
        for name in _VALUE_SCHEMAS:
            recover_pending_rewrites(spark, f"{self.root}/{name}", self._partition)
        return appends.count_batches(spark, self.root)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance for writing; sort ledger rows by `post_id` so lookups can skip most pages."""
        sort_columns = [
            name for name in (self._partition, "post_id") if name in df.columns
        ]
        return layers.rebalance_for_write(df, self._partition).sortWithinPartitions(
            sort_columns
        )

    def _peaks(self, df: DataFrame) -> DataFrame:
        by_post = df.filter(F.col("post_id").isNotNull()).groupBy(
            *self._key.names, "post_id"
        )
        return by_post.agg(*(F.max(name).alias(name) for name in _MAX_VALUE_COLUMNS))

    def _totals(self, deltas: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in schemas.RUNNING_TOTALS.names]
        return deltas.groupBy(*self._key.names).agg(*sums)

    def _news(self, batch: DataFrame, ledger: DataFrame) -> DataFrame:
        """Return posts that are new to their group or exceed their previous maxima (`old`)."""
        key = F.struct(*self._key.names, "post_id").alias("key")
        old = F.col("old")
        existing = self._peaks(ledger).select(
            key, F.struct(*_MAX_VALUE_COLUMNS).alias("old")
        )
        max_values = {name: F.greatest(name, old[name]) for name in _MAX_VALUE_COLUMNS}
        entries = (
            batch.select("*", key).join(existing, "key", "left").withColumns(max_values)
        )
        return entries.filter(~old.eqNullSafe(F.struct(*_MAX_VALUE_COLUMNS))).drop(
            "key"
        )

    def _changes(self, updates: DataFrame) -> DataFrame:
        """Return per-group deltas: the posts' current contributions minus their previous ones."""

        def get_contributions(max_values: Column) -> dict[str, Column]:
            score = max_values["sentiment_score"]
            amounts = {
                "posts": max_values.isNotNull(),
                "scored_posts": score.isNotNull(),
                "score_sum": score,
                "positive_posts": is_positive(score),
                "negative_posts": is_negative(score),
                "engagement": max_values["engagement"],
            }
            fields = schemas.RUNNING_TOTALS
            return {
                f.name: F.zeroifnull(amounts[f.name].cast(f.dataType)) for f in fields
            }

        new = get_contributions(F.struct(*_MAX_VALUE_COLUMNS))
        old = get_contributions(F.col("old"))
        return self._totals(
            updates.withColumns({name: new[name] - old[name] for name in new})
        )


def tag_days_table(root: str) -> IncrementalAggregate:
    """Return the aggregate of distinct post count and mean score per date and hashtag."""
    return IncrementalAggregate(root, schemas.TAG_DAY, ("posts", "avg_sentiment"))


def load_tag_days(posts: DataFrame, root: str) -> None:
    """Load scored posts into the daily hashtag table, handling late and duplicate posts."""
    tag_days_table(root).load(explode_tags(posts))
