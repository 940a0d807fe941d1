"""Gold-layer star schema (three dimensions, two fact tables) and the queries built on it."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.posts import engagement
from moodlake.functions.times import date_parts
from moodlake.operators.grouping import max_row_per_key, union_all
from moodlake.operators.joins import join_lookup, filter_by_keys
from moodlake.schemas import DIM_AUTHORS, FACT_POSTS, PROVENANCE

Star = Mapping[str, DataFrame]

DIMENSIONS = ("dim_authors", "dim_date", "dim_tags")
FACTS = ("fact_posts", "fact_post_tags")


def dim_authors(posts: DataFrame) -> DataFrame:
    """Return distinct profile snapshots. For one row per author, join `dim_authors_current`."""
    return (
        posts.filter(F.col("author_id").isNotNull())
        .select(*DIM_AUTHORS.names)
        .distinct()
    )


def dim_date(posts: DataFrame) -> DataFrame:
    """Return distinct post dates with year, month and day. Gaps are not filled."""
    dates = (
        posts.filter(F.col("event_date").isNotNull()).select("event_date").distinct()
    )
    return dates.select("event_date", *date_parts(F.col("event_date")))


def dim_tags(posts: DataFrame) -> DataFrame:
    """Return distinct hashtags without normalisation, including the null tag."""
    return posts.select(F.explode("tags").alias("tag_name")).distinct()


def fact_posts(posts: DataFrame) -> DataFrame:
    """Select the key, time, client, score and engagement columns, plus any scorer provenance."""
    provenance_cols = [name for name in PROVENANCE.names if name in posts.columns]
    return posts.select(*FACT_POSTS.names, *provenance_cols)


def fact_post_tags(posts: DataFrame) -> DataFrame:
    """Build the post-hashtag bridge table: one row per `tags` element, none for untagged posts."""
    return posts.select(
        "post_id", F.explode("tags").alias("tag_name"), "event_date", "sentiment_score"
    )


def star_tables(posts: DataFrame) -> Star:
    """Build all five tables, keyed by name. Unscored posts get the same schemas and null scores."""
    if "sentiment_score" not in posts.columns:
        posts = posts.withColumn("sentiment_score", F.lit(None).cast("double"))
    return {
        "dim_authors": dim_authors(posts),
        "dim_date": dim_date(posts),
        "dim_tags": dim_tags(posts),
        "fact_posts": fact_posts(posts),
        "fact_post_tags": fact_post_tags(posts),
    }


def find_new_dimension_rows(incoming: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the incoming rows missing from a stored dimension, using null-safe equality.

    The dimension is much larger than a batch, so only its rows whose hash matches an incoming row
    are shuffled and compared. If the author dimension is sorted by id, a small batch reads only
    the data pages containing its author ids.
    """
    if "author_id" in incoming.columns:
        dimension = filter_by_keys(dimension, incoming, "author_id")
    row_hash = F.xxhash64(*incoming.columns).alias("digest")
    existing = dimension.select("*", row_hash)
    incoming_hashes = incoming.select(row_hash)
    hash_matches = join_lookup(existing, incoming_hashes, "digest", "left_semi")
    return incoming.subtract(hash_matches.select(*incoming.columns))


def table_sizes(star: Star) -> DataFrame:
    """Return each table's `row_count` and, for fact tables, the number of unscored rows."""

    def count_rows(name: str) -> DataFrame:
        unscored = (
            F.count_if(F.isnull("sentiment_score")) if name in FACTS else F.lit(None)
        )
        return star[name].agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            unscored.cast("long").alias("unscored_rows"),
        )

    return union_all(count_rows(name) for name in star)


def gold_summary(star: Star) -> DataFrame:
    """Return the row counts of all five tables as a single row."""
    table_names = {
        "posts": "fact_posts",
        "authors": "dim_authors",
        "tag_rows": "fact_post_tags",
        "dates": "dim_date",
        "tags": "dim_tags",
    }
    rows = union_all(
        star[name].select(F.lit(name).alias("table")) for name in table_names.values()
    )
    return rows.agg(
        *(
            F.count_if(F.col("table") == name).alias(label)
            for label, name in table_names.items()
        )
    )


def daily_totals(star: Star) -> DataFrame:
    """Aggregate both fact tables by date: posts, authors, engagement, mean score and tag rows."""
    posts_by_date = star["fact_posts"].groupBy("event_date")
    totals = posts_by_date.agg(
        F.count("*").alias("posts"),
        F.count_distinct("author_id").alias("authors"),
        F.sum(engagement()).alias("engagement"),
        F.avg("sentiment_score").alias("avg_sentiment"),
    )
    return with_tag_row_count(totals, star["fact_post_tags"], "event_date")


def post_totals(star: Star) -> DataFrame:
    """Return each post with its engagement and tag row count. Expects one fact row per post."""
    posts = star["fact_posts"].select(
        "post_id",
        "author_id",
        "event_date",
        "sentiment_score",
        engagement().alias("engagement"),
    )
    return with_tag_row_count(posts, star["fact_post_tags"], "post_id")


def with_tag_row_count(df: DataFrame, post_tags: DataFrame, join_key: str) -> DataFrame:
    """Add `tag_rows`, the bridge row count per `join_key`. The key must be unique in `df`."""
    counts = post_tags.groupBy(join_key).agg(F.count("*").alias("tag_rows"))
    return df.join(counts, join_key, "left").fillna({"tag_rows": 0})


def star_join(facts: DataFrame, current_authors: DataFrame) -> DataFrame:
    """Add date parts and the author's current profile to each fact row.

    Date parts are derived from `event_date`, so no join to the date dimension is needed.
    """
    dated = facts.select("*", *date_parts(F.col("event_date")))
    profile_cols = [name for name in current_authors.columns if name != "author_id"]
    return join_lookup(dated, current_authors, "author_id", "left").select(
        *dated.columns, *profile_cols
    )


def posts_by_tag(facts: DataFrame, post_tags: DataFrame) -> DataFrame:
    """Return one row per hashtag and post, using the post's highest-engagement delivery."""
    fact_cols = ("engagement", "event_date", "sentiment_score", "author_id")
    valid_facts = facts.filter(F.col("post_id").isNotNull()).withColumn(
        "engagement", engagement()
    )
    deduplicated = max_row_per_key(
        valid_facts.select("post_id", *fact_cols), "post_id", fact_cols
    )
    tag_post_pairs = post_tags.select("tag_name", "post_id").dropna().distinct()
    return tag_post_pairs.join(deduplicated, "post_id").select(
        "tag_name", "post_id", *fact_cols
    )


@dataclass(frozen=True)
class PostFilter:
    """Dashboard filter matching dates in [start, end), any listed tag and any listed handle.

    Fields set to None are ignored.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    tags: Sequence[str] | None = None
    accounts: Sequence[str] | None = None

    def condition(self) -> Column:
        """Build the filter predicate. The date bounds enable partition pruning."""
        predicates = []
        if self.start is not None:
            predicates.append(F.col("event_date") >= F.lit(self.start))
        if self.end is not None:
            predicates.append(F.col("event_date") < F.lit(self.end))
        if self.tags is not None:
            predicates.append(
                F.arrays_overlap("tags", F.lit(list(self.tags)).cast("array<string>"))
            )
        if self.accounts is not None:
            predicates.append(F.col("author_acct").isin(list(self.accounts)))
        return reduce(and_, predicates, F.lit(True))


def slice_posts(posts: DataFrame, slices: Mapping[str, PostFilter]) -> DataFrame:
    """Return the rows matching each named filter, labelled with `slice_name`, in a single scan."""
    conditions = {name: post_filter.condition() for name, post_filter in slices.items()}
    slice_names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        posts.filter(reduce(or_, conditions.values()))
        .select(F.explode(slice_names).alias("slice_name"), "*")
        .filter(F.col("slice_name").isNotNull())
    )
