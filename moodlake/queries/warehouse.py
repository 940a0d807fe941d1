"""Star schema tables and views, and the pipelines that build and update them."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.operators import authors, panels, star
from moodlake.operators.grouping import union_all
from moodlake.operators.scoring import enrich_posts
from moodlake.operators.star import PostFilter
from moodlake.plans import gold, runs, upserts
from moodlake.plans.lake import Lake
from moodlake.queries.checks import AS_OF, MAX_AGE
from moodlake.queries.scores import rule_scorer
from moodlake.sources.scratch import materialize, allocate_scratch_dir
from moodlake.sources.tables import resolve_table_path, read_table_parallel, read_table
from moodlake.sources.topics import FolderTopic

SAVED_SLICES = {
    "period": PostFilter(dt.date(2025, 1, 6), dt.date(2025, 1, 13)),
    "hashtags": PostFilter(
        dt.date(2025, 1, 1), dt.date(2025, 1, 20), tags=("tech", "software", "outage")
    ),
    "account": PostFilter(tags=("news", "local"), accounts=("wirespool", "velmora")),
}

SAVED_REQUESTS = {
    "everything": PostFilter(),
    "incident": PostFilter(
        dt.date(2025, 1, 3), dt.date(2025, 1, 10), tags=("outage", "tech")
    ),
    "watchlist": PostFilter(dt.date(2025, 1, 1), accounts=("wirespool", "norbelka")),
}


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "enriched_posts")


def dim_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct author profile snapshots."""
    return star.dim_authors(_read_posts(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct post dates with their year, month and day."""
    return star.dim_date(_read_posts(spark, data_dir))


def dim_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct hashtags."""
    return star.dim_tags(_read_posts(spark, data_dir))


def fact_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per delivery with its keys, timestamp, client, score and engagement."""
    return star.fact_posts(_read_posts(spark, data_dir))


def fact_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between posts and hashtags."""
    return star.fact_post_tags(_read_posts(spark, data_dir))


def dim_authors_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest profile for each author."""
    return authors.dim_authors_current(_read_posts(spark, data_dir))


def dim_authors_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each author's handle, name and bot flag."""
    return authors.dim_authors_history(_read_posts(spark, data_dir))


def star_join_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize each fact row with date attributes and the author's current profile."""
    posts_df = _read_posts(spark, data_dir)
    profiles_df = authors.dim_authors_current(posts_df).select(
        "author_id", "author_acct", "author_name", "author_followers_count", "is_bot"
    )
    facts_df = star.fact_posts(posts_df).select(
        "post_id", "author_id", "event_date", "sentiment_score"
    )
    return star.star_join(facts_df, materialize(profiles_df, "current-authors"))


def posts_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per post and hashtag, joined to the post's facts."""
    posts_df = _read_posts(spark, data_dir)
    return star.posts_by_tag(star.fact_posts(posts_df), star.fact_post_tags(posts_df))


def slice_posts(
    spark: SparkSession, data_dir: str, filters: Mapping[str, PostFilter] = SAVED_SLICES
) -> DataFrame:
    """Return the posts matching each named dashboard filter (`SAVED_SLICES` by default)."""
    return star.slice_posts(_read_posts(spark, data_dir), filters).select(
        "slice_name",
        "post_id",
        "author_id",
        "event_date",
        "created_at",
        "sentiment_score",
    )


def _build_star(spark: SparkSession, data_dir: str, source_table: str) -> star.Star:
    path = allocate_scratch_dir(spark, "gold")
    gold.build_gold(spark, resolve_table_path(spark, data_dir, source_table), path)
    return gold.read_gold(spark, path)


def gold_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables from the enriched layer and return their row counts in one row."""
    return star.gold_summary(_build_star(spark, data_dir, "enriched_posts"))


def dashboard_panels(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, PostFilter] = SAVED_REQUESTS,
) -> DataFrame:
    """Write the star tables and compute each filter's dashboard panels using only those tables."""
    tables = _build_star(spark, data_dir, "enriched_posts")
    return union_all(
        panels.dashboard_panels(tables, post_filter).select(
            F.lit(name).alias("request"), "*"
        )
        for name, post_filter in filters.items()
    )


def gold_build_unscored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five star tables directly from silver and return their row counts."""
    return star.table_sizes(_build_star(spark, data_dir, "silver_posts"))


def records_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the broker records through all layers and aggregate the resulting facts by date."""
    lake = Lake.under(allocate_scratch_dir(spark, "lake"))
    topic = FolderTopic(resolve_table_path(spark, data_dir, "topic_records"))
    runs.run_from_topic(spark, topic, lake, rule_scorer(spark, data_dir))
    return star.daily_totals(gold.read_gold(spark, lake.gold))


def timeline_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay timeline pages through all five stages and aggregate the resulting facts by date."""
    root = allocate_scratch_dir(spark, "lake")
    lake = Lake.under(root)
    topic = FolderTopic(f"{root}/topic")
    pages_path = resolve_table_path(spark, data_dir, "timeline_pages")
    runs.run_from_timeline(spark, pages_path, topic, lake, rule_scorer(spark, data_dir))
    return star.daily_totals(gold.read_gold(spark, lake.gold))


def checked_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate a deduplicated gold layer from bronze, and return its posts."""
    bronze_path = resolve_table_path(spark, data_dir, "bronze_posts")
    lake = Lake.under(allocate_scratch_dir(spark, "lake"), bronze=bronze_path)
    runs.checked_run(spark, lake, rule_scorer(spark, data_dir), AS_OF, MAX_AGE)
    return star.post_totals(gold.read_gold(spark, lake.gold))


def fact_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical facts, upsert newly scored silver posts, and return each row's outcome."""
    path = allocate_scratch_dir(spark, "post-facts")
    upserts.upsert_post_facts(_read_posts(spark, data_dir), path)
    batch_df = enrich_posts(
        read_table_parallel(spark, data_dir, "silver_posts"),
        rule_scorer(spark, data_dir),
    )
    changes = upserts.upsert_post_facts(batch_df, path)
    return upserts.post_facts_table(path).with_outcomes(changes)


def dim_authors_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load historical authors, upsert profiles from silver, and return each row's outcome."""
    path = allocate_scratch_dir(spark, "authors")
    upserts.upsert_authors(_read_posts(spark, data_dir), path)
    changes = upserts.upsert_authors(read_table(spark, data_dir, "silver_posts"), path)
    return (
        upserts.authors_table(path)
        .with_outcomes(changes)
        .drop("last_post_id", "bucket")
    )
