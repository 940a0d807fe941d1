"""CLI jobs, each a thin wrapper around `plans` or `streaming`."""

import datetime as dt
import hashlib
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from moodlake import queries, schemas
from moodlake.models import pretrained, text_classifier, valences
from moodlake.models.word_model import WordModel
from moodlake.operators import panels, quality, star
from moodlake.operators.full_rules import FullRuleScorer
from moodlake.operators.scoring import RuleScorer, Scorer
from moodlake.operators.silver import ENGLISH
from moodlake.plans import (
    backfill,
    enrich,
    erasure,
    incremental,
    live_marts,
    maintenance,
    quarantine,
    rollout,
    runs,
    upserts,
)
from moodlake.plans.current_posts import deliveries_table
from moodlake.plans.gold import (
    DataTestError,
    build_gold,
    register_posts_view,
    read_gold,
    refresh_marts,
    register_gold,
)
from moodlake.plans.lake import Lake
from moodlake.sources import files
from moodlake.sources.layers import read_layer, read_layer_stream
from moodlake.sources.lexicons import read_lexicon, build_starter_lexicon
from moodlake.sources.topics import Topic
from moodlake.streaming import dedupe, ingest, live, sessions

LAYER_SCHEMAS = {
    "bronze": schemas.BRONZE,
    "silver": schemas.SILVER,
    "enriched": schemas.ENRICHED,
}
SCORERS = {"core": RuleScorer, "full": FullRuleScorer}

# Compaction function for each kind of append-only table, called with its path.
COMPACTORS: dict[str, Callable[[SparkSession, str], None]] = {
    "facts": lambda spark, path: upserts.post_facts_table(path).compact(spark),
    "authors": lambda spark, path: upserts.authors_table(path).compact(spark),
    "deliveries": lambda spark, path: deliveries_table(Lake.under(path)).compact(spark),
    "tag-days": lambda spark, path: incremental.tag_days_table(path).compact(spark),
    "brands": lambda spark, path: live.get_brand_hours_table(path).compact(spark),
    "tags": lambda spark, path: live.get_tag_windows_table(path).compact(spark),
    "sessions": sessions.compact_sessions,
    "marts": live_marts.compact_marts,
}

JOBS: dict[str, Callable[..., None]] = {}


def _register_job(name: str) -> Callable:
    return lambda function: JOBS.setdefault(name, function)


def _load_lexicon(spark: SparkSession, lexicon: str) -> DataFrame:
    return (
        build_starter_lexicon(spark)
        if lexicon == "starter"
        else read_lexicon(spark, lexicon)
    )


def _build_scorer(spark: SparkSession, lexicon: str, rules: str) -> Scorer:
    return SCORERS[rules](_load_lexicon(spark, lexicon))


def _write_or_show(df: DataFrame, table: str | None, rows: int) -> None:
    """Write the DataFrame to a new Parquet table if `table` is set, else show its first rows."""
    if table:
        df.write.parquet(table)
    else:
        df.show(rows, truncate=False)


def _build_lake(root: str, **layer_paths: str | None) -> Lake:
    return Lake.under(
        root, **{name: path for name, path in layer_paths.items() if path}
    )


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public functions in `moodlake.queries` that return a DataFrame, keyed by name."""
    names = (
        module.name
        for module in pkgutil.iter_modules(queries.__path__, "moodlake.queries.")
    )
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and not name.startswith("_")
    }


@_register_job("publish")
def publish(
    spark: SparkSession,
    *,
    pages: str,
    topic: Topic,
    cursors: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Publish statuses from new timeline pages to the topic and save the poll cursors."""
    ingest.stream_pages(
        spark, pages, topic, cursors, checkpoint, interval
    ).awaitTermination()


@_register_job("bronze")
def land_records(
    spark: SparkSession,
    *,
    topic: Topic,
    bronze: str,
    checkpoint: str,
    interval: str | None = "0 seconds",
) -> None:
    """Ingest all records from the topic into bronze, continuously by default."""
    ingest.stream_bronze(
        topic.stream(spark), bronze, checkpoint, interval
    ).awaitTermination()


@_register_job("silver")
def refine_posts(
    spark: SparkSession,
    *,
    bronze: str,
    silver: str,
    checkpoint: str,
    interval: str | None = None,
    languages: Sequence[str] = ENGLISH,
) -> None:
    """Transform new bronze rows into silver posts."""
    ingest.stream_silver(
        spark, bronze, silver, checkpoint, interval, languages
    ).awaitTermination()


@_register_job("enrich")
def score_layer(
    spark: SparkSession,
    *,
    silver: str,
    enriched: str,
    lexicon: str,
    rules: str = "core",
) -> None:
    """Score all silver posts and overwrite the enriched layer."""
    row_count = enrich.enrich_layer(
        spark, silver, enriched, _build_scorer(spark, lexicon, rules)
    )
    print(f"{row_count} rows written")


@_register_job("enrich-new")
def score_new_posts(
    spark: SparkSession,
    *,
    silver: str,
    enriched: str,
    lexicon: str,
    rules: str = "core",
) -> None:
    """Score and append only the silver posts missing from the enriched layer."""
    posts = read_layer(spark, silver, schemas.SILVER)
    enrich.enrich_new_posts(posts, enriched, _build_scorer(spark, lexicon, rules))


@_register_job("enrich-stream")
def score_stream(
    spark: SparkSession,
    *,
    silver: str,
    enriched: str,
    checkpoint: str,
    lexicon: str,
    rules: str = "core",
    interval: str | None = None,
) -> None:
    """Score new silver files as a stream."""
    scorer = _build_scorer(spark, lexicon, rules)
    ingest.stream_enriched(
        spark, silver, enriched, checkpoint, scorer, interval
    ).awaitTermination()


@_register_job("enrich-onnx")
def score_with_network(
    spark: SparkSession,
    *,
    silver: str,
    enriched: str,
    model: str,
    version: str,
    lexicon: str | None = None,
    rules: str = "core",
) -> None:
    """Score all silver posts with an ONNX model, falling back to an optional lexicon on failure."""
    onnx_model = pretrained.build_onnx_model(spark, model, version)
    fallback = _build_scorer(spark, lexicon, rules) if lexicon else None
    enrich.enrich_with_model(spark, silver, enriched, onnx_model, fallback)


@_register_job("rollout")
def roll_out_versions(
    spark: SparkSession,
    *,
    silver: str,
    enriched: str,
    gold: str,
    weights: str,
    version: str,
    next_version: str,
    percent: int = 20,
    lexicon: str | None = None,
    rules: str = "core",
) -> None:
    """Score silver posts with an A/B split of word models, append idempotently and rebuild gold."""
    table = read_layer(spark, weights, schemas.MODEL_WEIGHT)
    rollout.roll_out(
        read_layer(spark, silver, schemas.SILVER),
        enriched,
        gold,
        hashlib.sha256(files.qualify_path(spark, silver).encode()).hexdigest(),
        a=WordModel(table, version),
        b=WordModel(table, next_version),
        percent_b=percent,
        fallback=_build_scorer(spark, lexicon, rules) if lexicon else None,
    )


@_register_job("gold")
def build_star(spark: SparkSession, *, posts: str, gold: str) -> None:
    """Rebuild the star schema from the enriched layer or from unscored silver posts."""
    build_gold(spark, posts, gold)
    star.gold_summary(read_gold(spark, gold)).show()


@_register_job("gold-stream")
def grow_star(
    spark: SparkSession,
    *,
    posts: str,
    gold: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Incrementally load new files from an append-only enriched layer into the star schema."""
    ingest.stream_gold(spark, posts, gold, checkpoint, interval).awaitTermination()


@_register_job("sql")
def run_sql(
    spark: SparkSession,
    *,
    statement: str,
    gold: str,
    posts: str | None = None,
    table: str | None = None,
    rows: int = 20,
) -> None:
    """Run SQL against the gold tables and, if posts are given, the v_silver_posts view."""
    register_gold(spark, gold)
    live_marts.register_marts(spark, gold)
    if posts:
        register_posts_view(spark, posts)
    _write_or_show(spark.sql(statement), table, rows)


@_register_job("marts")
def build_marts(spark: SparkSession, *, enriched: str, gold: str) -> None:
    """Rebuild and validate the hourly, daily, hashtag, account and volume dashboard marts."""
    refresh_marts(read_layer(spark, enriched, schemas.ENRICHED), gold).show()


@_register_job("load-marts")
def load_marts(spark: SparkSession, *, posts: str, gold: str) -> None:
    """Merge a batch of scored posts into the five dashboard marts and validate their keys."""
    live_marts.load_marts(read_layer(spark, posts, schemas.ENRICHED), gold)
    live_marts.validate_marts(spark, gold).groupBy("table_name").count().show()


@_register_job("dashboard")
def serve_dashboard(
    spark: SparkSession,
    *,
    gold: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    hashtags: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    table: str | None = None,
    rows: int = 20,
) -> None:
    """Report sentiment overall and by day, hashtag and account, with optional filters."""
    post_filter = star.PostFilter(start, end, hashtags, accounts)
    _write_or_show(
        panels.dashboard_panels(read_gold(spark, gold), post_filter), table, rows
    )


@_register_job("run")
def run_all_stages(
    spark: SparkSession,
    *,
    topic: Topic,
    lake: str,
    lexicon: str,
    rules: str = "core",
    pages: str | None = None,
    bronze: str | None = None,
    silver: str | None = None,
    enriched: str | None = None,
    gold: str | None = None,
    gold_mode: str = "rebuild",
    keep: str = "all",
) -> None:
    """Process new records from the topic through to gold, first publishing the pages if given."""
    layers = _build_lake(
        lake, bronze=bronze, silver=silver, enriched=enriched, gold=gold
    )
    scorer = _build_scorer(spark, lexicon, rules)
    run_options = {
        "rebuild_gold": gold_mode == "rebuild",
        "deduplicate": keep == "latest",
    }
    if pages:
        runs.run_from_timeline(spark, pages, topic, layers, scorer, **run_options)
    else:
        runs.run_from_topic(spark, topic, layers, scorer, **run_options)
    star.gold_summary(read_gold(spark, layers.gold)).show()


@_register_job("checked-run")
def run_with_tests(
    spark: SparkSession,
    *,
    bronze: str,
    lake: str,
    lexicon: str,
    rules: str = "core",
    enriched: str | None = None,
    gold: str | None = None,
    as_of: dt.datetime | None = None,
    max_age_seconds: float = 900,
) -> None:
    """Rebuild a deduplicated gold layer from bronze, raising an error if any data test fails."""
    outcomes = runs.checked_run(
        spark,
        _build_lake(lake, bronze=bronze, enriched=enriched, gold=gold),
        _build_scorer(spark, lexicon, rules),
        as_of or dt.datetime.now(dt.UTC),
        dt.timedelta(seconds=max_age_seconds),
    )
    failed_steps = [outcome.step for outcome in outcomes if not outcome.passed]
    if failed_steps:
        raise DataTestError(", ".join(failed_steps))


@_register_job("backfill")
def backfill_dates(
    spark: SparkSession,
    *,
    bronze: str,
    lake: str,
    first: dt.date,
    last: dt.date,
    lexicon: str,
    rules: str = "core",
    silver: str | None = None,
    enriched: str | None = None,
    gold: str | None = None,
) -> None:
    """Backfill a date range from bronze to gold, leaving all other dates unchanged."""
    backfill.backfill(
        read_layer(spark, bronze, schemas.BRONZE),
        _build_lake(lake, bronze=bronze, silver=silver, enriched=enriched, gold=gold),
        _build_scorer(spark, lexicon, rules),
        backfill.dates_between(first, last),
    )


@_register_job("upsert-facts")
def upsert_facts(spark: SparkSession, *, posts: str, table: str) -> None:
    """Upsert scored posts into a fact table with one row per post."""
    changes = upserts.upsert_post_facts(
        read_layer(spark, posts, schemas.ENRICHED), table
    )
    changes.groupBy("outcome").count().show()


@_register_job("upsert-authors")
def upsert_authors(spark: SparkSession, *, posts: str, table: str) -> None:
    """Upsert the posts' author profiles into a dimension table with one row per author."""
    changes = upserts.upsert_authors(read_layer(spark, posts, schemas.SILVER), table)
    changes.groupBy("outcome").count().show()


@_register_job("load-tag-days")
def load_tag_days(spark: SparkSession, *, posts: str, table: str) -> None:
    """Incrementally load scored posts into the daily hashtag sentiment table."""
    incremental.load_tag_days(read_layer(spark, posts, schemas.ENRICHED), table)


@_register_job("dedupe")
def drop_redeliveries(
    spark: SparkSession,
    *,
    bronze: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream bronze into a deduplicated table, keeping the first delivery of each post."""
    deliveries = read_layer_stream(
        spark, bronze, schemas.BRONZE, None, checkpoint=checkpoint
    )
    dedupe.stream_dedupe(deliveries, table, checkpoint, interval).awaitTermination()


@_register_job("live-sentiment")
def live_sentiment(
    spark: SparkSession,
    *,
    enriched: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update hourly sentiment aggregates from a stream of enriched posts."""
    posts = read_layer_stream(spark, enriched, schemas.ENRICHED, checkpoint=checkpoint)
    live.stream_sentiment_windows(posts, table, checkpoint, interval).awaitTermination()


@_register_job("live-brands")
def live_brands(
    spark: SparkSession,
    *,
    topic: Topic,
    brands: str,
    lexicon: str,
    table: str,
    checkpoint: str,
    rules: str = "core",
    interval: str | None = None,
) -> None:
    """Update hourly sentiment per brand by streaming directly from the topic."""
    terms = read_layer(spark, brands, schemas.BRAND_TERM)
    scorer = _build_scorer(spark, lexicon, rules)
    live.stream_brand_sentiment(
        topic.stream(spark), terms, scorer, table, checkpoint, interval
    ).awaitTermination()


@_register_job("live-tags")
def live_tags(
    spark: SparkSession,
    *,
    silver: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Update hashtag counts over sliding 24-hour windows from a stream of silver posts."""
    posts = read_layer_stream(spark, silver, schemas.SILVER, checkpoint=checkpoint)
    live.stream_tag_windows(posts, table, checkpoint, interval).awaitTermination()


@_register_job("live-sessions")
def live_sessions(
    spark: SparkSession,
    *,
    enriched: str,
    table: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Sessionize a stream of enriched posts by account."""
    posts = read_layer_stream(spark, enriched, schemas.ENRICHED, checkpoint=checkpoint)
    sessions.stream_sessions(posts, table, checkpoint, interval).awaitTermination()


@_register_job("quarantine")
def quarantine_records(spark: SparkSession, *, topic: Topic, table: str) -> None:
    """Route the topic's records to accepted and quarantined outputs."""
    quarantine.route_records(topic.read(spark), table)
    quarantine.read_quarantined(spark, table).groupBy("reason").count().show()


@_register_job("expire")
def expire(
    spark: SparkSession, *, path: str, days: int = 30, as_of: dt.datetime | None = None
) -> None:
    """Expire date partitions past the retention period and print the paths that can be purged."""
    cutoff_date = maintenance.retention_cutoff_date(
        as_of or dt.datetime.now(dt.UTC), days
    )
    for expired_dir in maintenance.expire_dates(spark, path, cutoff_date):
        print(f"{path}/{expired_dir}")


@_register_job("compact")
def compact(
    spark: SparkSession, *, layer: str, path: str, into: str | None = None
) -> None:
    """Compact the small files in each date partition of a layer."""
    maintenance.compact_layer(
        spark, path, LAYER_SCHEMAS[layer], into
    ).groupBy().sum().show()


@_register_job("fold")
def fold_changes(spark: SparkSession, *, kind: str, table: str) -> None:
    """Compact the changes appended to a table by incremental loads, to keep reads fast."""
    COMPACTORS[kind](spark, table)


@_register_job("erase")
def erase(
    spark: SparkSession,
    *,
    lake: str,
    accounts: Sequence[str],
    bronze: str | None = None,
    silver: str | None = None,
    enriched: str | None = None,
    gold: str | None = None,
) -> None:
    """Delete the accounts' posts and profiles from every layer and print row counts per table."""
    layers = _build_lake(
        lake, bronze=bronze, silver=silver, enriched=enriched, gold=gold
    )
    erasure.erase_accounts(spark, layers, accounts).groupBy("table_name").sum().show()


@_register_job("preview")
def preview(spark: SparkSession, *, layer: str, path: str, rows: int = 1) -> None:
    """Print a layer's columns and its latest rows without truncation."""
    df = read_layer(spark, path, LAYER_SCHEMAS[layer])
    print(quality.describe_columns(df))
    timestamp_col = "event_timestamp" if layer == "bronze" else "created_at"
    quality.preview_layer(df, rows, timestamp_col).show(
        rows, truncate=False, vertical=True
    )


@_register_job("train")
def train(
    spark: SparkSession,
    *,
    silver: str,
    votes: str,
    test_from: dt.date,
    models: str,
    version: str,
    table: str,
) -> None:
    """Train a classifier on human ratings, save it, and use it to label every post."""
    posts = read_layer(spark, silver, schemas.SILVER)
    ratings = read_layer(spark, votes, schemas.VOTE)
    labelled = text_classifier.train_and_label(
        posts, ratings, test_from, models, version
    )
    labelled.write.parquet(table)


@_register_job("learn-lexicon")
def learn_lexicon(
    spark: SparkSession, *, silver: str, votes: str, lexicon: str, table: str
) -> None:
    """Write a copy of the lexicon extended with sentiment words learned from human ratings."""
    posts = read_layer(spark, silver, schemas.SILVER)
    ratings = read_layer(spark, votes, schemas.VOTE)
    valences.learn_slang(posts, ratings, _load_lexicon(spark, lexicon)).write.parquet(
        table
    )


@_register_job("query")
def run_query(
    spark: SparkSession,
    *,
    name: str,
    data: str,
    as_of: dt.datetime | None = None,
    test_from: dt.date | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    hashtags: Sequence[str] | None = None,
    accounts: Sequence[str] | None = None,
    table: str | None = None,
    rows: int = 20,
) -> None:
    """Run a predefined query against a directory of tables or a lake."""
    query = discover_queries()[name]
    options = {"as_of": as_of or dt.datetime.now(dt.UTC), "test_from": test_from}
    if (
        post_filter := star.PostFilter(start, end, hashtags, accounts)
    ) != star.PostFilter():
        options["filters"] = {"chosen": post_filter}
    query_params = inspect.signature(query).parameters
    query_kwargs = {
        key: value for key, value in options.items() if value and key in query_params
    }
    _write_or_show(query(spark, data, **query_kwargs), table, rows)
