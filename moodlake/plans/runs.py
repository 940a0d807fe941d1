"""End-to-end pipeline entry points for a scheduler."""

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators import quality
from moodlake.operators.scoring import Scorer, enrich_posts
from moodlake.operators.silver import to_deduplicated_silver
from moodlake.plans.current_posts import is_deduplicated, mark_deduplicated
from moodlake.plans.gold import build_gold
from moodlake.plans.lake import Lake
from moodlake.sources import files, layers
from moodlake.sources.appends import count_batches
from moodlake.sources.tables import create_literal_df
from moodlake.sources.topics import Topic
from moodlake.streaming.ingest import (
    stream_bronze,
    stream_current_posts,
    stream_enriched,
    stream_gold,
    stream_pages,
    stream_silver,
)

log = logging.getLogger(__name__)


def run_from_topic(
    spark: SparkSession,
    topic: Topic,
    lake: Lake,
    scorer: Scorer,
    *,
    rebuild_gold: bool = True,
    deduplicate: bool = False,
) -> None:
    """Process all unread topic records through bronze, silver, scoring and gold.

    Each stage reads the previous stage's output and keeps a checkpoint, so records are processed
    exactly once across restarts and scheduled runs. With `rebuild_gold=False`, gold is also loaded
    incrementally, which is recommended for a long history.

    With `deduplicate`, enriched and gold hold only each post's latest delivery, and there is no
    separate silver layer. A lake's first run sets this mode permanently.
    """
    checkpoints = lake.checkpoints
    _ensure_dedup_mode(spark, lake, deduplicate)
    records = topic.stream(spark)
    stream_bronze(
        records, lake.bronze, f"{checkpoints}/bronze", rewritable=True
    ).awaitTermination()
    if deduplicate:
        stream_current_posts(
            spark, lake, f"{checkpoints}/current", scorer, with_gold=not rebuild_gold
        ).awaitTermination()
    else:
        stream_silver(
            spark, lake.bronze, lake.silver, f"{checkpoints}/silver"
        ).awaitTermination()
        stream_enriched(
            spark, lake.silver, lake.enriched, f"{checkpoints}/enriched", scorer
        ).awaitTermination()

    if not (rebuild_gold or deduplicate):
        stream_gold(
            spark, lake.enriched, lake.gold, f"{checkpoints}/gold"
        ).awaitTermination()
    elif rebuild_gold or not files.exists(spark, lake.gold):
        _rebuild_gold_if_stale(spark, lake)


def run_from_timeline(
    spark: SparkSession,
    pages_path: str,
    topic: Topic,
    lake: Lake,
    scorer: Scorer,
    **options: bool,
) -> None:
    """Publish the unread timeline pages to the topic, then call `run_from_topic`."""
    cursors_path = f"{lake.checkpoints}/cursors"
    checkpoint = f"{lake.checkpoints}/publish"
    stream_pages(spark, pages_path, topic, cursors_path, checkpoint).awaitTermination()
    run_from_topic(spark, topic, lake, scorer, **options)


def _ensure_dedup_mode(spark: SparkSession, lake: Lake, deduplicate: bool) -> None:
    if is_deduplicated(spark, lake):
        if not deduplicate:
            raise ValueError(
                "this lake keeps one row per post, so its runs must deduplicate"
            )
    elif deduplicate:
        if files.exists(spark, f"{lake.checkpoints}/enriched"):
            raise ValueError(
                "this lake keeps every delivery; deduplicate into another one"
            )
        mark_deduplicated(spark, lake)


def _rebuild_gold_if_stale(spark: SparkSession, lake: Lake) -> None:
    """Rebuild gold if it is incomplete or enriched has new batches or markers since its build."""
    state = f"{count_batches(spark, lake.enriched)}-{files.count_glob_matches(spark, lake.enriched, '_*')}"
    build_marker = f"{lake.checkpoints}/gold_builds/{state}"
    success_count = files.count_glob_matches(
        spark, lake.gold, f"{{{','.join(schemas.STAR_SCHEMAS)}}}/_SUCCESS"
    )
    if success_count < len(schemas.STAR_SCHEMAS) or not files.exists(
        spark, build_marker
    ):
        build_gold(spark, lake.enriched, lake.gold)
        files.touch(spark, build_marker)


@dataclass(frozen=True)
class Outcome:
    """The result of one pipeline stage or data test."""

    step: str
    passed: bool
    detail: str = ""


def log_alert(outcome: Outcome) -> None:
    """Log a failed outcome as an error. This is the default alert handler."""
    log.error("%s failed: %s", outcome.step, outcome.detail)


def checked_run(
    spark: SparkSession,
    lake: Lake,
    scorer: Scorer,
    as_of: dt.datetime,
    max_age: dt.timedelta,
    alert: Callable[[Outcome], None] = log_alert,
) -> list[Outcome]:
    """Rebuild enriched and gold from bronze with one row per post, then test the fact table.

    All outcomes are returned and appended to `lake.outcomes`, and failures are passed to `alert`.
    A failed test does not roll back the tables; a failed stage aborts the run with its exception.
    """
    outcomes: list[Outcome] = []
    step = "silver"
    try:
        _write_deduplicated(spark, lake, scorer)
        outcomes.append(Outcome(step, True))
        step = "gold"
        build_gold(spark, lake.enriched, lake.gold)
        outcomes.append(Outcome(step, True))
        step = "tests"
        facts = layers.read_layer(spark, f"{lake.gold}/fact_posts", schemas.FACT_POSTS)
        outcomes += [_test_unique_posts(facts), _test_freshness(facts, as_of, max_age)]
    except Exception as error:
        outcomes.append(Outcome(step, False, str(error)))
        raise
    finally:
        for outcome in outcomes:
            if not outcome.passed:
                alert(outcome)
        _record_outcomes(spark, outcomes, as_of, lake.outcomes)
    return outcomes


def _write_deduplicated(spark: SparkSession, lake: Lake, scorer: Scorer) -> None:
    layers.require_disjoint_paths(spark, lake.bronze, lake.enriched)
    _ensure_dedup_mode(spark, lake, deduplicate=True)
    bronze = layers.spread(
        layers.read_layer(spark, lake.bronze, schemas.BRONZE), lake.bronze
    )
    layers.write_layer(
        enrich_posts(to_deduplicated_silver(bronze), scorer), lake.enriched
    )


def _test_unique_posts(facts: DataFrame) -> Outcome:
    duplicate_count = quality.check_unique(facts, "post_id").count()
    return Outcome(
        "unique_post_id",
        duplicate_count == 0,
        f"{duplicate_count} ids occur more than once",
    )


def _test_freshness(
    facts: DataFrame, as_of: dt.datetime, max_age: dt.timedelta
) -> Outcome:
    freshness = quality.check_freshness(facts, "created_at", as_of, max_age).first()
    age = (
        "of unknown age"
        if freshness.age_seconds is None
        else f"{freshness.age_seconds:.0f} s old"
    )
    return Outcome("freshness", freshness.is_fresh, f"the newest post is {age}")


def _record_outcomes(
    spark: SparkSession, outcomes: list[Outcome], as_of: dt.datetime, path: str
) -> None:
    schema = "step: string, passed: boolean, detail: string"
    df = create_literal_df(spark, map(asdict, outcomes), schema).withColumn(
        "as_of", F.lit(as_of)
    )
    layers.append_to_layer(df, path, partition_by=None)
