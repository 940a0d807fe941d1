"""Tests for streaming queries across micro-batches, restarts and replays."""

from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.operators.bronze import DELIVERY_ORDER, arrival_delays
from moodlake.operators.scoring import RuleScorer, enrich_posts
from moodlake.operators.silver import to_silver
from moodlake.operators.star import star_tables
from moodlake.operators.vocabulary import MAX_INLINE_WORDS
from moodlake.plans import gold, incremental, maintenance
from moodlake.queries import streams_sql
from moodlake.queries.scores import rule_scorer
from moodlake.sources import layers
from moodlake.sources.tables import read_table
from moodlake.streaming import audit, dedupe, ingest, live, sessions
from tests import builders as make
from tests.builders import at, day, make_post, make_record, status
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_file_mtimes,
    collect_rows,
)


@dataclass
class StreamHarness:
    """Manages the source, sink and checkpoint directories of a stream under test."""

    root: Path

    def __post_init__(self) -> None:
        self.source, self.table = f"{self.root}/source", f"{self.root}/table"
        self.checkpoint = f"{self.root}/checkpoint"

    def stream(self, spark, schema):
        return layers.read_layer_stream(spark, self.source, schema, files_per_batch=1)

    def feed(self, start_query, *batches) -> None:
        """Append each batch and restart the stream, then replay the last micro-batch once."""
        for batch in batches:
            make.append_file(batch, self.source)
            start_query().awaitTermination()
        self.forget_last_commit()
        start_query().awaitTermination()

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash just after the sink write."""
        commits_dir = Path(self.checkpoint, "commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def bench(tmp_path):
    return StreamHarness(tmp_path)


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def split_into_random_batches(df, num_batches: int = 3) -> list:
    """Split rows by hash, ignoring time order and spreading a post's deliveries across batches."""
    bucket = F.pmod(F.xxhash64(*df.columns), num_batches)
    return [df.filter(bucket == index) for index in range(num_batches)]


def test_bronze_ingests_exactly_once_and_partitions_late_records_by_event_date(
    spark, bench
):
    def start_query():
        records = bench.stream(spark, schemas.RECORD)
        return ingest.stream_bronze(records, bench.table, bench.checkpoint)

    def read_bronze():
        return layers.read_layer(spark, bench.table, schemas.BRONZE)

    bench.feed(
        start_query,
        make.records(spark, [make_record(0, status("1")), make_record(1, None)]),
    )
    first_run = read_bronze()
    first_files = get_data_file_mtimes(bench.table)
    bench.feed(
        start_query, make.records(spark, [make_record(2, status("late"), at(31, 10))])
    )

    assert first_files.items() <= get_data_file_mtimes(bench.table).items()
    assert_rows_equal(
        arrival_delays(read_bronze()),
        [
            (day(1), day(2), 1, 50_400.0),
            (day(2), day(2), 1, 0.0),
            (day(1), day(31), 1, 2_592_000.0),
        ],
    )
    assert_rows_equal(
        audit.count_rows_by_run([first_run, read_bronze(), read_bronze()]),
        [(1, day(1), 1, 1), (1, day(2), 1, 1), (2, day(1), 1, 2)],
    )


def test_bronze_readers_ignore_uncommitted_files(spark, bench):
    make.append_file(make.records(spark, [make_record(0, status("1"))]), bench.source)
    records = bench.stream(spark, schemas.RECORD)
    ingest.stream_bronze(records, bench.table, bench.checkpoint).awaitTermination()
    committed_file = Path(bench.table, *get_data_file_mtimes(bench.table))
    committed_file.with_name("part-uncommitted.parquet").write_bytes(
        committed_file.read_bytes()
    )
    assert layers.read_layer(spark, bench.table, schemas.BRONZE).count() == 1


def test_downstream_query_reads_rows_exactly_once_after_partial_batch_write(
    spark, bench, scorer, crash_in_next_append
):
    enriched_path = f"{bench.root}/enriched"

    def run_silver_stream() -> None:
        ingest.stream_silver(
            spark, bench.source, bench.table, bench.checkpoint
        ).awaitTermination()

    def run_enriched_stream() -> list[tuple]:
        query = ingest.stream_enriched(
            spark, bench.table, enriched_path, f"{enriched_path}-state", scorer
        )
        query.awaitTermination()
        return collect_rows(spark.read.parquet(enriched_path), "post_id")

    records = [
        make_record(n, status(str(n), created_at=at(n).isoformat())) for n in (1, 2)
    ]
    make.append_file(make.bronze(spark, records), bench.source)
    with crash_in_next_append():
        run_silver_stream()
    assert run_enriched_stream() == [("1",)]
    with pytest.raises(ValueError, match="half added"):
        layers.require_rewritable(spark, bench.table)
    run_silver_stream()
    with pytest.raises(ValueError, match="catch up"):
        layers.require_rewritable(spark, bench.table)
    assert run_enriched_stream() == [("1",), ("2",)]
    layers.require_rewritable(spark, bench.table)


def test_streaming_scores_match_batch_scores_for_lexicon_too_large_to_inline(
    spark, bench, lexicon
):
    filler = spark.range(MAX_INLINE_WORDS).selectExpr(
        "concat('word', id)", "'word'", "1.0D"
    )
    scorer = RuleScorer(lexicon.union(filler))
    texts = ("not good", "word99999", "")
    posts = make.silver(spark, [make_post("1", clean_content=text) for text in texts])
    make.append_file(posts, bench.source)
    query = ingest.stream_enriched(
        spark, bench.source, bench.table, bench.checkpoint, scorer
    )
    query.awaitTermination()
    scores = spark.read.parquet(bench.table).select("sentiment_score")
    assert_rows_equal(scores, [(-0.357,), (0.25,), (0.0,)])


@pytest.mark.parametrize("job", ["gold", "sessions", "dedupe", "windows"])
def test_new_checkpoint_on_existing_table_is_rejected_before_writing(spark, bench, job):
    def start_query(checkpoint: str):
        if job == "gold":
            return ingest.stream_gold(spark, bench.source, bench.table, checkpoint)
        enriched_jobs = {
            "sessions": sessions.stream_sessions,
            "windows": live.stream_sentiment_windows,
        }
        source_df = bench.stream(
            spark, schemas.ENRICHED if job in enriched_jobs else schemas.BRONZE
        )
        return enriched_jobs.get(job, dedupe.stream_dedupe)(
            source_df, bench.table, checkpoint
        )

    bronze = make.bronze(spark, [make_record(0, status("1"))])
    posts = make.enriched(spark, [make_post("1")])
    make.append_file(bronze if job == "dedupe" else posts, bench.source)
    start_query(bench.checkpoint).awaitTermination()
    mtimes_before = get_data_file_mtimes(bench.table)
    with pytest.raises(ValueError, match="another checkpoint"):
        start_query(f"{bench.root}/new-checkpoint")
    assert (
        mtimes_before
        and get_data_file_mtimes(bench.table) == mtimes_before
        and not spark.streams.active
    )


def test_live_tables_handle_timestamps_outside_python_datetime_range(
    spark, tmp_path, scorer
):
    boundary_times = [
        "0001-01-01T00:00:00+01:00",
        "0001-01-01T00:00:00Z",
        "9999-12-31T23:30:00-01:00",
    ]
    topic_path = f"{tmp_path}/topic"
    posts_path = f"{tmp_path}/posts"
    terms = make.table(spark, schemas.BRAND_TERM, [("A", "acme")])

    def get_stream_paths(name: str) -> tuple[str, str]:
        return f"{tmp_path}/{name}", f"{tmp_path}/{name}-checkpoint"

    for batch_id, times in enumerate(
        [[at(1).isoformat(), boundary_times[0]], boundary_times]
    ):
        fields = {"content": "acme", "tags": [{"name": "a"}]}
        batch_records = [
            make_record(0, status(f"{batch_id}{time}", created_at=time, **fields))
            for time in times
        ]
        posts = enrich_posts(to_silver(make.bronze(spark, batch_records)), scorer)
        make.append_file(make.records(spark, batch_records), topic_path)
        make.append_file(posts, posts_path)
        scored_posts = layers.read_layer_stream(spark, posts_path, schemas.ENRICHED)
        records = layers.read_layer_stream(spark, topic_path, schemas.RECORD)
        queries = [
            live.stream_brand_sentiment(
                records, terms, scorer, *get_stream_paths("brands")
            ),
            live.stream_sentiment_windows(scored_posts, *get_stream_paths("hours")),
            live.stream_tag_windows(scored_posts, *get_stream_paths("tags")),
            sessions.stream_sessions(scored_posts, *get_stream_paths("sessions")),
        ]
        incremental.load_tag_days(posts, f"{tmp_path}/days")
        for query in queries:
            query.awaitTermination()

    tag_days = incremental.tag_days_table(f"{tmp_path}/days")
    tag_days.compact(spark)
    assert collect_rows(tag_days.read(spark), F.year("event_date"), "posts") == sorted(
        [(0, 2), (1, 1), (2025, 1), (10_000, 1)], key=repr
    )
    totals = [
        live.read_brand_sentiment(spark, f"{tmp_path}/brands").agg(F.sum("posts")),
        live.read_sentiment_windows(spark, f"{tmp_path}/hours").agg(F.sum("row_count")),
        live.read_trending_tags(spark, f"{tmp_path}/tags").agg(F.sum("posts") / 4),
        sessions.read_sessions(spark, f"{tmp_path}/sessions").agg(F.sum("row_count")),
    ]
    assert [total.first()[0] for total in totals] == [5] * 4


def test_stream_with_trigger_interval_stays_active(spark, bench):
    make.append_file(make.records(spark, [make_record(0, status("1"))]), bench.source)
    records = bench.stream(spark, schemas.RECORD)
    query = ingest.stream_bronze(records, bench.table, bench.checkpoint, "0 seconds")
    try:
        query.processAllAvailable()
        make.append_file(
            make.records(spark, [make_record(1, status("2"))]), bench.source
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    ingest.stream_bronze(records, bench.table, bench.checkpoint).awaitTermination()
    assert layers.read_layer(spark, bench.table, schemas.BRONZE).count() == 2


def test_later_batch_appends_to_existing_enriched_partition(spark, bench, scorer):
    bench.feed(
        lambda: ingest.stream_enriched(
            spark, bench.source, bench.table, bench.checkpoint, scorer
        ),
        make.silver(spark, [make_post("1", clean_content="good")]),
        make.silver(
            spark,
            [
                make_post("1", clean_content="good"),
                make_post(None, clean_content="bad"),
            ],
        ),
    )
    scores = spark.read.parquet(bench.table).select("post_id", "sentiment_score")
    assert_rows_equal(scores, [("1", 0.4588), ("1", 0.4588), (None, -0.4588)])


def test_incremental_star_schema_matches_full_build(spark, bench, sample):
    posts = read_table(spark, sample, "enriched_posts")
    bench.feed(
        lambda: ingest.stream_gold(spark, bench.source, bench.table, bench.checkpoint),
        *split_into_random_batches(posts, 2),
    )
    incremental_tables = gold.read_gold(spark, bench.table)
    for name, expected_df in star_tables(posts).items():
        assert collect_rows(incremental_tables[name]) == collect_rows(expected_df)


def test_stream_rejects_appending_to_batch_built_star_schema(spark, bench):
    make.append_file(make.enriched(spark, [make_post("1", tags=["a"])]), bench.source)
    gold.build_gold(spark, bench.source, bench.table)
    with pytest.raises(Exception, match="needs its own folder"):
        ingest.stream_gold(
            spark, bench.source, bench.table, bench.checkpoint
        ).awaitTermination()
    assert all(
        table.count() == 1 for table in gold.read_gold(spark, bench.table).values()
    )


def test_deduplication_keeps_first_delivery_across_batches_and_restarts(spark, bench):
    first = make_record(1, status("a"), at(1))
    batches = [
        [
            make_record(2, status("a", content="edited"), at(1)),
            first,
            first,
            make_record(3, None, at(1)),
        ],
        [first, make_record(3, None, at(1)), make_record(4, status("a"), at(400))],
        [make_record(5, status("b", created_at="2001-01-01T00:00:00Z"), at(401))],
    ]
    bench.feed(
        lambda: dedupe.stream_dedupe(
            bench.stream(spark, schemas.BRONZE), bench.table, bench.checkpoint
        ),
        *(make.bronze(spark, batch) for batch in batches),
    )
    deduplicated_df = layers.read_layer(spark, bench.table, schemas.BRONZE).orderBy(
        *DELIVERY_ORDER
    )
    assert [row.offset for row in deduplicated_df.collect()] == [1, 3, 3, 5]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_deduplication_stream_resumes_after_in_place_compaction(spark, bench):
    def start_query():
        deliveries = bench.stream(spark, schemas.BRONZE)
        return dedupe.stream_dedupe(deliveries, bench.table, bench.checkpoint)

    bench.feed(
        start_query,
        *(make.bronze(spark, [make_record(n, status(str(n)))]) for n in range(2)),
    )
    assert_rows_equal(
        maintenance.compact_layer(spark, bench.table, schemas.BRONZE), [(day(1), 2, 1)]
    )
    bench.feed(
        start_query,
        make.bronze(spark, [make_record(n + 5, status(str(n))) for n in range(3)]),
    )
    assert collect_rows(spark.read.parquet(bench.table), "offset") == [(0,), (1,), (7,)]


def test_hourly_windows_are_independent_of_batch_boundaries(spark, bench, sample):
    bench.feed(
        lambda: live.stream_sentiment_windows(
            bench.stream(spark, schemas.ENRICHED), bench.table, bench.checkpoint
        ),
        *split_into_random_batches(read_table(spark, sample, "enriched_posts")),
    )
    windows = live.read_sentiment_windows(spark, bench.table)
    assert_matches_sql(windows, sample, streams_sql.SENTIMENT_WINDOWS)
    partition_dirs = {Path(name).parent for name in get_data_file_mtimes(bench.table)}
    assert len(get_data_file_mtimes(bench.table)) == len(partition_dirs)


def test_hourly_brand_sentiment_is_independent_of_batch_boundaries(
    spark, bench, sample
):
    terms = read_table(spark, sample, "brand_terms")
    scorer = rule_scorer(spark, sample)
    bench.feed(
        lambda: live.stream_brand_sentiment(
            bench.stream(spark, schemas.RECORD),
            terms,
            scorer,
            bench.table,
            bench.checkpoint,
        ),
        *split_into_random_batches(read_table(spark, sample, "topic_records"), 2),
    )
    hourly_sentiment = live.read_brand_sentiment(spark, bench.table)
    assert_matches_sql(hourly_sentiment, sample, streams_sql.BRAND_HOURS)


def test_trending_tags_are_independent_of_batch_boundaries(spark, bench, sample):
    bench.feed(
        lambda: live.stream_tag_windows(
            bench.stream(spark, schemas.SILVER), bench.table, bench.checkpoint
        ),
        *split_into_random_batches(read_table(spark, sample, "silver_posts"), 2),
    )
    top_tags = live.read_trending_tags(spark, bench.table)
    assert_matches_sql(top_tags, sample, streams_sql.WINDOW_TOP_TAGS)


def start_session_stream(spark, harness):
    posts = harness.stream(spark, schemas.ENRICHED)
    return sessions.stream_sessions(posts, harness.table, harness.checkpoint)


def test_sessions_are_independent_of_batch_boundaries(spark, bench, sample):
    batches = split_into_random_batches(read_table(spark, sample, "enriched_posts"))
    bench.feed(lambda: start_session_stream(spark, bench), *batches)
    sessions_df = sessions.read_sessions(spark, bench.table)
    assert_matches_sql(sessions_df, sample, streams_sql.AUTHOR_SESSIONS)


def test_late_row_merges_two_sessions_across_midnight_despite_crash(
    spark, bench, crash_in_next_append, crash_in_next_swap
):
    def make_posts_at(*minutes: float):
        rows = [
            make_post(None, created_at=at(2, minutes=m), sentiment_score=0.5)
            for m in minutes
        ]
        return make.enriched(spark, rows)

    bench.feed(
        lambda: start_session_stream(spark, bench), make_posts_at(-30, 30, 60.01)
    )
    assert len(collect_rows(sessions.read_sessions(spark, bench.table))) == 3
    with crash_in_next_append():
        bench.feed(lambda: start_session_stream(spark, bench), make_posts_at(0, 0))
    start_session_stream(spark, bench).awaitTermination()
    expected_sessions = [
        ("ann", at(1, 23.5), at(2, 0.5), 4, 0.5),
        ("ann", at(2, minutes=60.01), at(2, minutes=60.01), 1, 0.5),
    ]
    assert_rows_equal(sessions.read_sessions(spark, bench.table), expected_sessions)

    with crash_in_next_swap():
        sessions.compact_sessions(spark, bench.table)
    sessions.compact_sessions(spark, bench.table)
    assert_rows_equal(sessions.read_sessions(spark, bench.table), expected_sessions)
    assert spark.read.parquet(bench.table).count() == len(expected_sessions)
