"""Tests for batch job outputs, partition isolation, idempotency and crash recovery."""

import datetime as dt

import pytest

from moodlake import schemas
from moodlake.operators import marts, star
from moodlake.plans import (
    backfill,
    enrich,
    gold,
    incremental,
    maintenance,
    quarantine,
    runs,
    upserts,
)
from moodlake.plans.lake import Lake
from moodlake.sources import layers
from moodlake.sources.topics import FolderTopic
from moodlake.streaming.ingest import stream_bronze
from tests import builders as make
from tests.builders import at, day, append_file, make_post, make_record, status
from tests.compare import assert_rows_equal, get_data_file_mtimes, collect_rows


def make_dated_status(status_id: str, day_num: int, **fields) -> dict:
    return status(status_id, created_at=at(day_num).isoformat(), **fields)


def test_enrich_overwrites_layer_and_skips_empty_silver(spark, scorer, tmp_path):
    source = f"{tmp_path}/silver"
    target = tmp_path / "enriched"
    layers.write_layer(make.silver(spark, []), source)
    assert enrich.enrich_layer(spark, source, str(target), scorer) == 0
    assert not target.exists()

    layers.write_layer(
        make.silver(spark, [make_post("1", clean_content="good")] * 2), source
    )
    assert [
        enrich.enrich_layer(spark, source, str(target), scorer) for _ in range(2)
    ] == [2, 2]
    written_df = spark.read.parquet(f"{target}/event_date={day(1)}")
    assert collect_rows(written_df, "sentiment_score") == [(0.4588,)] * 2


def test_enrich_new_posts_writes_all_deliveries_after_crash(
    spark, scorer, tmp_path, crash_in_next_append
):
    deliveries_df = make.silver(
        spark, [make_post("1"), make_post("1", created_at=at(2))]
    )
    with crash_in_next_append():
        enrich.enrich_new_posts(deliveries_df, str(tmp_path), scorer)
    enrich.enrich_new_posts(deliveries_df, str(tmp_path), scorer)
    assert collect_rows(spark.read.parquet(str(tmp_path)), "event_date") == [
        (day(1),),
        (day(2),),
    ]


def test_enrich_new_posts_is_idempotent_and_preserves_existing_files(
    spark, scorer, tmp_path
):
    layers.write_layer(
        make.enriched(spark, [make_post("known"), make_post(None)]), str(tmp_path)
    )
    mtimes_before = get_data_file_mtimes(tmp_path)
    incoming_posts = [
        make_post(post_id, clean_content="good")
        for post_id in ("known", "new", "new", None)
    ]
    for _ in range(2):
        enrich.enrich_new_posts(
            make.silver(spark, incoming_posts), str(tmp_path), scorer
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).select("post_id", "sentiment_score"),
        [("known", 0.0), (None, 0.0), ("new", 0.4588), ("new", 0.4588)],
    )
    assert mtimes_before.items() <= get_data_file_mtimes(tmp_path).items()


def test_build_gold_overwrites_tables_and_registers_input_view(spark, tmp_path):
    source = f"{tmp_path}/enriched"
    target = f"{tmp_path}/gold"
    cases = [
        (
            [make_post("1", tags=["a", "b"]), make_post("2", created_at=at(2))],
            (2, 1, 2, 2, 2),
        ),
        ([make_post("3", created_at=at(3), tags=["c"])], (1, 1, 1, 1, 1)),
        ([], (0, 0, 0, 0, 0)),
    ]
    for posts, expected_summary in cases:
        layers.write_layer(make.enriched(spark, posts), source)
        gold.build_gold(spark, source, target)
        assert_rows_equal(
            star.gold_summary(gold.read_gold(spark, target)), [expected_summary]
        )
        assert spark.sql("SELECT count(*) FROM v_silver_posts").first()[0] == len(posts)


def test_refresh_marts_fails_on_duplicate_keys(spark, tmp_path, monkeypatch):
    posts = make.enriched(spark, [make_post("1"), make_post("2", created_at=at(2))])
    first_result = collect_rows(gold.refresh_marts(posts, str(tmp_path)))
    assert collect_rows(gold.refresh_marts(posts, str(tmp_path))) == first_result
    monkeypatch.setattr(
        gold, "MARTS", {"miskeyed": gold.Mart(marts.sentiment_by_day, ("posts",))}
    )
    with pytest.raises(gold.DataTestError, match="miskeyed"):
        gold.refresh_marts(posts, str(tmp_path))


def test_records_are_accepted_or_quarantined_with_raw_bytes(spark, tmp_path):
    # The second value is deliberately corrupted for the test.
    valid_record = make_record(0, status("1"))
    malformed_record = make_record(1, b"\xff{")
    quarantine.route_records(
        make.records(spark, [valid_record, malformed_record]), str(tmp_path)
    )
    assert_rows_equal(
        quarantine.read_accepted(spark, str(tmp_path)), [valid_record.values()]
    )
    quarantined_df = quarantine.read_quarantined(spark, str(tmp_path))
    assert_rows_equal(quarantined_df, [(*malformed_record.values(), "malformed")])


def test_failed_run_resumes_without_data_loss_or_duplicates(spark, scorer, tmp_path):
    class FailingScorer:
        def score(self, *_):
            raise OSError("simulated crash")

    lake = Lake.under(str(tmp_path))
    topic = FolderTopic(f"{tmp_path}/topic")
    pages_path = f"{tmp_path}/pages"
    append_file(
        make.pages(spark, [make.page(1, [status("1"), status("2")])]), pages_path
    )
    with pytest.raises(Exception, match="simulated crash"):
        runs.run_from_timeline(spark, pages_path, topic, lake, FailingScorer())
    append_file(make.pages(spark, [make.page(2, [status("3")])]), pages_path)
    for _ in range(2):
        runs.run_from_timeline(spark, pages_path, topic, lake, scorer)
        facts_df = gold.read_gold(spark, lake.gold)["fact_posts"]
        assert collect_rows(facts_df, "post_id", "sentiment_score") == [
            (post_id, 0.4588) for post_id in "123"
        ]


def test_checked_run_records_and_alerts_on_failed_checks_and_stages(
    spark, scorer, tmp_path
):
    lake, alerts = Lake.under(str(tmp_path)), []

    def run(as_of: dt.datetime) -> list[runs.Outcome]:
        return runs.checked_run(
            spark, lake, scorer, as_of, dt.timedelta(hours=1), alerts.append
        )

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run(at(1))
    layers.write_layer(
        make.bronze(spark, [make_record(n, status("1")) for n in range(2)]), lake.bronze
    )
    assert all(outcome.passed for outcome in run(at(1, 11)))
    assert [outcome.step for outcome in run(at(2)) if not outcome.passed] == [
        "freshness"
    ]

    assert [alert.step for alert in alerts] == ["silver", "freshness"]
    failures_df = (
        spark.read.parquet(lake.outcomes).filter("NOT passed").select("step", "as_of")
    )
    assert_rows_equal(failures_df, [("silver", at(1)), ("freshness", at(2))])


def test_backfill_overwrites_only_requested_partitions(spark, scorer, tmp_path):
    lake = Lake.under(str(tmp_path))
    retained_status = make_dated_status("kept", 1, tags=[{"name": "old"}])
    deleted_status = make_dated_status(
        "withdrawn", 2, tags=[{"name": "gone"}], account={"id": "bob"}
    )
    initial_statuses = [
        retained_status,
        deleted_status,
        make_dated_status("untagged later", 3, tags=[{"name": "gone"}]),
    ]
    backfill.build_from_bronze(
        make.bronze(spark, [make_record(0, s) for s in initial_statuses]), lake, scorer
    )
    day1_mtimes = {
        name: mtime
        for name, mtime in get_data_file_mtimes(tmp_path).items()
        if str(day(1)) in name
    }
    assert len(day1_mtimes) == 4

    day_by_post_id = {"late": 1, "untagged later": 3, "new": 4}
    updated_statuses = [
        retained_status,
        *(make_dated_status(post_id, n) for post_id, n in day_by_post_id.items()),
    ]
    for _ in range(2):
        dates = backfill.dates_between(day(2), day(5))
        backfill.backfill(
            make.bronze(spark, [make_record(0, s) for s in updated_statuses]),
            lake,
            scorer,
            dates,
        )
        tables = gold.read_gold(spark, lake.gold)
        for df in (
            tables["fact_posts"],
            *map(spark.read.parquet, (lake.silver, lake.enriched)),
        ):
            assert collect_rows(df, "post_id") == [
                ("kept",),
                ("new",),
                ("untagged later",),
            ]
        assert_rows_equal(star.gold_summary(tables), [(3, 1, 1, 3, 1)])
        assert day1_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_upsert_moves_posts_between_partitions_and_recovers_from_crash(
    spark, tmp_path, crash_in_next_append, crash_in_next_swap
):
    path = str(tmp_path)
    table = upserts.post_facts_table(str(tmp_path))
    existing_posts = [
        make_post("moves", favourites_count=9),
        make_post("neighbour", created_at=at(2)),
        make_post("far", created_at=at(9)),
    ]
    upserts.upsert_post_facts(make.enriched(spark, existing_posts), path)
    day9_mtimes = get_data_file_mtimes(tmp_path / f"event_date={day(9)}")

    batch_df = make.enriched(
        spark,
        [make_post(post_id, created_at=at(2)) for post_id in ("moves", "new", None)],
    )
    expected = [
        *((post_id, day(2), 0) for post_id in ("moves", "neighbour", "new")),
        ("far", day(9), 0),
    ]
    columns = ("post_id", "event_date", "favourites_count")
    with crash_in_next_append():
        upserts.upsert_post_facts(batch_df, path)
    for _ in range(2):
        upserts.upsert_post_facts(batch_df, path)
        assert_rows_equal(table.read(spark).select(*columns), expected)

    with crash_in_next_swap():
        table.compact(spark)
    table.compact(spark)
    for df in (table.read(spark), spark.read.parquet(path)):
        assert_rows_equal(df.select(*columns), expected)
    assert get_data_file_mtimes(tmp_path / f"event_date={day(9)}") == day9_mtimes


def test_upsert_authors_ignores_older_or_equal_timestamps(spark, tmp_path):
    def make_profiles(**day_by_author: int):
        rows = [
            make_post("1", author_id=author, created_at=at(n))
            for author, n in day_by_author.items()
        ]
        return make.silver(spark, rows)

    path = str(tmp_path)
    upserts.upsert_authors(make_profiles(older=5, equal=5, newer=5), path)
    batch_df = make_profiles(older=4, equal=5, newer=6, new=1)
    outcomes_df = upserts.authors_table(path).with_outcomes(
        upserts.upsert_authors(batch_df, path)
    )
    assert_rows_equal(
        outcomes_df.select("author_id", "last_post_at", "outcome"),
        [
            ("older", at(5), "kept"),
            ("equal", at(5), "kept"),
            ("newer", at(6), "updated"),
            ("new", at(1), "inserted"),
        ],
    )
    assert upserts.upsert_authors(batch_df, path).isEmpty()


def test_load_tag_days_handles_late_and_duplicate_posts(
    spark, tmp_path, crash_in_next_append, crash_in_next_swap
):
    root = str(tmp_path)
    initial_posts = [
        make_post("1", tags=["a"], sentiment_score=0.2),
        make_post("2", tags=["a"], created_at=at(2)),
    ]
    incremental.load_tag_days(make.enriched(spark, initial_posts), root)
    day2_mtimes = get_data_file_mtimes(tmp_path / "summary" / f"event_date={day(2)}")

    late_df = make.enriched(
        spark,
        [make_post("1", tags=["a"], sentiment_score=0.6), make_post("3", tags=["a"])],
    )
    table = incremental.tag_days_table(root)
    expected = [(day(1), "a", 2, 0.3), (day(2), "a", 1, 0.0)]
    with crash_in_next_append():
        incremental.load_tag_days(late_df, root)
    for batch_df in (late_df, late_df, make.enriched(spark, [make_post("4")])):
        incremental.load_tag_days(batch_df, root)
        assert_rows_equal(table.read(spark), expected)
    assert (
        get_data_file_mtimes(tmp_path / "summary" / f"event_date={day(2)}")
        == day2_mtimes
    )
    assert spark.read.parquet(f"{root}/ledger").count() == 4

    with crash_in_next_swap():
        table.compact(spark)
    table.compact(spark)
    incremental.load_tag_days(late_df, root)
    assert_rows_equal(table.read(spark), expected)
    row_counts = [
        spark.read.parquet(f"{root}/{subdir}").count()
        for subdir in ("ledger", "summary")
    ]
    assert row_counts == [3, 2]


def test_higher_score_retracts_previous_contribution_to_aggregate(spark, tmp_path):
    measures = ("posts", "avg_sentiment", "negative_posts")
    table = incremental.IncrementalAggregate(str(tmp_path), schemas.TAG_DAY, measures)
    loads = [
        (None, None, 0),
        (-0.5, -0.5, 1),
        (-0.9, -0.5, 1),
        (0.25, 0.25, 0),
        (None, 0.25, 0),
    ]
    for score, avg_sentiment, negative_posts in loads:
        batch_df = make.enriched(
            spark, [make_post("1", tags=["a"], sentiment_score=score)]
        )
        table.load(marts.explode_tags(batch_df))
        assert_rows_equal(
            table.read(spark), [(day(1), "a", 1, avg_sentiment, negative_posts)]
        )


def test_expire_dates_hides_streamed_partitions_without_deleting_files(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    bronze_path = f"{tmp_path}/bronze"

    def ingest(*day_nums: int) -> None:
        append_file(
            make.records(
                spark, [make_record(n, make_dated_status("1", n)) for n in day_nums]
            ),
            topic.path,
        )
        stream_bronze(
            topic.stream(spark), bronze_path, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    ingest(1, 2)
    mtimes_before = get_data_file_mtimes(bronze_path)
    assert maintenance.expire_dates(spark, bronze_path, day(2)) == [
        f"event_date={day(1)}"
    ]
    assert maintenance.expire_dates(spark, bronze_path, day(1)) == []
    assert get_data_file_mtimes(bronze_path) == mtimes_before
    ingest(0, 3)
    remaining_df = layers.read_layer(spark, bronze_path, schemas.BRONZE)
    assert collect_rows(remaining_df, "event_date") == [(day(2),), (day(3),)]


def test_in_place_compaction_preserves_rows_after_crash(
    spark, tmp_path, crash_in_next_swap
):
    path = str(tmp_path)
    layers.append_to_layer(
        make.silver(spark, [make_post("tidy", created_at=at(3))]), path
    )
    day3_mtimes = get_data_file_mtimes(tmp_path)
    for _ in range(3):
        layers.append_to_layer(
            make.silver(spark, [make_post("1"), make_post(None, created_at=at(2))]),
            path,
        )
    rows_before = collect_rows(layers.read_layer(spark, path, schemas.SILVER))

    with crash_in_next_swap():
        maintenance.compact_layer(spark, path, schemas.SILVER)
    report = maintenance.compact_layer(spark, path, schemas.SILVER)
    assert collect_rows(report, "files_after") == [(1,)] * 3
    assert collect_rows(layers.read_layer(spark, path, schemas.SILVER)) == rows_before
    assert day3_mtimes.items() <= get_data_file_mtimes(tmp_path).items()


def test_large_partition_of_identical_rows_compacts_into_multiple_files(
    spark, tmp_path
):
    duplicates_df = make.silver(spark, [make_post("1")] * 400).repartition(16)
    layers.write_layer(duplicates_df, str(tmp_path), grouped=True)
    total_bytes = sum(
        (tmp_path / name).stat().st_size for name in get_data_file_mtimes(tmp_path)
    )
    report = maintenance.compact_layer(
        spark, str(tmp_path), schemas.SILVER, target_bytes=total_bytes // 6 + 1
    ).first()
    assert report.files_before == 16 and 1 < report.files_after <= 6
    assert spark.read.parquet(str(tmp_path)).count() == 400


def test_streamed_layer_compacts_incrementally_into_separate_path(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    source = f"{tmp_path}/bronze"
    target = tmp_path / "copy"

    def ingest(*day_nums: int) -> None:
        append_file(
            make.records(
                spark, [make_record(n, make_dated_status("1", n)) for n in day_nums]
            ),
            topic.path,
        )
        stream_bronze(
            topic.stream(spark), source, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    ingest(1, 2)
    with pytest.raises(ValueError, match="written by a stream"):
        maintenance.compact_layer(spark, source, schemas.BRONZE)
    maintenance.compact_layer(spark, source, schemas.BRONZE, into=str(target))
    day1_mtimes = get_data_file_mtimes(target / f"event_date={day(1)}")

    ingest(2)
    report = maintenance.compact_layer(spark, source, schemas.BRONZE, into=str(target))
    assert_rows_equal(report, [(day(1), 1, 1), (day(2), 2, 1)])
    assert collect_rows(spark.read.parquet(str(target))) == collect_rows(
        spark.read.parquet(source)
    )
    assert get_data_file_mtimes(target / f"event_date={day(1)}") == day1_mtimes
