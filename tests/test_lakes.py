"""End-to-end tests combining runs, backfills, compaction, rollouts and erasure on one lake."""

import datetime as dt
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.models.word_model import WordModel
from moodlake.operators import star
from moodlake.operators.scoring import RuleScorer, enrich_posts
from moodlake.operators.silver import to_deduplicated_silver, to_silver
from moodlake.plans import (
    backfill,
    erasure,
    gold,
    incremental,
    live_marts,
    maintenance,
    rollout,
    runs,
    upserts,
)
from moodlake.plans.lake import Lake
from moodlake.sources import layers
from moodlake.sources.tables import read_table
from moodlake.sources.topics import FolderTopic
from moodlake.streaming import sessions
from tests import builders as make
from tests.builders import at, day, make_post, make_record, status
from tests.compare import assert_rows_equal, get_data_file_mtimes, collect_rows


def make_status_record(
    offset: int, post_id: str | None, day_num: int, **fields
) -> dict:
    tags = [{"name": f"tag{offset}"}]
    return make_record(
        offset, status(post_id, created_at=at(day_num).isoformat(), tags=tags, **fields)
    )


def assert_gold_matches_posts(posts, lake: Lake) -> None:
    gold_tables = gold.read_gold(posts.sparkSession, lake.gold)
    for name, expected_df in star.star_tables(posts).items():
        assert collect_rows(gold_tables[name]) == collect_rows(expected_df), name


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))


@pytest.fixture
def run(spark, lake, scorer, tmp_path):
    """Return a function that publishes the given records and runs the main pipeline."""
    topic = FolderTopic(f"{tmp_path}/topic")

    def publish_and_run(*records: dict, scorer=scorer, **options: bool) -> None:
        if records:
            make.append_file(make.records(spark, records), topic.path)
        runs.run_from_topic(spark, topic, lake, scorer, **options)

    return publish_and_run


def read_bronze(spark, lake: Lake):
    return layers.read_layer(spark, lake.bronze, schemas.BRONZE)


@pytest.mark.parametrize("rebuild_gold", [True, False])
def test_run_after_backfill_and_compaction_matches_full_rebuild(
    spark, lake, run, lexicon, scorer, rebuild_gold
):
    run(
        make_status_record(0, "a", 1),
        scorer=RuleScorer(lexicon.limit(0)),
        rebuild_gold=rebuild_gold,
    )
    for offset in (1, 2):
        run(make_status_record(offset, "b", 2), rebuild_gold=rebuild_gold)
    backfill.backfill(read_bronze(spark, lake), lake, scorer, [day(1)])
    report = maintenance.compact_layer(spark, lake.silver, schemas.SILVER)
    assert_rows_equal(report, [(day(1), 1, 1), (day(2), 2, 1)])
    run(
        make_status_record(3, "c", 1),
        make_status_record(4, None, 2),
        rebuild_gold=rebuild_gold,
    )
    assert_gold_matches_posts(
        enrich_posts(to_silver(read_bronze(spark, lake)), scorer), lake
    )

    mtimes_before = get_data_file_mtimes(lake.gold)
    run(rebuild_gold=rebuild_gold)
    assert get_data_file_mtimes(lake.gold) == mtimes_before


def test_deduplication_keeps_latest_record_per_post_after_crash(
    spark, lake, run, lexicon, scorer, crash_in_next_swap
):
    options = {"rebuild_gold": False, "deduplicate": True}
    run(
        make_status_record(10, "moves", 1),
        make_status_record(11, "leaves", 2),
        make_status_record(12, "stays", 3),
        **options,
    )
    day3_mtimes = get_data_file_mtimes(f"{lake.enriched}/event_date={day(3)}")
    newer_records = [
        make_status_record(20, "moves", 4, content="bad"),
        make_status_record(21, "leaves", 2, language="de"),
    ]
    with crash_in_next_swap():
        run(*newer_records, make_status_record(22, None, 1), **options)
    run(**options)
    # Stale records are ignored, so the empty-lexicon scorer must not affect the output.
    stale_records = [
        make_status_record(1, "stays", 3),
        make_status_record(15, "leaves", 2),
    ]
    run(*stale_records, scorer=RuleScorer(lexicon.limit(0)), **options)

    latest_df = enrich_posts(to_deduplicated_silver(read_bronze(spark, lake)), scorer)
    assert collect_rows(latest_df, "post_id") == [("moves",), ("stays",)]
    assert_gold_matches_posts(latest_df, lake)
    assert get_data_file_mtimes(f"{lake.enriched}/event_date={day(3)}") == day3_mtimes
    with pytest.raises(ValueError, match="must deduplicate"):
        run()


def test_backfill_after_checked_run_keeps_one_row_per_post(spark, lake, scorer):
    records = [
        *(make_status_record(n, "a", 1) for n in range(3)),
        make_status_record(3, "b", 1),
        make_status_record(4, "b", 5),
    ]
    layers.write_layer(make.bronze(spark, records), lake.bronze)
    runs.checked_run(spark, lake, scorer, at(5), dt.timedelta(1))
    backfill.backfill(read_bronze(spark, lake), lake, scorer, [day(1)])
    assert_gold_matches_posts(
        enrich_posts(to_deduplicated_silver(read_bronze(spark, lake)), scorer), lake
    )


def test_erasure_purges_accounts_from_all_files_and_streams_resume(
    spark, lake, run, crash_in_next_swap
):
    run = partial(run, rebuild_gold=False)
    accounts = [
        {"id": "secret1", "acct": "secret"},
        {"id": "secret1", "acct": "renamed"},
    ]
    run(
        make_status_record(0, "only in bronze", 1, account=accounts[0], language="de"),
        make_status_record(1, "by id", 2, account=accounts[1]),
        make_status_record(2, "by handle", 2, account={"acct": "secret"}),
        make_status_record(3, "nameless", 2, account=None),
        make_status_record(4, "other", 3),
    )
    maintenance.expire_dates(spark, lake.bronze, day(2))
    day3_mtimes = get_data_file_mtimes(f"{lake.silver}/event_date={day(3)}")
    with crash_in_next_swap():
        erasure.erase_accounts(spark, lake, ["secret"])
    erasure.erase_accounts(spark, lake, ["secret"])
    assert get_data_file_mtimes(f"{lake.silver}/event_date={day(3)}") == day3_mtimes

    run(make_status_record(5, "later", 2))
    facts_df = gold.read_gold(spark, lake.gold)["fact_posts"]
    assert collect_rows(facts_df, "post_id") == [("later",), ("nameless",), ("other",)]
    for directory in (
        lake.bronze,
        lake.silver,
        lake.enriched,
        lake.gold,
        lake.checkpoints,
    ):
        for name in get_data_file_mtimes(directory):
            assert "secret" not in str(
                pq.ParquetFile(Path(directory, name)).read().to_pylist()
            )


def test_erasure_purges_accounts_from_live_marts_and_loads_resume(
    spark, lake, crash_in_next_append, caplog
):
    def make_account_post(account, post_id, score):
        author = {"author_id": f"{account}1", "author_acct": account}
        return make_post(
            post_id, sentiment_score=score, tags=[account, "shared"], **author
        )

    retained_post = make_account_post("ann", "1", 0.5)
    new_post = make_account_post("ann", "2", -0.25)
    posts = make.enriched(
        spark, [retained_post, make_account_post("secret", "secret post", -1.0)]
    )
    layers.write_layer(posts, lake.enriched)
    live_marts.load_marts(posts, lake.gold)
    with crash_in_next_append():
        erasure.erase_accounts(spark, lake, ["secret"])
    erasure.erase_accounts(spark, lake, ["secret"])
    assert layers.APPENDING in caplog.text
    for file in Path(lake.gold).rglob("*.parquet"):
        assert "secret" not in str(pq.ParquetFile(file).read().to_pylist())

    remaining_df = make.enriched(spark, [retained_post, new_post])
    live_marts.load_marts(remaining_df, lake.gold)
    for name, mart_df in live_marts.read_marts(spark, lake.gold).items():
        rebuilt_df = gold.MARTS[name].build(remaining_df)
        assert collect_rows(mart_df, *rebuilt_df.columns) == collect_rows(
            rebuilt_df, *rebuilt_df.columns
        )


def test_rollout_is_idempotent_and_compaction_preserves_model_versions(
    spark, lake, scorer
):
    layers.write_layer(
        make.enriched(spark, [make_post("old", sentiment_score=0.1)]), lake.enriched
    )
    mtimes_before = get_data_file_mtimes(lake.enriched)
    weights = make.table(
        spark, schemas.MODEL_WEIGHT, [("v1", "up", 0.2), ("v2", "up", 0.9)]
    )
    models = {
        "a": WordModel(weights, "v1"),
        "b": WordModel(weights, "v2"),
        "fallback": scorer,
    }
    texts = {None: "up", "1": "up", "2": "good"}
    posts = make.silver(
        spark,
        [make_post(post_id, clean_content=text) for post_id, text in texts.items()],
    )
    for _ in range(2):
        rollout.roll_out(
            posts, lake.enriched, lake.gold, "trial", percent_b=100, **models
        )
    assert mtimes_before.items() <= get_data_file_mtimes(lake.enriched).items()

    maintenance.compact_layer(spark, lake.enriched, schemas.ENRICHED)
    enriched_df = layers.read_layer(spark, lake.enriched, schemas.ENRICHED)
    for df in (enriched_df, gold.read_gold(spark, lake.gold)["fact_posts"]):
        assert_rows_equal(
            rollout.scores_by_version(df).drop("event_date"),
            [
                (None, None, 1, 0.1),
                ("a", "v1", 1, 0.2),
                ("b", "v2", 1, 0.9),
                ("b", "rules", 1, 0.4588),
            ],
        )


def test_incrementally_loaded_marts_match_full_rebuild(spark, lake):
    first_batch = [
        make_post("1", tags=["a"], sentiment_score=-0.5, replies_count=9),
        make_post(None, author_id="x"),
    ]
    second_batch = [
        make_post("1", tags=["a", None], sentiment_score=0.5, replies_count=2),
        make_post("1", created_at=None, event_date=day(0), author_id=None),
        make_post("2", created_at=at(40), tags=["a", "a"], quotes_count=1),
    ]
    for batch in (first_batch, second_batch):
        live_marts.load_marts(make.enriched(spark, batch), lake.gold)
    live_marts.compact_marts(spark, lake.gold)
    for name, mart_df in live_marts.read_marts(spark, lake.gold).items():
        assert_rows_equal(
            mart_df,
            collect_rows(
                gold.MARTS[name].build(make.enriched(spark, first_batch + second_batch))
            ),
        )


def load_sessions(posts, path: str) -> None:
    make.append_file(posts, f"{path}-source")
    stream_df = layers.read_layer_stream(
        posts.sparkSession, f"{path}-source", schemas.ENRICHED
    )
    sessions.stream_sessions(stream_df, path, f"{path}-checkpoint").awaitTermination()


@pytest.mark.parametrize(
    "load",
    [
        incremental.load_tag_days,
        upserts.upsert_post_facts,
        upserts.upsert_authors,
        load_sessions,
    ],
    ids=lambda load: load.__name__,
)
def test_rows_written_scale_with_batch_size_not_table_size(
    spark, data_root, tmp_path, load
):
    path = f"{tmp_path}/table"
    history_df = read_table(spark, str(data_root / "sf0.1"), "enriched_posts")
    load(history_df.withColumn("clean_content", F.lit("")), path)
    mtimes_before = get_data_file_mtimes(path)
    late_posts = [
        make_post(f"x{n}", author_id=f"x{n}", created_at=at(n - 10), tags=["a"])
        for n in range(30)
    ]
    load(make.enriched(spark, late_posts), path)

    mtimes_after = get_data_file_mtimes(path)
    rows_written = sum(
        pq.read_metadata(f"{path}/{name}").num_rows
        for name in mtimes_after.keys() - mtimes_before
    )
    assert mtimes_before.items() <= mtimes_after.items() and len(
        late_posts
    ) <= rows_written <= 2 * len(late_posts)
