"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import functions as F

from moodlake import schemas
from moodlake.models.word_model import WordModel
from moodlake.operators import star, timeline
from moodlake.operators.bronze import to_bronze
from moodlake.operators.full_rules import FullRuleScorer
from moodlake.operators.scoring import enrich_posts
from moodlake.operators.silver import texts_from_records, to_silver
from moodlake.queries import dashboards, scores, warehouse
from moodlake.sources import layers
from moodlake.sources.tables import read_table
from tests.builders import day, enriched, make_post
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    config_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    for key in config_keys:
        spark.conf.set(key, "10000")
    yield
    for key in config_keys:
        spark.conf.unset(key)


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_silver_transform_and_scoring_use_no_shuffles_or_python_udfs(
    spark, small, scorer
):
    scored_df = enrich_posts(
        to_silver(read_table(spark, small, "bronze_posts")), scorer
    )
    plan = get_physical_plan(scored_df)
    assert count_shuffles(scored_df) == 0 and "Python" not in plan
    assert "EqualTo(value.language,en)" in plan
    assert plan.count("regexp_extract_all(") == 1


def test_score_filter_does_not_recompute_scores(spark, small, lexicon, scorer):
    model = WordModel(read_table(spark, small, "model_weights"), "m1")
    posts = read_table(spark, small, "silver_posts")
    plans = [
        get_physical_plan(
            enrich_posts(posts, scorer_impl).filter(
                "sentiment_score < 0 AND language = 'en'"
            )
        )
        for scorer_impl in (scorer, FullRuleScorer(lexicon), model)
    ]
    assert [plan.count("regexp_extract_all(") for plan in plans] == [1, 1, 1]
    assert all("EqualTo(language,en)" in plan for plan in plans)


@pytest.mark.parametrize(
    "operator, source",
    [
        (timeline.to_messages, "timeline_pages"),
        (to_bronze, "topic_records"),
        (texts_from_records, "topic_records"),
        (to_silver, "bronze_posts"),
    ],
)
def test_json_is_parsed_once(spark, small, operator, source):
    plan = get_physical_plan(operator(read_table(spark, small, source)))
    assert plan.count('{"document":') == 1


@pytest.mark.parametrize(
    "query, expected",
    [
        (scores.score_with_model_fallback, 0),
        (scores.sentiment_ab_split, 0),
        (scores.sentiment_full_rules, 0),
        (warehouse.slice_posts, 0),
        (warehouse.dim_authors_current, 1),
        (dashboards.author_follower_growth, 1),
        (dashboards.post_volume_rollup, 2),
        (dashboards.sentiment_by_client_cube, 3),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_number_of_shuffles(spark, small, query, expected):
    assert count_shuffles(query(spark, small)) == expected


def test_aggregate_prunes_unused_columns(spark, small):
    schema_match = re.search(
        r"ReadSchema: (.*)",
        get_physical_plan(dashboards.sentiment_by_tag(spark, small)),
    )
    assert (
        schema_match[1]
        == "struct<post_id:string,tags:array<string>,sentiment_score:double>"
    )


def test_author_history_scans_posts_once(spark, small):
    history_df = warehouse.dim_authors_history(spark, small)
    history_df.collect()
    assert (
        get_physical_plan(history_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_find_new_dimension_rows_skips_join_for_empty_target(spark, small):
    tags_df = star.dim_tags(read_table(spark, small, "enriched_posts"))
    assert "Join" not in get_physical_plan(
        star.find_new_dimension_rows(
            tags_df, layers.create_empty_df(spark, tags_df.schema)
        )
    )


def test_date_filters_prune_partitions(spark, tmp_path):
    layers.write_layer(enriched(spark, [make_post("1")]), str(tmp_path))
    posts = layers.read_layer(spark, str(tmp_path), schemas.ENRICHED)
    slices = {"a": star.PostFilter(day(2), tags=["x"]), "b": star.PostFilter(day(3))}
    plan = get_physical_plan(star.slice_posts(posts, slices).select(F.count("*")))
    assert str(day(2)) in re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
