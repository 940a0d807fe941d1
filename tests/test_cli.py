"""End-to-end CLI tests, from argument parsing to output tables."""

import pytest

from moodlake import cli, commands, schemas
from tests import builders as make
from tests.builders import status
from tests.compare import collect_rows


def run(command: str, root) -> int:
    """Run a CLI command, expanding @ to the root directory, and return its exit code."""
    return cli.main(command.replace("@", f"{root}/").split())


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """Build a small data lake by running each stage through the CLI."""
    root = tmp_path_factory.mktemp("lake")
    statuses = [
        status("1", content="Acme is good", tags=[{"name": "a"}]),
        status("2", language="de"),
    ]
    make.append_file(make.pages(spark, [make.page(1, statuses)]), root / "pages")
    make.append_file(
        make.table(spark, schemas.BRAND_TERM, [("A", "acme")]), root / "brands"
    )
    for command in [
        "publish --pages @pages --topic @topic --cursors @cursors --checkpoint @c/publish",
        "bronze --topic @topic --bronze @bronze --checkpoint @c/bronze --interval once",
        "silver --bronze @bronze --silver @silver --checkpoint @c/silver",
        "enrich --silver @silver --enriched @enriched --lexicon starter",
        "gold --posts @enriched --gold @gold",
    ]:
        assert run(command, root) == 0
    return root


@pytest.mark.parametrize("job", commands.JOBS)
def test_job_exits_before_starting_spark_when_settings_are_missing(
    job, monkeypatch, capsys
):
    monkeypatch.setattr(
        cli, "build_session", lambda *_: pytest.fail("Spark was started")
    )
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job])
    assert exc_info.value.code == 2 and "required" in capsys.readouterr().err


def test_flags_override_the_environment_and_empty_values_count_as_missing(monkeypatch):
    monkeypatch.setenv("MOODLAKE_POSTS", "from-environment")
    monkeypatch.setenv("MOODLAKE_GOLD", "from-environment")
    settings = cli.build_parser().parse_args(["gold", "--gold", "from-flag"])
    assert (settings.posts, settings.gold) == ("from-environment", "from-flag")
    monkeypatch.setenv("MOODLAKE_POSTS", "")
    for arguments in (["gold"], ["gold", "--posts", ""]):
        with pytest.raises(SystemExit):
            cli.build_parser().parse_args(arguments)


def test_full_run_matches_gold_output_of_individual_stages(spark, lake):
    assert (
        run(
            "run --pages @pages --topic @t --lake @whole --gold @g --lexicon starter",
            lake,
        )
        == 0
    )
    facts = spark.read.parquet(f"{lake}/g/fact_posts")
    assert collect_rows(facts, "post_id", "sentiment_score") == [("1", 0.4588)]
    assert collect_rows(facts) == collect_rows(
        spark.read.parquet(f"{lake}/gold/fact_posts")
    )


def test_failed_data_quality_check_returns_nonzero_exit_code(lake):
    command = "checked-run --bronze @bronze --lake @checked --lexicon starter --as-of "
    assert run(command + "2025-01-01T10:05", lake) == 0
    assert run(command + "2025-01-02", lake) == 1


@pytest.mark.parametrize(
    "line, output, rows",
    [
        (
            "enrich-new --silver @silver --enriched OUT --lexicon starter --rules full",
            "",
            1,
        ),
        (
            "enrich-stream --silver @silver --enriched OUT --checkpoint OUTc --lexicon starter",
            "",
            1,
        ),
        (
            "gold-stream --posts @enriched --gold OUT --checkpoint OUTc",
            "/fact_post_tags",
            1,
        ),
        (
            "run --topic @topic --lake OUT --lexicon starter --gold-mode extend",
            "/gold/dim_tags",
            1,
        ),
        (
            "run --topic @topic --lake OUT --lexicon starter --keep latest",
            "/gold/fact_posts",
            1,
        ),
        ("dashboard --gold @gold --start 2025-01-01 --hashtags a,b --table OUT", "", 4),
        (
            "load-marts --posts @enriched --gold OUT",
            "/live_marts/sentiment_by_tag/summary",
            1,
        ),
        ("marts --enriched @enriched --gold OUT", "/post_volume_rollup", 4),
        (
            "backfill --bronze @bronze --lake OUT --first 2025-01-01 --last 2025-01-02"
            " --lexicon starter",
            "/gold/fact_post_tags",
            1,
        ),
        ("upsert-facts --posts @enriched --table OUT", "", 1),
        ("upsert-authors --posts @silver --table OUT", "", 1),
        ("load-tag-days --posts @enriched --table OUT", "/summary", 1),
        ("dedupe --bronze @bronze --table OUT --checkpoint OUTc", "", 2),
        ("live-sentiment --enriched @enriched --table OUT --checkpoint OUTc", "", 1),
        (
            "live-brands --topic @topic --brands @brands --lexicon starter --table OUT"
            " --checkpoint OUTc",
            "/summary",
            1,
        ),
        ("live-tags --silver @silver --table OUT --checkpoint OUTc", "/summary", 4),
        ("live-sessions --enriched @enriched --table OUT --checkpoint OUTc", "", 1),
        ("quarantine --topic @topic --table OUT", "/verdict=accepted", 2),
        ("compact --layer silver --path @silver --into OUT", "", 1),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_job_writes_output_table(spark, lake, tmp_path, line, output, rows):
    assert run(line.replace("OUT", f"{tmp_path}/out"), lake) == 0
    assert spark.read.parquet(f"{tmp_path}/out{output}").count() == rows


@pytest.mark.parametrize("kind", commands.COMPACTORS)
def test_compaction_without_changes_is_noop(spark, tmp_path, kind):
    assert run(f"fold --kind {kind} --table @table", tmp_path) == 0
    assert not any(tmp_path.iterdir())


def test_preview_and_expire_print_results(lake, capsys):
    assert run("compact --layer silver --path @silver --into @copy", lake) == 0
    assert run("preview --layer silver --path @copy", lake) == 0
    assert run("expire --path @copy --days 30 --as-of 2025-02-01", lake) == 0
    stdout = capsys.readouterr().out
    assert "tags array<string>" in stdout and "Acme is good" in stdout
    assert stdout.endswith("copy/event_date=2025-01-01\n")


def test_builtin_query_runs_by_name(spark, data_root, tmp_path):
    assert (
        run(
            f"query --name dim_date --data {data_root}/sf0.001 --table @dates", tmp_path
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/dates").columns == [
        "event_date",
        "year",
        "month",
        "day",
    ]


def test_reports_run_on_lake_with_cli_settings(spark, lake, tmp_path):
    command = f"query --name check_layer_freshness --data {lake} --as-of 2025-01-02 --table @fresh"
    assert run(command, tmp_path) == 0
    fresh_layers = spark.read.parquet(f"{tmp_path}/fresh").filter("is_fresh")
    assert collect_rows(fresh_layers, "layer") == [("topic_records",)]


def test_sql_command_queries_star_schema_marts_and_posts(lake, capsys):
    statement = """
        SELECT concat_ws('/', clean_content, author_acct, tag_name, posts)
        FROM v_silver_posts JOIN fact_post_tags USING (post_id)
        JOIN sentiment_by_tag USING (tag_name)"""
    assert run("marts --enriched @enriched --gold @gold", lake) == 0
    path_args = ["--gold", f"{lake}/gold", "--posts", f"{lake}/enriched"]
    assert cli.main(["sql", *path_args, "--statement", statement]) == 0
    assert "Acme is good/ann@example.org/a/1" in capsys.readouterr().out


def test_learned_lexicon_can_be_used_for_scoring(spark, data_root, tmp_path):
    silver_arg = f"--silver {data_root}/sf0.001/silver_posts.parquet"
    votes_arg = f"--votes {data_root}/sf0.001/sentiment_labels.parquet"
    assert (
        run(
            f"learn-lexicon {silver_arg} {votes_arg} --lexicon starter --table @words",
            tmp_path,
        )
        == 0
    )
    assert (
        run(f"enrich {silver_arg} --enriched @enriched --lexicon @words", tmp_path) == 0
    )
    assert (
        not spark.read.parquet(f"{tmp_path}/enriched")
        .filter("sentiment_score > 0")
        .isEmpty()
    )
