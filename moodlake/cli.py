"""Command-line interface: `moodlake <job> --setting value ...`.

A job's settings are the keyword-only parameters of its function in `commands`. Each can also be set
through a `MOODLAKE_<SETTING>` environment variable. A missing required setting fails at startup.
"""

import argparse
import datetime as dt
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from moodlake import commands
from moodlake.plans.gold import DataTestError
from moodlake.session import build_session
from moodlake.sources.scratch import scratch_scope
from moodlake.sources.topics import topic_at

log = logging.getLogger(__name__)


def _text(value: str) -> str:
    if not value.strip():
        raise argparse.ArgumentTypeError("must not be empty")
    return value


def _list(value: str) -> list[str]:
    return _text(value).split(",")


def _instant(value: str) -> dt.datetime:
    parsed = dt.datetime.fromisoformat(value)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.UTC)


def _make_choice_parser(choices: Sequence[str]) -> Callable[[str], str]:
    def parse_choice(value: str) -> str:
        if value not in choices:
            raise argparse.ArgumentTypeError(f"choose from {', '.join(choices)}")
        return value

    return parse_choice


# Maps each setting to its value parser and help text.
SETTINGS: dict[str, tuple[Callable[[str], object], str]] = {
    "pages": (_text, "folder of landed timeline pages"),
    "topic": (topic_at, "kafka://host:port[,host:port]/name, or a folder of records"),
    "cursors": (_text, "folder of the saved poll cursors"),
    "bronze": (_text, "folder of the bronze layer"),
    "silver": (_text, "folder of the silver layer"),
    "enriched": (_text, "folder of the enriched layer"),
    "gold": (_text, "folder of the gold tables"),
    "gold_mode": (
        _make_choice_parser(["rebuild", "extend"]),
        "rebuild gold, or extend it by the new posts",
    ),
    "keep": (
        _make_choice_parser(["all", "latest"]),
        "all deliveries of a post, or only its latest",
    ),
    "lake": (
        _text,
        "folder for checkpoints, test outcomes and any layer not given separately",
    ),
    "posts": (_text, "folder of silver or enriched posts to read"),
    "table": (_text, "folder of the table to write or keep current"),
    "layer": (
        _make_choice_parser(list(commands.LAYER_SCHEMAS)),
        "bronze, silver or enriched",
    ),
    "kind": (
        _make_choice_parser(list(commands.COMPACTORS)),
        f"one of {', '.join(commands.COMPACTORS)}",
    ),
    "path": (_text, "folder of that layer"),
    "into": (
        _text,
        "folder for a compacted copy; needed for the output of the bronze job",
    ),
    "checkpoint": (_text, "checkpoint folder of this stream"),
    "interval": (
        lambda value: None if value == "once" else _text(value),
        "time between batches, such as '30 seconds', or 'once' to stop when all is read",
    ),
    "languages": (_list, "comma-separated language codes to keep"),
    "lexicon": (_text, "Parquet lexicon, tab-separated .txt word list, or 'starter'"),
    "rules": (
        _make_choice_parser(list(commands.SCORERS)),
        "core, or full for idioms and emoji too",
    ),
    "brands": (_text, "Parquet table of brand terms"),
    "votes": (_text, "Parquet table of human ratings"),
    "model": (_text, "folder with model.onnx and tokenizer.json"),
    "models": (_text, "folder of saved classifiers"),
    "version": (_text, "name of the model version"),
    "weights": (_text, "Parquet table of word weights by model version"),
    "next_version": (_text, "name of the version that is being tried"),
    "percent": (int, "share of the posts that the next version scores"),
    "start": (dt.date.fromisoformat, "first date to show"),
    "end": (dt.date.fromisoformat, "first date not to show any more"),
    "hashtags": (_list, "comma-separated hashtags, of which a post needs one"),
    "accounts": (_list, "comma-separated account handles"),
    "first": (dt.date.fromisoformat, "first date to rebuild"),
    "last": (dt.date.fromisoformat, "last date to rebuild"),
    "test_from": (dt.date.fromisoformat, "first date of the held-out posts"),
    "as_of": (_instant, "the moment to measure ages from; now if not given"),
    "max_age_seconds": (float, "greatest allowed age of the newest post"),
    "days": (int, "number of days to keep"),
    "rows": (int, "number of rows to print"),
    "name": (
        _make_choice_parser(sorted(commands.discover_queries())),
        "name of a function in moodlake.queries",
    ),
    "data": (_text, "folder that holds the input tables as <name>.parquet, or a lake"),
    "statement": (_text, "a Spark SQL query"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="moodlake", description="Sentiment analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="<job>", required=True)
    for name, job in commands.JOBS.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        for param in inspect.signature(job).parameters.values():
            if param.kind is not param.KEYWORD_ONLY:
                continue
            converter, help_text = SETTINGS[param.name]
            default = os.environ.get(f"MOODLAKE_{param.name.upper()}") or param.default
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=converter,
                help=help_text,
                default=default,
                required=default is param.empty,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Exit with 2 on invalid settings (before Spark starts), 1 on a failed data test."""
    settings = vars(build_parser().parse_args(argv))
    job = settings.pop("job")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodlake").setLevel(logging.INFO)
    spark = build_session(f"moodlake {job.__name__}")
    try:
        with scratch_scope(spark):
            job(spark, **settings)
    except DataTestError as error:
        log.error("data tests failed: %s", error)
        return 1
    return 0
