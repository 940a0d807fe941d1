"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from moodlake import schemas
from moodlake.operators.scoring import RuleScorer
from moodlake.session import build_session
from moodlake.sources import files, layers
from tests.builders import LEXICON, table


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Each query runs on several datasets; a larger codegen cache avoids recompiling it.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Use an unusual time zone so that results depending on the session time zone fail a test.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("moodlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Provide the sample dataset and, if available, its variant with extra nulls and duplicates."""
    directory = data_root / request.param
    if request.param == "odd" and not directory.is_dir():
        pytest.skip("there is no copy of the tables with odd rows")
    return str(directory)


@pytest.fixture(scope="session")
def lexicon(spark):
    return table(spark, schemas.LEXICON, LEXICON)


@pytest.fixture(scope="session")
def scorer(lexicon):
    return RuleScorer(lexicon)


@pytest.fixture
def crash_in_next_swap(monkeypatch):
    """Inject and expect a crash after old partitions are deleted but before new ones are added."""
    original_replace = layers.replace_partitions

    def failing_replace(df, path, partition_by=layers.DATE_COLUMN, **_):
        partition_values = layers.collect_partition_values(df, partition_by)
        original_replace(df.limit(0), path, partition_by, emptied=partition_values)
        raise OSError("simulated crash")

    @contextmanager
    def expect_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(layers, "replace_partitions", failing_replace)
            yield

    return expect_crash


@pytest.fixture
def crash_in_next_append(monkeypatch):
    """Inject and expect a crash after only the first part of a batch is moved to the target."""
    original_move = files.move_contents

    def failing_move(spark, source, target):
        first = files.list_names(spark, source, "[^._]*")[0]
        exists = files.exists(spark, f"{target}/{first}")
        monkeypatch.setattr(files, "move_contents", original_move)
        (original_move if exists else files.rename)(
            spark, f"{source}/{first}", f"{target}/{first}"
        )
        raise OSError("simulated crash")

    @contextmanager
    def expect_crash():
        monkeypatch.setattr(files, "move_contents", failing_move)
        with pytest.raises(Exception, match="simulated crash"):
            yield

    return expect_crash
