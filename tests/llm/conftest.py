"""Fixtures for the corpus tests."""

import pytest

from moodlake.llm.queries import RANKS_FILE, TOKENIZER_FILE
from moodlake.llm.tokens import get_vocabulary_path
from moodlake.sources.scratch import scratch_scope


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Run held-out accuracy tests last so their failures don't mask exact tests under `-x`."""
    items.sort(key=lambda item: item.name.startswith("test_held_out"))


@pytest.fixture(autouse=True)
def own_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture(scope="session")
def tokenizer_path():
    return get_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def ranks_path():
    return get_vocabulary_path(RANKS_FILE)


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")
