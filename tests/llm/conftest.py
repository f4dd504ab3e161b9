"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from tickloom.llm.joins import BROADCAST_BYTES_SETTING
from tickloom.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins by treating every table as too large to broadcast."""
    overrides = {
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
