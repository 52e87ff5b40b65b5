import os
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.llm.corpora")


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
