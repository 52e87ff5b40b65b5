import os
from pathlib import Path

import pytest

from suntally.session import build_session
from tests.builders import write_tables
from tests.messy_fleet import MessyFleet

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session whose time zone is neither UTC nor the market's, so code that depends on it fails."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            # The tests plan hundreds of queries over little data, which is fastest with only the C1 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def fleet() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_tables() -> dict[str, list[dict]]:
    return MessyFleet(seed=1).tables()


@pytest.fixture(scope="session")
def messy_fleet(spark, messy_tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables)
