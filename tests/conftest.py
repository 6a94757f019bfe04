import os
from pathlib import Path

import pytest

from sidewise.operators.skew import MAX_GROUP_ROWS_KEY
from sidewise.session import get_session
from sidewise.sources.store import Store
from tests import messy_league
from tests.support import session_settings


def pytest_addoption(parser):
    parser.addoption(
        "--scales",
        default="sf0.001",
        help="comma-separated folders of TEST_DATA_DIR to compare on",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Jobs on tiny tables finish before the optimising JIT compiler would pay off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return messy_league.write(
        tmp_path_factory.mktemp("messy"), messy_league.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return messy_league.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def group_limit(spark):
    """Return a factory for context managers that treat groups above a given row count as skewed.

    AQE partition coalescing is disabled in the context, so skewed groups are actually split across tasks.
    """
    no_coalesce_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 4,
    }
    return lambda max_rows: session_settings(
        spark, {MAX_GROUP_ROWS_KEY: max_rows, **no_coalesce_settings}
    )
