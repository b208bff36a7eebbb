import os
from pathlib import Path

import pytest

from ladderworks.operators.skew import MIN_HOT_ROWS_CONF
from ladderworks.session import build_session
from ladderworks.sources.ranges import ROWS_PER_RANGE
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # A half-hour UTC offset and daylight saving time expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(tmp_path_factory):
    """Return a factory that writes the given tables to a new data directory, leaving all other tables empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def small_keys_are_hot(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew handling."""
    with settings(spark, {MIN_HOT_ROWS_CONF: "4"}):
        yield


@pytest.fixture
def small_ranges(spark):
    """Lower the rows per range so that small tables are split into many key ranges."""
    with settings(spark, {ROWS_PER_RANGE: "8"}):
        yield
