import os
from pathlib import Path

import pytest

from reviewlens.session import session_builder
from tests.support.odd_rows import build_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Lets all streams share one pool of Python workers.
        .config("spark.sql.artifact.isolation.enabled", "false")
        # Results must be in UTC regardless of the session time zone, so test with a non-UTC zone.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a dataset with a few thousand realistic reviews and all other tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the path to a dataset one tenth the size of ``sample_dir``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Populate all tables with hand-written edge cases and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"
