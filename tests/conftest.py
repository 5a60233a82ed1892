import os

import pytest

from repotide.runtime import build_session
from tests.awkward import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC that has a DST transition during the sample polls."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # At this limit Spark evicts skipped stages first, even those count_shuffled_and_written_rows needs.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)
