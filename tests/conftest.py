import pytest

from regweave.execution import build_session
from regweave.operators.ordering import GROUP_LIMIT_SETTING
from tests.odd_rows import copy_with_edge_cases
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Copy the smallest dataset and add edge-case rows to every table."""
    return copy_with_edge_cases(data_folder("sf0.001"), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_output(tmp_path_factory):
    """Return a shared output folder so that jobs on ``odd_data`` reuse each other's outputs."""
    return str(tmp_path_factory.mktemp("odd_output"))


@pytest.fixture
def tiny_groups(spark):
    """Treat nearly every group as too large for one task, and disable partition coalescing."""
    overrides = {
        GROUP_LIMIT_SETTING: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["window", "sliced"])
def either_plan(request):
    """Run a test with both the window plan (small groups) and the sliced plan (large groups)."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_groups")
