import pytest

from regweave.execution import SMALL_TABLE_ROWS_SETTING
from regweave.operators.joins import BROADCAST_LIMIT_SETTING, HOT_KEY_SETTING
from tests.llm.texts import documents, edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def as_if_large(spark):
    """Force the plans for tables too large to broadcast, and treat repeated keys as hot keys."""
    overrides = {
        BROADCAST_LIMIT_SETTING: "-1",
        HOT_KEY_SETTING: "3",
        SMALL_TABLE_ROWS_SETTING: "10",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
