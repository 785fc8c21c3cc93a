"""Test that joins return the same rows above and below the broadcast and hot-key thresholds."""

import pytest
from pyspark.sql.functions import col

from regweave.execution import materialize, materialize_narrowly
from regweave.filesystem import FileSystem
from regweave.operators import joins
from tests.support import collect_sorted


@pytest.fixture(params=["2", "1000000"], ids=["tiny limits", "large limits"])
def limits(spark, request):
    config_keys = joins.BROADCAST_LIMIT_SETTING, joins.HOT_KEY_SETTING
    for key in config_keys:
        spark.conf.set(key, request.param)
    yield
    for key in config_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_joins_match_plain_join(spark, limits, how, monkeypatch):
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 2)
    facts_df = spark.range(0, 60, 1, 2).selectExpr("id", "least(id % 20, 7) AS key")
    lookup_df = spark.range(1, 30, 2, 1).selectExpr("id AS key", "-id AS value")
    expected = collect_sorted(facts_df.join(lookup_df, "key", how))
    assert (
        collect_sorted(joins.lookup_join(facts_df, lookup_df, "key", how)) == expected
    )
    assert (
        collect_sorted(
            joins.salted_join(facts_df, lookup_df, "key", col("id"), "16", how)
        )
        == expected
    )


@pytest.mark.parametrize("store", [materialize, materialize_narrowly])
def test_only_current_run_scratch_tables_can_be_replaced(spark, tmp_path, store):
    original_df = store(spark.range(3))
    files = original_df.inputFiles()
    assert collect_sorted(materialize(original_df, replacing=[original_df])) == [
        (0,),
        (1,),
        (2,),
    ]
    assert not any(FileSystem(spark, file).exists(file) for file in files)
    with pytest.raises(ValueError, match="not in a scratch folder"):
        FileSystem(spark, str(tmp_path)).remove_scratch_table(str(tmp_path))
