from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from regweave.errors import MissingInputError
from regweave.execution import (
    TASK_BYTES_SETTING,
    materialize,
    get_shared_folder,
    estimate_task_count,
)
from regweave.figures import measure
from regweave.sources.store import Store
from tests.support import collect_sorted


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


def test_rerun_replaces_result_and_preserves_previous_version(spark, store):
    first_version = store.write("result", spark.range(2))
    store.write("result", spark.range(5, 6))
    assert collect_sorted(store.read("result")) == [(5,)]
    assert collect_sorted(first_version.read()) == [(0,), (1,)]


def test_failed_write_is_not_visible_to_readers(spark, store):
    failing_df = spark.range(8).select(
        expr("if(id = 7, raise_error('stopped'), id) AS id")
    )
    with pytest.raises(Exception, match="stopped"):
        store.write("result", failing_df)
    with pytest.raises(MissingInputError):
        store.read("result")
    assert store.names() == []
    assert collect_sorted(store.write("result", spark.range(1)).read()) == [(0,)]


def test_empty_partitioned_result_preserves_schema(spark, store):
    empty_df = spark.createDataFrame([], "key string, value int")
    assert (
        store.write("result", empty_df, partition_by=["key"]).read().dtypes
        == empty_df.dtypes
    )


def test_observed_metrics_do_not_rescan_table(spark):
    counts_df = (
        spark.range(0, 90, 1, 3).selectExpr("id % 7 AS key").groupBy("key").count()
    )
    tables = [
        materialize(df, observing=["max(count)"])
        for df in (counts_df, counts_df.limit(0))
    ]
    assert measure(tables[0], "min(count)") == 12
    materialize(spark.range(1), replacing=tables)
    assert [(measure(df), measure(df, "max(count)")) for df in tables] == [
        (7, 13),
        (0, None),
    ]


def test_task_count_scales_with_input_bytes(spark):
    df = materialize(spark.range(20_000).selectExpr("xxhash64(id) AS key"))
    default_task_count = estimate_task_count(df)
    spark.conf.set(TASK_BYTES_SETTING, "1000")
    try:
        assert estimate_task_count(df.where("key > 0")) > 10 * default_task_count
    finally:
        spark.conf.unset(TASK_BYTES_SETTING)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
