"""Tests that size-dependent query plans return the same rows above and below their threshold."""

import pytest
from pyspark.sql.functions import col

from regweave.execution import SMALL_TABLE_ROWS_SETTING, coalesce_if_small
from regweave.figures import get_known_row_count
from regweave.operators import joins
from regweave.operators.ordering import with_group_aggregates
from regweave.plans import sql
from regweave.sources import tables
from regweave.sources.store import Store
from tests.support import collect_sorted


@pytest.fixture
def nothing_is_few(spark, monkeypatch):
    monkeypatch.setattr(joins, "MOST_KEYS_IN_A_MAP", 0)
    monkeypatch.setattr(tables, "ONE_SPLIT_BYTES", 0)
    spark.conf.set(SMALL_TABLE_ROWS_SETTING, "0")
    yield
    spark.conf.unset(SMALL_TABLE_ROWS_SETTING)


@pytest.mark.parametrize("most_keys", [3, 2], ids=["constants", "joined"])
def test_layout_adds_columns_to_rows_with_matching_keys(
    spark, monkeypatch, capsys, most_keys
):
    monkeypatch.setattr(joins, "MOST_KEYS_IN_A_MAP", most_keys)
    lookup_df = spark.range(-1, 2, 1, 1).selectExpr(
        "id AS key", "int(id + 2) AS a", "7 AS b"
    )
    layout = joins.Layout(lookup_df, ["key"])
    result = layout.add_to(
        spark.range(5).selectExpr("id % 4 - 1 AS key", "id"), col("id")
    )
    assert collect_sorted(result) == [
        (-1, 0, 1, 7),
        (-1, 4, 1, 7),
        (0, 1, 2, 7),
        (1, 2, 3, 7),
    ]
    assert (layout.most("a"), layout.most("b")) == (3, 7)
    result.explain()
    assert ("Join" in capsys.readouterr().out) == (most_keys == 2)


def test_empty_layout_returns_no_rows(spark):
    layout = joins.Layout(spark.range(0).selectExpr("id", "1 AS a"), ["id"])
    assert layout.most("a") == 0 and layout.add_to(spark.range(3), col("id")).isEmpty()


def test_with_sums_keeps_left_rows_and_drops_unmatched_right_rows(spark):
    left_df = spark.range(3).selectExpr("id", "nullif(string(id), '1') AS name")
    right_df = spark.sql(
        "VALUES (1L, 2), (1L, 3), (2L, 4), (9L, 5) AS parts(id, amount)"
    )
    result = joins.with_sums(left_df, right_df, ["id"], "amount")
    assert collect_sorted(result) == [(0, "0", 0), (1, None, 5), (2, "2", 4)]


def test_group_aggregates_are_added_to_every_row(spark, either_plan):
    df = spark.range(7).selectExpr("id", "id % 2 AS key")
    result = with_group_aggregates(df, ["key"], n="count(*)", top="max(id)")
    assert collect_sorted(result) == [
        (n, n % 2, 4 - n % 2, 6 - n % 2) for n in range(7)
    ]


def test_row_count_is_persisted_except_for_incremental_writes(spark, tmp_path, capsys):
    df = spark.range(6).selectExpr("id % 2 AS sample_id", "id")
    store = Store(spark, tmp_path)
    options = {"partition_by": ["sample_id"], "counting": True}
    first = store.write("t", df, states={0: "a", 1: "a"}, **options)
    reloaded = Store(spark, tmp_path).read("t")
    assert get_known_row_count(reloaded) == 6
    coalesce_if_small(reloaded).groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    changed = df.where("id = 1")
    second = store.write(
        "t", changed, states={0: "a", 1: "b"}, keeping=first, **options
    ).read()
    assert get_known_row_count(second) is None and second.count() == 4
