import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from regweave.operators.ordering import (
    count_smaller,
    with_row_number,
    with_running_aggregates,
)
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def records():
    """Skewed ``(group, id, value)`` records with one hot key and many tied values."""
    rng = random.Random(1)
    groups = ["hot"] * 300 + ["a", "b", "z"] * 10 + ["single"]
    return [(group, n, rng.randint(-3, 3)) for n, group in enumerate(groups)]


@pytest.fixture
def frame(spark, records):
    return spark.createDataFrame(records, "key string, id int, value int")


def iter_sorted_groups(records):
    for key in sorted({record[0] for record in records}):
        yield sorted((r for r in records if r[0] == key), key=lambda r: (-r[2], r[1]))


def test_row_numbers_follow_sort_order(frame, records, either_plan):
    numbered = with_row_number(frame, ["key"], [desc("value"), "id"], "n")
    expected = [
        (*record, n)
        for group in iter_sorted_groups(records)
        for n, record in enumerate(group)
    ]
    assert collect_sorted(numbered) == sorted(expected)


def test_row_numbers_are_global_without_partition_keys(frame, records, either_plan):
    numbered = with_row_number(frame, [], ["id"], "n")
    assert collect_sorted(numbered, "id", "n") == [(n, n) for n in range(len(records))]


def test_running_aggregates_include_only_preceding_rows(frame, records, either_plan):
    aggregates = {
        "total": ("sum", "value"),
        "high": ("max", "id"),
        "low": ("min", "id"),
    }
    result = with_running_aggregates(
        frame, ["key"], [desc("value"), "id"], **aggregates
    )
    expected = []
    for group in iter_sorted_groups(records):
        _, ids, values = zip(*group)
        totals = accumulate(values, initial=0)
        maxima, minima = [None, *accumulate(ids, max)], [None, *accumulate(ids, min)]
        expected += [
            (*record, *stats) for record, *stats in zip(group, totals, maxima, minima)
        ]
    assert collect_sorted(result) == sorted(expected)


def test_inclusive_running_sum_includes_all_ties(frame, records, either_plan):
    result = with_running_aggregates(
        frame, ["key"], ["value"], inclusive=True, total=("sum", "id")
    )
    expected = [
        (*r, sum(o[1] for o in records if o[0] == r[0] and o[2] <= r[2]))
        for r in records
    ]
    assert collect_sorted(result) == sorted(expected)


def test_skewed_group_is_split_across_partitions(frame, tiny_groups):
    hot_key_df = with_row_number(frame, ["key"], ["id"], "n").where("key = 'hot'")
    assert (
        max(
            size
            for _, size in collect_sorted(
                hot_key_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 150
    )


def test_count_smaller_is_equal_for_tied_rows(frame, records, either_plan):
    result = count_smaller(frame, ["key"], "-value", "n")
    expected = [
        (*r, sum(o[0] == r[0] and o[2] > r[2] for o in records)) for r in records
    ]
    assert collect_sorted(result) == sorted(expected)


def test_empty_input_returns_no_rows(frame, tiny_groups):
    assert with_row_number(frame.limit(0), ["key"], ["id"], "n", bound=10).isEmpty()
    assert with_running_aggregates(
        frame.limit(0), ["key"], ["id"], n=("sum", "id")
    ).isEmpty()
