from hashlib import md5

import pyarrow as pa
import pytest

from regweave.functions.text import shuffle_key
from regweave.operators.sampling import sample_from_pool
from regweave.operators.tiling import Axis, build_grid, build_grid_except, map_tiles
from tests.support import collect_sorted


def make_keyed_df(spark, rows_per_key, name):
    rows = [(key, n) for key, n_rows in rows_per_key.items() for n in range(n_rows)]
    return spark.createDataFrame(rows, f"key string, {name} int")


def test_grid_is_cross_product_per_key(spark):
    left = Axis(
        make_keyed_df(spark, {"hot": 40, "small": 1, "left only": 3}, "a"),
        ["a"],
        band=7,
    )
    right = Axis(
        make_keyed_df(spark, {"hot": 25, "small": 2, "right only": 3}, "b"),
        ["b"],
        band=4,
    )
    expected = [("hot", a, b) for a in range(40) for b in range(25)]
    assert collect_sorted(build_grid(left, right, ["key"])) == [
        *expected,
        ("small", 0, 0),
        ("small", 0, 1),
    ]


def test_grid_excludes_pairs_without_shuffle_or_join_after_explode(spark, capsys):
    left = Axis(make_keyed_df(spark, {"hot": 40, "small": 1}, "a"), ["a"], band=7)
    right = Axis(make_keyed_df(spark, {"hot": 25, "small": 2}, "b"), ["b"], band=4)
    hot_pairs = {("hot", a, b) for a in range(40) for b in range(25)}
    excluded = [(key, a, b) for key, a, b in hot_pairs if a * b % 3 == 0]
    unmatched = [("hot", 1, 99), ("hot", 99, 1), ("unknown", 0, 0)]
    excluded_df = spark.createDataFrame(
        2 * excluded + unmatched, "key string, a int, b int"
    )
    grid_df = build_grid_except(left, right, excluded_df, ["key"])
    assert collect_sorted(grid_df) == [
        *sorted(hot_pairs - set(excluded)),
        ("small", 0, 0),
        ("small", 0, 1),
    ]
    grid_df.where("a < b").explain()
    downstream_plan, explode_node, _ = capsys.readouterr().out.partition(
        "Generate explode(if"
    )
    assert (
        explode_node
        and "Exchange" not in downstream_plan
        and "Join" not in downstream_plan
    )


def test_hot_key_is_split_into_bounded_tiles(spark):
    axes = (
        Axis(make_keyed_df(spark, {"hot": 600}, name), [name], band=100)
        for name in "ab"
    )
    sizes_df = map_tiles(
        *axes, lambda a, b: pa.table({"n": [len(a) * len(b)]}), "n long", ["key"]
    )
    tile_sizes = [size for (size,) in collect_sorted(sizes_df)]
    assert sum(tile_sizes) == 600 * 600
    assert max(tile_sizes) < 2 * 100 * 100


@pytest.mark.parametrize("margin", [7.0, -1.0], ids=["usual", "forced redraw"])
def test_sample_is_prefix_of_hash_ordered_pool(spark, margin):
    sample_sizes = {"few": 30, "more": 60, "too many": 900, "none": 0}
    pool_df = make_keyed_df(spark, {"k": 500}, "item")
    excluded_df = spark.createDataFrame(
        [("k", request_id, n) for request_id in sample_sizes for n in range(100)],
        "key string, who string, item int",
    )
    requests_df = spark.createDataFrame(
        [("k", request_id, n, 400) for request_id, n in sample_sizes.items()],
        "key string, who string, wanted int, available int",
    )
    sort_key = shuffle_key(3, "who", "item")
    columns = {"keys": ["key"], "request": "who", "item": "item"}
    sampled_df = sample_from_pool(
        requests_df, pool_df, excluded_df, **columns, order=sort_key, margin=margin
    )
    expected = []
    for request_id, count in sample_sizes.items():
        shuffled = sorted(
            (md5(f"3|{request_id}|{n}".encode()).hexdigest(), n)
            for n in range(100, 500)
        )
        expected += [
            (request_id, position, n)
            for position, (_, n) in enumerate(shuffled[:count])
        ]
    assert collect_sorted(sampled_df, "who", "position", "item") == sorted(expected)
