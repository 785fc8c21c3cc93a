"""Partition dense results, such as all motif-region pairs, into tiles of bounded size.

Each side's rows are hashed into buckets and replicated once per bucket of the other side. A tile
is a pair of left and right buckets, so the work is an equi-join or a cogroup on the tile keys.
Nothing is broadcast, and a skewed key gets more tiles rather than larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, collect_set, explode, expr, struct

from regweave.execution import apply_to_cogroups, copartition_by_keys
from regweave.figures import measure
from regweave.operators.joins import Layout

TILE_KEYS = ("_left_band", "_right_band")


@dataclass(frozen=True)
class Axis:
    """One side of a dense result, with one row per item, identified by ``ids``.

    ``band`` is the target number of rows per bucket. ``frame`` is read twice unless its row count
    is given as ``size``.
    """

    frame: DataFrame
    ids: Sequence[str]
    band: int = 256
    size: int | None = None


def build_grid(left: Axis, right: Axis, keys: Sequence[str] = ()) -> DataFrame:
    """Return the Cartesian product of the left and right items within each key."""
    left_tiles, right_tiles = copartition_by_keys(
        _assign_tiles(left, right, keys), *keys, *TILE_KEYS
    )
    # Size estimates ignore replication, so force a sort-merge join to prevent a broadcast.
    return left_tiles.join(right_tiles.hint("merge"), [*keys, *TILE_KEYS]).drop(
        *TILE_KEYS
    )


def build_grid_except(
    left: Axis, right: Axis, excluded_pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return :func:`build_grid` minus ``excluded_pairs``, keeping only the single id of ``right``.

    Right items and exclusions are joined as per-bucket arrays and exploded after the last shuffle,
    so pairs that a downstream filter discards are never joined, sorted or written.
    """
    (id_col,), (left_bucket, right_bucket) = right.ids, TILE_KEYS
    add_bucket_counts = _make_bucket_counter(left, right, keys)
    bucket = _hash_bucket(right, right_bucket)
    right_tiles = add_bucket_counts(right.frame, right.ids).groupBy(
        *keys, f"{left_bucket}s", bucket
    )
    right_tiles = right_tiles.agg(collect_list(id_col).alias("_items")).select(
        "*", _explode_buckets(left_bucket)
    )
    exclusions = add_bucket_counts(excluded_pairs, [*left.ids, id_col]).groupBy(
        *keys, *left.ids, bucket
    )
    exclusions = exclusions.agg(collect_set(id_col).alias("_holes")).hint("merge")
    left_tiles = _replicate_to_tiles(left, add_bucket_counts, *TILE_KEYS).join(
        exclusions, [*keys, *left.ids, right_bucket], "left"
    )
    left_tiles, right_tiles = copartition_by_keys(
        [left_tiles, right_tiles], *keys, *TILE_KEYS
    )
    remaining_expr = (
        f"explode(if(_holes IS NULL, _items, array_except(_items, _holes))) AS {id_col}"
    )
    return left_tiles.join(right_tiles.hint("merge"), [*keys, *TILE_KEYS]).selectExpr(
        *left.frame.columns, remaining_expr
    )


def map_tiles(
    left: Axis,
    right: Axis,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to the left and right rows of each tile. Either side may be empty."""
    return apply_to_cogroups(
        *_assign_tiles(left, right, keys), [*keys, *TILE_KEYS], function, schema
    )


def _assign_tiles(
    left: Axis, right: Axis, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    add_bucket_counts = _make_bucket_counter(left, right, keys)
    return _replicate_to_tiles(
        left, add_bucket_counts, *TILE_KEYS
    ), _replicate_to_tiles(right, add_bucket_counts, *reversed(TILE_KEYS))


def _make_bucket_counter(
    left: Axis, right: Axis, keys: Sequence[str]
) -> Callable[..., DataFrame]:
    """Return a function of ``(df, ids)`` that adds both sides' per-key bucket counts to ``df``."""
    if keys:
        bucket_counts = _count_buckets_per_key(left, right, keys)
        return lambda df, ids: bucket_counts.add_to(df, struct(*ids))
    count_exprs = [
        f"{_count_buckets(axis)} AS {name}s"
        for axis, name in zip((left, right), TILE_KEYS)
    ]
    return lambda df, ids: df.selectExpr("*", *count_exprs)


def _replicate_to_tiles(
    axis: Axis,
    add_bucket_counts: Callable[..., DataFrame],
    bucket_col: str,
    other_bucket_col: str,
) -> DataFrame:
    df = add_bucket_counts(axis.frame, axis.ids)
    return df.select(
        *axis.frame.columns,
        _hash_bucket(axis, bucket_col),
        _explode_buckets(other_bucket_col),
    )


def _hash_bucket(axis: Axis, name: str) -> Column:
    return expr(f"int(pmod(xxhash64({', '.join(axis.ids)}), {name}s))").alias(name)


def _explode_buckets(name: str) -> Column:
    return explode(expr(f"sequence(0, {name}s - 1)")).alias(name)


def _count_buckets(axis: Axis) -> int:
    n_rows = measure(axis.frame) if axis.size is None else axis.size
    return max(1, -(-n_rows // axis.band))


def _count_buckets_per_key(left: Axis, right: Axis, keys: Sequence[str]) -> Layout:
    tagged_keys = left.frame.selectExpr(*keys, "true AS is_left").union(
        right.frame.selectExpr(*keys, "false AS is_left")
    )
    bucket_counts = tagged_keys.groupBy(*keys).agg(
        expr(f"int(ceil(count_if(is_left) / {left.band})) AS _left_bands"),
        expr(f"int(ceil(count_if(NOT is_left) / {right.band})) AS _right_bands"),
    )
    return Layout(bucket_counts.where("_left_bands > 0 AND _right_bands > 0"), keys)
