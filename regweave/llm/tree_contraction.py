"""Compute subtree totals for a forest of any size and shape using parallel tree contraction.

Each round *rakes* all leaves into their parents and then *compresses* an independent set of
single-child nodes (Miller and Reif, 1985). This removes a constant fraction of the nodes, so the
number of rounds is logarithmic in the forest size, regardless of depth. The rounds are then undone
in reverse order, and each compressed node's total is derived from the child that replaced it.

Each live node tracks ``own``, its weight plus everything raked into it, and ``carry``, the weight
compressed into the edge to its parent. Children are partially aggregated before the shuffle, so
even a node with a third of the forest as children causes no task skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct

from regweave.execution import materialize_narrowly
from regweave.figures import measure

N_INTERNAL_NODES = "count_if(degree > 0)"
N_COMPRESSED = "count_if(goes)"


def compute_subtree_totals(
    nodes: DataFrame, weight_columns: Sequence[str]
) -> DataFrame:
    """Sum each of ``weight_columns`` over every ``node`` and its descendants.

    ``nodes`` must have one row per ``node``, with its ``parent`` (null for a root), its ``degree``
    (number of children) and the integer weight columns.
    """
    vectors = _VectorOps(weight_columns)
    live = nodes.select(
        "node",
        "parent",
        "degree",
        vectors.of(lambda name: col(name).cast("long")).alias("own"),
        vectors.of(lambda _: lit(0).cast("long")).alias("carry"),
    )
    rounds = []
    while True:
        raked = _rake(live, vectors, len(rounds))
        remaining = None
        inner = materialize_narrowly(raked, observing=[N_INTERNAL_NODES, N_COMPRESSED])
        if measure(inner, N_COMPRESSED):
            remaining = materialize_narrowly(_compress(inner, vectors))
        rounds.append((live, remaining))
        live = inner.drop("heir", "goes") if remaining is None else remaining
        if not measure(inner, N_INTERNAL_NODES):
            break
    totals, materialized = _get_leaf_totals(live), []
    for round_input, remaining in reversed(rounds):
        if remaining is not None:
            totals = materialize_narrowly(
                _expand(totals, remaining, vectors), replacing=materialized
            )
            materialized = [totals]
        totals = totals.unionByName(_get_leaf_totals(round_input))
    return totals.select("node", "total.*")


class _VectorOps:
    """Element-wise arithmetic on struct columns with one field per weight."""

    def __init__(self, names: Sequence[str]) -> None:
        self._names = names

    def of(self, build_field: Callable[[str], Column]) -> Column:
        return struct(*(build_field(name).alias(name) for name in self._names))

    def added(self, *columns: str) -> Column:
        """Sum the vector columns element-wise, treating nulls as zero."""
        return self.of(
            lambda name: expr(" + ".join(f"nvl({c}.{name}, 0)" for c in columns))
        )


def _get_leaf_totals(live: DataFrame) -> DataFrame:
    return live.where("degree = 0").selectExpr("node", "own AS total")


def _rake(live: DataFrame, vectors: _VectorOps, round_number: int) -> DataFrame:
    """Merge leaves into their parents and flag the internal nodes to compress in ``goes``.

    A non-root node with one remaining child (``heir``) is flagged if its hash is lower than both
    the child's and the parent's, so adjacent nodes are never compressed in the same round.
    """
    child_stats = live.groupBy(col("parent").alias("node")).agg(
        vectors.of(
            lambda n: expr(f"sum(if(degree = 0, own.{n} + carry.{n}, 0))")
        ).alias("raked"),
        expr("count_if(degree > 0) AS n_left"),
        expr("max(if(degree > 0, node, NULL)) AS heir"),
    )
    node_hash, *adjacent_hashes = (
        f"xxhash64({round_number}, {column})" for column in ("node", "parent", "heir")
    )
    compress_expr = f"n_left = 1 AND parent IS NOT NULL AND {node_hash} < least({', '.join(adjacent_hashes)}) AS goes"
    return (
        live.where("degree > 0")
        .join(child_stats.hint("merge"), "node")
        .select(
            "node",
            "parent",
            col("n_left").alias("degree"),
            vectors.added("own", "raked").alias("own"),
            "carry",
            "heir",
            expr(compress_expr),
        )
    )


def _compress(inner: DataFrame, vectors: _VectorOps) -> DataFrame:
    """Replace each flagged node with its only child, recording the removed node in ``replaced``.

    ``gap`` is the removed node's subtree total minus the child's.
    """
    removed = inner.where("goes").selectExpr(
        "heir AS node", "struct(node, parent, own, carry) up"
    )
    return (
        inner.where("NOT goes")
        .join(removed.hint("merge"), "node", "left")
        .select(
            "node",
            coalesce("up.parent", "parent").alias("parent"),
            "degree",
            "own",
            vectors.added("carry", "up.own", "up.carry").alias("carry"),
            col("up.node").alias("replaced"),
            vectors.added("carry", "up.own").alias("gap"),
        )
    )


def _expand(totals: DataFrame, remaining: DataFrame, vectors: _VectorOps) -> DataFrame:
    """Extend the remaining nodes' ``totals`` with the totals of the nodes they replaced."""
    replacements = remaining.where("replaced IS NOT NULL").select(
        "node", "replaced", "gap"
    )
    parent_row = struct(
        col("replaced").alias("node"), vectors.added("total", "gap").alias("total")
    )
    expanded_rows = inline(array(struct("node", "total"), parent_row))
    return (
        totals.join(replacements.hint("merge"), "node", "left")
        .select(expanded_rows)
        .where("node IS NOT NULL")
    )
