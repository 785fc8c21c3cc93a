"""Distributed connected components for graphs of any size.

Each round contracts the edges within each partition into stars, then links each node to its
smallest grandparent. These are the small-star and large-star steps of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014). The edge count never grows, and once
the edges fit in a single task, one final contraction yields the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from regweave.execution import materialize, register_pickle_by_value
from regweave.operators.joins import lookup_join

register_pickle_by_value(__name__)

EDGES = "node long, root long"
IS_CHILD = "node != root"


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return each non-isolated ``node`` with the smallest node in its component as ``root``."""
    edges = materialize(input_edges.toDF("node", "root").where(IS_CHILD).distinct())
    while True:
        n_partitions = 1 + edges.count() // edges_per_task
        # Contracting before the shuffle saves rounds and cuts high-degree nodes to one edge per task.
        contracted = edges.coalesce(n_partitions).mapInArrow(
            partial(_contract_edges, edges_per_task), EDGES
        )
        if n_partitions == 1:
            return materialize(contracted, [edges])
        repartitioned = contracted.where(IS_CHILD).repartition(n_partitions, "node")
        stars = repartitioned.mapInArrow(partial(_contract_edges, math.inf), EDGES)
        edges = materialize(stars.where(IS_CHILD), [edges])
        if _is_star_forest(edges):
            roots = edges.selectExpr("root AS node", "root").distinct()
            return materialize(edges.unionByName(roots), [edges])
        edges = materialize(_link_to_grandparents(edges), [edges])


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_child)")
    nodes = endpoints.groupBy("id").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").count() == 0


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy(col("node").alias("root")).agg(F.min("root").alias("above"))
    joined = lookup_join(edges, parents, "root", "left")
    return joined.selectExpr("node", "coalesce(above, root) AS root").distinct()


def _contract_edges(
    at_once: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars, about ``at_once`` edges at a time. Each root gets a self-loop."""
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_edges := n_edges + len(batch)) >= at_once:
            yield _build_stars(pa.Table.from_batches(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _build_stars(pa.Table.from_batches(buffer))


def _build_stars(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    nodes, pairs = np.unique(endpoints, return_inverse=True)
    pairs = pairs.reshape(2, -1)
    roots = np.arange(len(nodes))
    while pairs.size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        pairs = roots[pairs]
        pairs = pairs[:, pairs[0] != pairs[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
