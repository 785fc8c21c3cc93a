"""Iterative fitting of a single model over many data blocks.

In each iteration, every block emits partial sums under the current model and Spark aggregates
them. The blocks stay in their partitions; only the serialized sums are shuffled.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# ``counts`` is a float32 matrix with one row per index in ``places`` (int32, ascending). Each
# sender is a ``node`` at ``level`` 0 of the reduction tree.
PARTIAL_COUNTS_SCHEMA = "level int, node int, places binary, counts binary"
FAN_IN = 64


@contextmanager
def held_in_place(
    blocks: DataFrame, keys: Sequence[str], tasks: int
) -> Iterator[Callable[..., DataFrame]]:
    """Partition stored ``blocks`` by ``keys`` once and persist them; lost partitions are reread.

    Yields ``apply_cogrouped(df, func, schema)``, which applies ``func`` to each key's blocks and rows.
    """
    partitioned = blocks.repartition(tasks, *keys).sortWithinPartitions(*keys)
    partitioned.persist(StorageLevel.DISK_ONLY)

    def apply_cogrouped(
        df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        cogrouped = partitioned.groupBy(*keys).cogroup(
            df.repartition(tasks, *keys).groupBy(*keys)
        )
        return cogrouped.applyInArrow(func, schema)

    try:
        partitioned.count()
        yield apply_cogrouped
    finally:
        partitioned.unpersist()


def all_reduce(
    partials: DataFrame, keys: Sequence[str], n_senders: int, tasks: int
) -> DataFrame:
    """Replace each sender's partial counts with the per-key totals at the same indices.

    Counts are tree-reduced, ``FAN_IN`` per task, and the totals are scattered back down. Each
    node receives only the indices it contributed. Sums use 64-bit floats, so counts that are
    multiples of a common step give bitwise-identical totals in any order.
    """
    top_level = 0
    while FAN_IN ** (top_level + 1) < n_senders:
        top_level += 1
    reduce_steps = ((level, _reduce_to_parent) for level in range(top_level))
    for level, emit in (
        *reduce_steps,
        *((level, _scatter_to_children) for level in range(top_level, -1, -1)),
    ):
        parent = f"if(level > {level}, node, int(node DIV {FAN_IN})) AS parent"
        keyed = partials.selectExpr("*", f"least(level, {level}) AS tier", parent)
        group_keys = [*keys, "tier", "parent"]
        grouped = keyed.repartition(tasks, *group_keys).groupBy(*group_keys)
        partials = grouped.applyInArrow(
            _make_level_handler(level, emit, keys), partials.schema
        )
    return partials


def serialize_partial_counts(
    level: int, node: int, places: np.ndarray, counts: np.ndarray | None
) -> dict:
    """Serialize a node's counts as one row of ``PARTIAL_COUNTS_SCHEMA``."""
    packed = None if counts is None else counts.astype(np.float32).tobytes()
    return {
        "level": level,
        "node": node,
        "places": np.int32(places).tobytes(),
        "counts": packed,
    }


def to_bytes(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def from_bytes(packed: pa.BinaryScalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(packed.as_py())))


def _make_level_handler(level: int, emit: Callable, keys: Sequence[str]) -> Callable:
    """Build the Arrow UDF for a group of sibling nodes at ``level`` and their parent, if present."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (batch.drop_columns(["tier", "parent"]) for batch in batches)
        first_batch = next(batches)
        if first_batch["level"][0].as_py() < level:
            yield from chain([first_batch], batches)
            return
        (key,), children, totals = (
            first_batch[:1].select(keys).to_pylist(),
            {},
            np.zeros((0, 1)),
        )
        for row in (
            row for batch in chain([first_batch], batches) for row in batch.to_pylist()
        ):
            indices = np.frombuffer(row["places"], np.int32)
            if row["level"] == level:
                children[row["node"]] = indices
            if row["counts"] is not None:
                counts = np.frombuffer(row["counts"], np.float32).reshape(
                    len(indices), -1
                )
                padding = np.subtract(
                    (indices[-1] + 1, counts.shape[1]), totals.shape
                ).clip(0)
                totals = (
                    np.pad(totals, [(0, n) for n in padding])
                    if padding.any()
                    else totals
                )
                totals[indices] += counts
        to_batch = partial(pa.RecordBatch.from_pylist, schema=first_batch.schema)
        yield from (
            to_batch([key | record]) for record in emit(level, children, totals)
        )

    return process_group


def _reduce_to_parent(
    level: int, children: dict[int, np.ndarray], totals: np.ndarray
) -> Iterator[dict]:
    """Emit the sum to the parent, keeping only each child's indices for the scatter phase."""
    all_indices = np.unique(np.concatenate(list(children.values())))
    yield serialize_partial_counts(
        level + 1, min(children) // FAN_IN, all_indices, totals[all_indices]
    )
    yield from (
        serialize_partial_counts(level, node, indices, None)
        for node, indices in children.items()
    )


def _scatter_to_children(
    level: int, children: dict[int, np.ndarray], totals: np.ndarray
) -> Iterator[dict]:
    return (
        serialize_partial_counts(level, node, indices, totals[indices])
        for node, indices in children.items()
    )
