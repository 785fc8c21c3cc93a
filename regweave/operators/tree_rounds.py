"""Distributed tree training for samples with multiple cell blocks, one level per round.

Each block computes histograms of its cells for each node's candidate predictors. These are
downcast to the smallest integer type that fits and shuffled by predictor range. Each range's task
sums them and emits only its best split per node, so no task holds a batch's full histogram. Bin
codes and gene values stay in their partitions; only the small models are shuffled back to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regweave.execution import (
    apply_to_cogroups,
    materialize,
    register_pickle_by_value,
    estimate_task_count,
)
from regweave.operators.arrays import repeat_key_columns, filter_equal
from regweave.operators.rounds import from_bytes, held_in_place, to_bytes
from regweave.operators.trees import (
    ALL_CELLS_SPLIT,
    BinnedPredictors,
    CellTrainingState,
    Ensemble,
    TreeParams,
    Splits,
    find_best_splits,
    cell_weights,
)

register_pickle_by_value(__name__)

BATCH_KEYS = ["sample_id", "batch"]
LANE_KEYS = ["sample_id", "block", "lane"]
RANGE_KEYS = [*BATCH_KEYS, "level", "range"]
RANGE_SCHEMA = "sample_id bigint, batch int, level int, range int, packed binary"
PREDICTORS_PER_RANGE = 128


def grow_in_rounds(
    models: DataFrame, blocks: DataFrame, growth: TreeParams
) -> DataFrame:
    """Train each batch's ``ensemble``. A forest takes as many rounds as one tree has levels.

    A ``lane`` is a group of batches that share a task. For each block and lane, ``blocks`` has one
    row with the ``packed`` bin codes and a null batch, plus one row of gene values per batch.
    """
    n_tasks = estimate_task_count(blocks)
    block_expr = "explode(sequence(0, n_blocks - 1)) AS block"

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _find_best_splits_in_range(batches, growth)

    models = materialize(models)
    with held_in_place(blocks, LANE_KEYS, n_tasks) as cogroup_with_blocks:
        for round_index in range(len(growth.chains[0])):
            replicated_models = models.selectExpr(
                *BATCH_KEYS, "lane", block_expr, "ensemble"
            )
            histograms = cogroup_with_blocks(
                replicated_models,
                partial(_compute_histograms, growth, round_index),
                RANGE_SCHEMA,
            )
            candidate_splits = histograms.repartition(n_tasks, *RANGE_KEYS).groupBy(
                *RANGE_KEYS
            )
            candidate_splits = candidate_splits.applyInArrow(
                select_splits, RANGE_SCHEMA
            )
            updated_models = apply_to_cogroups(
                candidate_splits,
                models,
                BATCH_KEYS,
                partial(_grow_level, growth),
                models.schema,
            )
            models = materialize(updated_models, replacing=[models])
    return models


def _compute_histograms(
    growth: TreeParams, turn: int, block: pa.Table, models: pa.Table
) -> pa.Table:
    rows = []
    if len(models):
        binned_data = from_bytes(block.filter(pc.is_null(block["batch"]))["packed"][0])
        bins = BinnedPredictors(binned_data["codes"], binned_data["n_cuts"])
        is_first_block = block["block"][0].as_py() == 0
    for batch, serialized_ensemble in zip(
        models["batch"].to_pylist(), models["ensemble"]
    ):
        ensemble = Ensemble(**from_bytes(serialized_ensemble))
        y = from_bytes(filter_equal(block, "batch", batch)["packed"][0])["y"]
        for chain in growth.chains:
            state = CellTrainingState(
                bins, y, cell_weights(binned_data["lots"], chain, growth)
            )
            for previous_level in chain[:turn]:
                state.descend(ensemble, previous_level, growth)
            predictor_mask = ensemble.offered(chain[turn], growth)
            payloads = _serialize_by_range(
                state.tally(growth), predictor_mask, bins.owners, is_first_block, growth
            )
            rows += [
                (batch, chain[turn], *indexed_payload)
                for indexed_payload in enumerate(payloads)
            ]
    types = dict.fromkeys(RANGE_KEYS[1:], pa.int32()) | {"packed": pa.binary()}
    columns = pa.array(rows, pa.struct(types)).flatten()
    return pa.table(
        repeat_key_columns(block, ["sample_id"], len(rows)) | dict(zip(types, columns))
    )


def _serialize_by_range(
    histograms: np.ndarray,
    offered: np.ndarray,
    owners: np.ndarray,
    include_layout: bool,
    growth: TreeParams,
) -> Iterator[bytes]:
    """Serialize the candidate predictors' histograms, yielding one payload per predictor range.

    One block sets ``include_layout`` to also send the metadata that identifies the entries.
    """
    for first_predictor in range(0, offered.shape[2], PREDICTORS_PER_RANGE):
        start, stop = 1 + np.searchsorted(
            owners[1:], [first_predictor, first_predictor + PREDICTORS_PER_RANGE]
        )
        layout = {
            "splits": np.append(ALL_CELLS_SPLIT, np.arange(start, stop)),
            "owners": np.append(0, owners[start:stop] - first_predictor),
            "offered": offered[
                ..., first_predictor : first_predictor + PREDICTORS_PER_RANGE
            ],
        }
        cell_counts, sums = histograms[..., layout["splits"]][:, _transfer_mask(layout)]
        stats = {
            "cells": _downcast_integers(cell_counts),
            "steps": _downcast_integers(sums / growth.step),
        }
        yield to_bytes(**stats, **(layout if include_layout else {}))


def _transfer_mask(layout: dict[str, np.ndarray]) -> np.ndarray:
    mask = layout["offered"][..., layout["owners"]]
    mask[..., ALL_CELLS_SPLIT] = True
    return mask


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(-1 - int(np.abs(values).max())))


def _find_best_splits_in_range(
    batches: Iterator[pa.RecordBatch], growth: TreeParams
) -> pa.RecordBatch:
    totals = np.int64(0)
    for batch in batches:
        for payload in map(from_bytes, batch["packed"]):
            totals = totals + np.stack([payload["cells"], payload["steps"]])
            if "offered" in payload:
                layout = payload
    mask = _transfer_mask(layout)
    histograms = np.zeros((2, *mask.shape), np.float32)
    histograms[:, mask] = totals * [[1], [growth.step]]
    best_splits = find_best_splits(histograms, mask, growth)
    best_splits = best_splits._replace(split=layout["splits"][best_splits.split])
    return (
        batch[:1]
        .select(RANGE_KEYS)
        .append_column("packed", [to_bytes(**best_splits._asdict())])
    )


def _grow_level(growth: TreeParams, offers: pa.Table, model: pa.Table) -> pa.Table:
    ensemble = Ensemble(**from_bytes(model["ensemble"][0]))
    for level in pc.unique(offers["level"]).to_pylist():
        payloads = filter_equal(offers, "level", level).sort_by("range")["packed"]
        ensemble.take(
            level,
            Splits.best_of([Splits(**from_bytes(payload)) for payload in payloads]),
            growth,
        )
    serialized_ensemble = to_bytes(**ensemble._asdict())
    return model.drop_columns("ensemble").append_column(
        "ensemble", [[serialized_ensemble]]
    )
