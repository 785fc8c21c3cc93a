"""Blockwise dense multiplication of two sparse matrices over the same cells.

Each sample's cells are partitioned into blocks and its target features into batches. A task
processes one block of one batch against all predictors or, when links are given, one block with
all links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from regweave.execution import register_pickle_by_value
from regweave.figures import measure
from regweave.operators.arrays import (
    get_label_indices,
    repeat_key_columns,
    filter_equal,
    sorted_labels,
)
from regweave.operators.bundles import apply_grouped
from regweave.operators.joins import Layout
from regweave.operators.matrices import CELL_KEYS, FEATURE_KEYS, CellMatrix

register_pickle_by_value(__name__)

LINK_KEYS = ["sample_id", "predictor", "target"]
TASK_KEYS = ["sample_id", "block", "batch"]
PRODUCTS_SCHEMA = "sample_id bigint, predictor string, target string, amount double"

# Limit on predictor values per block. Blocks get fewer cells if they would exceed it.
PREDICTOR_VALUES_PER_BLOCK = 1 << 22

# When links are given, only the targets are converted to a dense matrix.
TARGET_VALUES_PER_BLOCK = 1 << 23
ENTRIES_PER_BLOCK = 1 << 19

# Row types (the ``role`` column) in a link product task: matrix entry, value mapping, requested link.
ENTRY, LEVEL, WANTED = range(3)


def compute_block_products(
    predictors: CellMatrix,
    targets: CellMatrix,
    cells_per_block: int,
    targets_per_batch: int,
) -> DataFrame:
    """Compute the predictor-target dot product (``amount``) per link and cell block, omitting zeros."""
    blocks_by_cells = f"max(n_cells) / {cells_per_block}"
    blocks_by_values = (
        f"max(n_cells) * count_if(NOT is_target) / {PREDICTOR_VALUES_PER_BLOCK}"
    )
    plan = (
        _union_predictors_and_targets(predictors.features, targets.features)
        .groupBy("sample_id")
        .agg(
            expr(
                f"int(ceil(greatest({blocks_by_cells}, {blocks_by_values}))) AS n_blocks"
            ),
            expr(f"int(ceil(count_if(is_target) / {targets_per_batch})) AS n_batches"),
        )
    )
    layout = Layout(plan.where("n_batches > 0"), ["sample_id"])
    entries = _union_predictors_and_targets(predictors.entries, targets.entries)
    target_batch = "array(int(pmod(xxhash64(feature), n_batches)))"
    tasks = layout.add_to(entries, col("barcode")).selectExpr(
        *entries.columns,
        "int(pmod(xxhash64(barcode), n_blocks)) AS block",
        f"explode(if(is_target, {target_batch}, sequence(0, n_batches - 1))) AS batch",
    )
    return apply_grouped(tasks, TASK_KEYS, _multiply, PRODUCTS_SCHEMA)


def compute_link_products(
    predictors: CellMatrix, targets: CellMatrix, links: DataFrame
) -> DataFrame:
    """Like :func:`compute_block_products`, but only for the given distinct ``links``."""
    blocks_by_entries = f"sum(n_stored) / {ENTRIES_PER_BLOCK}"
    blocks_by_values = f"max(n_cells) * count_if(is_target) / {TARGET_VALUES_PER_BLOCK}"
    plan = _union_predictors_and_targets(predictors.features, targets.features).groupBy(
        "sample_id"
    )
    plan = plan.agg(
        expr(
            f"int(ceil(greatest({blocks_by_entries}, {blocks_by_values}))) AS n_blocks"
        )
    )
    layout = Layout(plan, ["sample_id"])
    link_rows = links.selectExpr(
        "sample_id", "predictor AS feature", "target", f"{WANTED}Y AS role"
    )
    rows = _union_predictors_and_targets(
        _values(predictors, layout), _values(targets, layout)
    ).unionByName(link_rows, True)
    cell_block = "array(int(pmod(xxhash64(barcode), n_blocks)))"
    tasks = layout.add_to(rows, struct("barcode", "feature")).selectExpr(
        *rows.columns,
        f"explode(if(role = {ENTRY}, {cell_block}, sequence(0, n_blocks - 1))) AS block",
    )
    return apply_grouped(tasks, TASK_KEYS[:2], _multiply_links, PRODUCTS_SCHEMA)


def build_pair_mask(
    xs: pa.Array, x_names: pa.Array, ys: pa.Array, y_names: pa.Array
) -> np.ndarray:
    """Build a boolean mask of the given pairs. Unknown names map to a discarded padding row or column."""
    mask = np.zeros((len(x_names) + 1, len(y_names) + 1), bool)
    mask[get_label_indices(xs, x_names), get_label_indices(ys, y_names)] = True
    return mask[:-1, :-1]


def _union_predictors_and_targets(
    predictors: DataFrame, targets: DataFrame
) -> DataFrame:
    flagged_targets = targets.selectExpr("*", "true AS is_target")
    return flagged_targets.unionByName(
        predictors.selectExpr("*", "false AS is_target"), True
    )


def _values(matrix: CellMatrix, layout: Layout) -> DataFrame:
    """Return the matrix entries tagged with their ``role``.

    If replicating the levels to every block shuffles less data, return the original entries and
    the levels instead.
    """
    entry_columns = *CELL_KEYS, "feature", "value", f"{ENTRY}Y AS role"
    if matrix.originals is not None:
        levels_with_layout = layout.add_to(matrix.levels, struct("feature", "value"))
        if measure(levels_with_layout, "sum(n_blocks) <= sum(tied)"):
            level_columns = (
                "original AS value",
                "value AS replacement",
                f"{LEVEL}Y AS role",
            )
            originals = matrix.originals.selectExpr(*entry_columns)
            return originals.unionByName(
                matrix.levels.selectExpr(*FEATURE_KEYS, *level_columns), True
            )
    return matrix.entries.selectExpr(*entry_columns)


def _apply_level_values(rows: pa.Table) -> pa.Table:
    """Extract the entries from :func:`_values` rows, mapping their values through any level rows."""
    entries, levels = (filter_equal(rows, "role", role) for role in (ENTRY, LEVEL))
    if not len(levels):
        return entries
    names = levels["feature"].unique()
    values = levels["value"].unique()
    entry_keys, level_keys = (
        np.int64(get_label_indices(table["feature"], names)) * len(values)
        + get_label_indices(table["value"], values)
        for table in (entries, levels)
    )
    replacements = levels["replacement"].take(
        get_label_indices(pa.array(entry_keys), pa.array(level_keys))
    )
    return entries.drop_columns("value").append_column("value", replacements)


def _multiply_links(task: pa.Table) -> pa.Table:
    x, y = (
        _apply_level_values(filter_equal(task, "is_target", is_target))
        for is_target in (False, True)
    )
    barcodes = sorted_labels(task["barcode"])
    x_names = sorted_labels(x["feature"])
    y_names, y = _to_dense_matrix(y, barcodes)
    links = filter_equal(task, "role", WANTED).sort_by("feature")
    pairs = np.array(
        [
            get_label_indices(links["feature"], x_names),
            get_label_indices(links["target"], y_names),
        ]
    )
    predictor_idx, target_idx = pairs[:, pairs.min(axis=0) >= 0]
    feature_idx = get_label_indices(x["feature"], x_names)
    cell_idx = get_label_indices(x["barcode"], barcodes)
    values = x["value"].to_numpy()
    products = np.zeros(len(target_idx))
    # Each iteration processes the next link of every predictor that has links remaining.
    link_offsets = np.arange(len(predictor_idx)) - np.searchsorted(
        predictor_idx, predictor_idx
    )
    for offset in range(link_offsets.max(initial=-1) + 1):
        is_current = link_offsets == offset
        target_by_predictor = np.full(len(x_names), -1)
        target_by_predictor[predictor_idx[is_current]] = target_idx[is_current]
        is_linked = target_by_predictor[feature_idx] >= 0
        feature_idx = feature_idx[is_linked]
        cell_idx = cell_idx[is_linked]
        values = values[is_linked]
        products[is_current] = np.bincount(
            feature_idx, values * y[cell_idx, target_by_predictor[feature_idx]]
        )[predictor_idx[is_current]]
    nonzero_idx = np.flatnonzero(products)
    columns = {
        "predictor": x_names.take(predictor_idx[nonzero_idx]),
        "target": y_names.take(target_idx[nonzero_idx]),
        "amount": products[nonzero_idx],
    }
    return pa.table(repeat_key_columns(task, ["sample_id"], len(nonzero_idx)) | columns)


def _multiply(task: pa.Table) -> pa.Table:
    barcodes = sorted_labels(task["barcode"])
    (x_names, x), (y_names, y) = (
        _to_dense_matrix(filter_equal(task, "is_target", is_target), barcodes)
        for is_target in (False, True)
    )
    products = x.T @ y
    predictor_idx, target_idx = np.nonzero(products)
    columns = {
        "predictor": x_names.take(predictor_idx),
        "target": y_names.take(target_idx),
        "amount": products[predictor_idx, target_idx],
    }
    return pa.table(repeat_key_columns(task, ["sample_id"], len(target_idx)) | columns)


def _to_dense_matrix(
    entries: pa.Table, barcodes: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    names = sorted_labels(entries["feature"])
    matrix = np.zeros((len(barcodes), len(names)))
    indices = get_label_indices(entries["barcode"], barcodes), get_label_indices(
        entries["feature"], names
    )
    matrix[indices] = entries["value"].to_numpy()
    return names, matrix
