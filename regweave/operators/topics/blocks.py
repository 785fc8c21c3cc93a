"""Partition each sample's open entries by cell into blocks that each fit in one task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from regweave.execution import materialize, register_pickle_by_value
from regweave.operators.arrays import (
    to_single_row_list,
    get_label_indices,
    repeat_key_columns,
    filter_equal,
    sorted_labels,
    to_matrix,
)
from regweave.operators.bundles import apply_grouped
from regweave.operators.joins import salted_join

register_pickle_by_value(__name__)

BLOCK_KEYS = ["sample_id", "block"]
ITEM_KEYS = ["sample_id", "axis", "item"]
MAX_BLOCKS_EXPR = "max(n_blocks)"

# At or above this density, matrix multiplication is faster than gathering individual entries.
DENSITY_THRESHOLD = 0.03
VALUES_PER_CHUNK = 1 << 20

# Blocks that exceed a core's CPU cache are multiplied in tiles. The tiles are small enough for
# BLAS to process in place, without first copying both operands.
CACHED_POSITIONS = 1 << 18
PEAKS_PER_TILE = 640
PRODUCTS_PER_TILE = 1_000_000


def build_cell_blocks(
    open_entries: DataFrame, entries_per_block: int, bound: int | None = None
) -> DataFrame:
    """Return one dictionary-encoded row per block of about ``entries_per_block`` entries.

    Model fitting makes many passes over the data; this encoding moves one to four bytes per entry
    per pass. The per-sample count is skipped if ``bound``, a known upper bound on a sample's
    entries, guarantees that every sample fits in one block.
    """
    if bound is not None and bound <= entries_per_block:
        with_block_counts = open_entries.selectExpr("*", "1 AS n_blocks")
    else:
        n_blocks = expr(f"int(ceil(count(*) / {entries_per_block})) AS n_blocks")
        large_samples = materialize(
            open_entries.groupBy("sample_id").agg(n_blocks).where("n_blocks > 1")
        )
        with_block_counts = salted_join(
            open_entries, large_samples, "sample_id", col("barcode"), "64", "left"
        )
    block_expr = "int(pmod(xxhash64(barcode), n_blocks)) AS block"
    with_block_ids = with_block_counts.fillna(1, ["n_blocks"]).selectExpr(
        "*", block_expr
    )
    schema = (
        "sample_id bigint, block int, n_blocks int, barcodes array<string>, peaks array<string>, "
        "cell_sizes binary, peak_numbers binary"
    )
    return apply_grouped(with_block_ids, BLOCK_KEYS, _pack_block, schema)


def explode_block_items(blocks: DataFrame) -> DataFrame:
    """Explode each block's cells and peaks into rows with ``axis`` and ``item`` columns."""
    keys = [column for column in (*BLOCK_KEYS, "n_topics") if column in blocks.columns]
    cells = blocks.selectExpr(*keys, "'cell' AS axis", "explode(barcodes) AS item")
    return cells.union(
        blocks.selectExpr(*keys, "'peak' AS axis", "explode(peaks) AS item")
    )


class Block:
    """A :func:`build_cell_blocks` row decoded in a task. Entries are ordered by cell, then peak."""

    def __init__(self, row: pa.Table) -> None:
        self.names = {"cell": row["barcodes"][0].values, "peak": row["peaks"][0].values}
        self.shape = n_cells, n_peaks = len(self.names["cell"]), len(self.names["peak"])
        cell_sizes = np.frombuffer(row["cell_sizes"][0].as_py(), np.int32)
        self.cells = np.repeat(np.arange(n_cells), cell_sizes)
        self.peaks = np.frombuffer(
            row["peak_numbers"][0].as_py(), np.min_scalar_type(n_peaks)
        )

    def vectors(self, rows: pa.Table, axis: str, column: str, width: int) -> np.ndarray:
        """Convert a list column to a matrix over the block's cells or peaks; missing items are 0."""
        matrix = np.zeros((len(self.names[axis]), width))
        if len(rows):
            rows = filter_equal(rows, "axis", axis)
            matrix[get_label_indices(rows["item"], self.names[axis])] = to_matrix(
                rows[column], width
            )
        return matrix

    def assign(self, cell_weights: np.ndarray, peak_weights: np.ndarray) -> tuple:
        """Soft-assign entries to topics and return the expected counts per cell and per peak."""
        if self._dense is not None:
            compute_sums = (
                _untiled_sums if self._dense.size <= CACHED_POSITIONS else _tiled_sums
            )
            per_cell, per_peak = compute_sums(self._dense, cell_weights, peak_weights)
            return cell_weights * per_cell, peak_weights * per_peak
        inverse_probs = 1 / self.probabilities(cell_weights, peak_weights)
        peak_order, cell_offsets, peak_offsets = self._runs

        def sum_segments(
            weights: np.ndarray,
            indices: np.ndarray,
            scale: np.ndarray,
            offsets: np.ndarray,
        ):
            topics = np.ascontiguousarray(weights.T)
            return np.stack(
                [np.add.reduceat(topic[indices] * scale, offsets) for topic in topics],
                axis=1,
            )

        per_cell = sum_segments(
            peak_weights, self.peaks.astype(np.intp), inverse_probs, cell_offsets
        )
        cell_indices = self.cells[peak_order].astype(np.intp)
        per_peak = sum_segments(
            cell_weights, cell_indices, inverse_probs[peak_order], peak_offsets
        )
        return cell_weights * per_cell, peak_weights * per_peak

    def probabilities(
        self, cell_weights: np.ndarray, peak_weights: np.ndarray
    ) -> np.ndarray:
        """Return each entry's probability under the given model weights."""
        chunk_probs = (
            np.einsum(
                "ij,ij->i",
                cell_weights[self.cells[chunk]],
                peak_weights[self.peaks[chunk]],
            )
            for chunk in _chunk_slices(len(self.cells), cell_weights.shape[1])
        )
        return np.concatenate(list(chunk_probs))

    @cached_property
    def _dense(self) -> np.ndarray | None:
        if len(self.cells) < DENSITY_THRESHOLD * self.shape[0] * self.shape[1]:
            return None
        matrix = np.zeros(self.shape, bool)
        matrix[self.cells, self.peaks] = True
        return matrix

    @cached_property
    def _runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        peak_order = np.argsort(self.peaks, kind="stable")
        cell_offsets = np.searchsorted(self.cells, np.arange(self.shape[0]))
        return (
            peak_order,
            cell_offsets,
            np.searchsorted(self.peaks[peak_order], np.arange(self.shape[1])),
        )


def _untiled_sums(is_open: np.ndarray, cells: np.ndarray, peaks: np.ndarray) -> tuple:
    """For each cell and peak, sum the other axis's weights divided by each open entry's probability."""
    inverse_probs = cells @ peaks.T
    np.divide(is_open, inverse_probs, out=inverse_probs)
    return inverse_probs @ peaks, inverse_probs.T @ cells


def _tiled_sums(is_open: np.ndarray, cells: np.ndarray, peaks: np.ndarray) -> tuple:
    """Compute :func:`_untiled_sums` in tiles so intermediate results stay in the CPU cache."""
    per_cell = np.zeros_like(cells)
    per_peak = np.empty_like(peaks)
    n_peak_slices = -(-len(peaks) // PEAKS_PER_TILE)
    for peak_slice in _chunk_slices(len(peaks), 1, -(-len(peaks) // n_peak_slices)):
        by_peak = peaks[peak_slice]
        by_topic = np.ascontiguousarray(peaks[peak_slice].T)
        sums = np.zeros_like(by_topic)
        for cell_slice in _chunk_slices(len(cells), by_peak.size, PRODUCTS_PER_TILE):
            inverse_probs = cells[cell_slice] @ by_topic
            np.divide(is_open[cell_slice, peak_slice], inverse_probs, out=inverse_probs)
            per_cell[cell_slice] += inverse_probs @ by_peak
            sums += cells[cell_slice].T @ inverse_probs
        per_peak[peak_slice] = sums.T
    return per_cell, per_peak


def _chunk_slices(
    n_rows: int, width: int, max_values: int = VALUES_PER_CHUNK
) -> list[slice]:
    step = max(max_values // width, 1)
    return [slice(start, start + step) for start in range(0, n_rows, step)]


def _pack_block(entries: pa.Table) -> pa.Table:
    barcodes = sorted_labels(entries["barcode"])
    peaks = sorted_labels(entries["peak"])
    cell_indices = get_label_indices(entries["barcode"], barcodes)
    peak_indices = get_label_indices(entries["peak"], peaks)
    ordered_peak_indices = np.sort(
        np.int64(cell_indices) * len(peaks) + peak_indices
    ) % len(peaks)
    packed = {
        "barcodes": to_single_row_list(barcodes),
        "peaks": to_single_row_list(peaks),
        "cell_sizes": [np.bincount(cell_indices).astype(np.int32).tobytes()],
        "peak_numbers": [
            ordered_peak_indices.astype(np.min_scalar_type(len(peaks))).tobytes()
        ],
    }
    return pa.table(repeat_key_columns(entries, [*BLOCK_KEYS, "n_blocks"], 1) | packed)
