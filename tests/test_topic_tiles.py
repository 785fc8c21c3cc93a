"""Test that tiled multiplication of large cell blocks matches dense matrix multiplication."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from regweave.operators.topics import blocks


def make_block(is_open):
    cells, peaks = ([f"{n:05d}" for n in indices] for indices in np.nonzero(is_open))
    keys = {
        name: np.ones(len(cells), np.int32) for name in (*blocks.BLOCK_KEYS, "n_blocks")
    }
    return blocks.Block(
        blocks._pack_block(pa.table(keys | {"barcode": cells, "peak": peaks}))
    )


@pytest.mark.parametrize("shape", [(2001, 500), (301, 2999)], ids=["tall", "wide"])
def test_large_block_iteration_fits_in_cpu_cache(shape):
    rng = np.random.default_rng(0)
    is_open = rng.random(shape) < 0.1
    cell_weights, peak_weights = (1 + rng.random((n, 10), np.float32) for n in shape)
    block = make_block(is_open)
    ratios = is_open / (np.float64(cell_weights) @ peak_weights.T)
    cell_counts, peak_counts = block.assign(cell_weights, peak_weights)
    np.testing.assert_allclose(
        cell_counts, cell_weights * (ratios @ peak_weights), rtol=1e-5
    )
    np.testing.assert_allclose(
        peak_counts, peak_weights * (ratios.T @ cell_weights), rtol=1e-5
    )

    tracemalloc.start()
    try:
        block.assign(cell_weights, peak_weights)
        _, max_memory_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert max_memory_bytes < 1.5 * 2**20
