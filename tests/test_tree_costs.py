"""Test that tree fitting avoids unnecessary cell scans and shuffles of matrix entries."""

import numpy as np

from regweave.operators import importance, trees
from regweave.operators.matrices import CellMatrix
from regweave.settings import ForestSettings
from tests.test_bundles import shuffled_columns


def fit_ensemble(params, n_cells):
    rng = np.random.default_rng(0)
    bins = trees.BinnedPredictors(
        rng.integers(3, size=(4, n_cells), dtype=np.uint8), np.full(4, 2)
    )
    ensemble = trees.Ensemble.unfitted(bins.owners, np.ones((4, 2), bool), params)
    y = rng.normal(size=(2, n_cells))
    sampling_keys = rng.integers(-(2**63), 2**63, n_cells)
    trees.fit(ensemble, bins, y, sampling_keys, params)
    return ensemble


def test_large_forests_aggregate_only_sampled_cells_in_float32(monkeypatch):
    calls = []
    original_sum_above = trees.BinnedPredictors.sum_above

    def spy_sum_above(bins, values):
        calls.append((values.shape[-1], values.dtype))
        return original_sum_above(bins, values)

    monkeypatch.setattr(trees.BinnedPredictors, "sum_above", spy_sum_above)
    params = trees.TreeParams(2, 3, 1.0, 1.0, 5, seed=1, is_bagged=True)
    chunked_ensemble = fit_ensemble(params, 50_000)
    assert all(n_cells < 33_000 and dtype == np.float32 for n_cells, dtype in calls)
    monkeypatch.setattr(trees, "CELLS_AT_ONCE", 50_000)
    assert all(map(np.array_equal, chunked_ensemble, fit_ensemble(params, 50_000)))
    assert chunked_ensemble.removed.any()


def test_fit_handles_empty_bootstrap_sample():
    assert not fit_ensemble(
        trees.TreeParams(20, 2, 1.0, 1.0, 1, seed=1, is_bagged=True), 1
    ).removed.any()


def test_predictors_are_encoded_before_replication_to_batches(spark, capsys):
    cells_df = spark.range(30).selectExpr(
        "1L AS sample_id", "string(id) AS barcode", "id"
    )
    entries_df = cells_df.selectExpr(
        "sample_id",
        "barcode",
        "explode(array('a', 'b')) AS feature",
        "double(id % 3 + 1) AS value",
    )
    matrix = CellMatrix.of(entries_df, cells_df)
    links_df = spark.createDataFrame(
        [(1, "a", "b")], "sample_id long, predictor string, target string"
    )
    result_df = importance.with_importance(
        links_df, matrix, matrix, ForestSettings(), 1
    )
    assert not [
        cols
        for cols in shuffled_columns(result_df, capsys)
        if {"panel", "value"} <= cols
    ]
    assert result_df.first().importance == 1
