"""Tests for correlations, feature importances and the link selection based on them."""

from dataclasses import replace
from hashlib import md5
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from regweave.execution import materialize
from regweave.operators import (
    correlation,
    dense_blocks,
    importance,
    permutation,
    regulons,
    tree_rounds,
    trees,
)
from regweave.operators.matrices import CELL_KEYS, CellMatrix
from regweave.settings import (
    PERMISSIVE,
    BoostingSettings,
    ForestSettings,
    RegulonSettings,
)
from tests.support import collect_sorted

LINKS_SCHEMA = "sample_id long, predictor string, target string"
N_CELLS = 600


def to_sparse_matrix(spark, table):
    """Convert a cell-by-feature pandas DataFrame to a sparse ``CellMatrix`` for sample 1."""
    entries = [
        (1, f"c{cell}", name, float(v))
        for (cell, name), v in table.stack().items()
        if v
    ]
    entries_df = spark.createDataFrame(
        entries, "sample_id long, barcode string, feature string, value double"
    )
    cells = spark.createDataFrame([(1, f"c{cell}") for cell in table.index], CELL_KEYS)
    return CellMatrix.of(materialize(entries_df), materialize(cells))


@pytest.fixture(scope="module")
def tables():
    rng = np.random.default_rng(8)
    x = pd.DataFrame(rng.poisson(0.8, (N_CELLS, 6)), columns=list("abcdef"))
    x["signed"] = rng.integers(-2, 3, N_CELLS) * 0.1
    x["constant"] = 0.1
    noise = rng.poisson(0.3, (4, N_CELLS))
    y = pd.DataFrame(
        {
            "follows a": 3 * x["a"] + noise[0],
            "shuns b": 4 * (x["b"] == 0) + noise[1],
            "needs c and d": 6 * ((x["c"] > 0) & (x["d"] > 0)) + noise[2],
            "bends with signed": 100 * x["signed"] ** 2 + noise[3],
            "flat": 0.7,
        }
    )
    return x, y


@pytest.fixture(scope="module")
def matrices(spark, tables):
    return [to_sparse_matrix(spark, table) for table in tables]


@pytest.fixture(scope="module")
def links(spark, tables):
    return materialize(
        spark.createDataFrame(
            [(1, p, t) for p in tables[0] for t in tables[1]], LINKS_SCHEMA
        )
    )


def assert_correlations(rows, x, y):
    assert len(rows) == x.shape[1] * y.shape[1]
    for row in rows:
        if row.predictor == "constant" or row.target == "flat":
            assert row.rho is None
        else:
            assert row.rho == pytest.approx(
                x[row.predictor].corr(y[row.target]), abs=1e-9
            )


def test_pearson_across_multiple_blocks_and_batches(tables, matrices, monkeypatch):
    monkeypatch.setattr(correlation, "CELLS_PER_BLOCK", 50)
    monkeypatch.setattr(correlation, "TARGETS_PER_BATCH", 2)
    assert_correlations(correlation.correlate_all(*matrices).collect(), *tables)


def test_pearson_for_candidate_links(tables, matrices, links):
    assert_correlations(
        correlation.correlate_links(*matrices, links).collect(), *tables
    )


def test_spearman_ranks_zeros_between_negative_and_positive(
    tables, matrices, links, either_plan
):
    actual = correlation.correlate_links(
        *map(correlation.as_ranks, matrices), links
    ).collect()
    assert_correlations(actual, *(table.rank() for table in tables))


@pytest.mark.parametrize("all_linked", [True, False])
def test_boosting_recovers_true_regulators(matrices, links, all_linked):
    settings = BoostingSettings()
    result = importance.with_importance(
        links, *matrices, settings, 1, all_linked
    ).toPandas()
    scores = result.pivot(index="predictor", columns="target", values="importance")
    assert list(scores.sum()) == pytest.approx(
        [0 if target == "flat" else 1 for target in scores]
    )
    assert not scores.loc["constant"].any()
    assert scores["follows a"]["a"] > 0.95
    assert scores["shuns b"]["b"] > 0.95
    assert scores["bends with signed"]["signed"] > 0.95
    assert scores["needs c and d"][["c", "d"]].min() > 0.3


@pytest.fixture(scope="module")
def fractional(spark):
    """A continuous predictor and its noisy proxies, with a median-step target and a weak target."""
    rng = np.random.default_rng(4)
    signal = rng.gamma(2, size=N_CELLS)
    proxies = {f"proxy {n}": signal + rng.normal(0, 5, N_CELLS) for n in range(3)}
    x = pd.DataFrame({"true": signal} | proxies)
    noise = rng.normal(size=(2, N_CELLS))
    y = (
        pd.DataFrame({"upper": 3.0 * (signal > np.median(signal)), "weak": signal / 9})
        + noise.T
    )
    pairs = spark.createDataFrame([(1, p, t) for p in x for t in y], LINKS_SCHEMA)
    return materialize(pairs), to_sparse_matrix(spark, x), to_sparse_matrix(spark, y)


def test_spearman_aggregates_across_cell_blocks(spark, monkeypatch):
    monkeypatch.setattr(dense_blocks, "ENTRIES_PER_BLOCK", 60)
    rng = np.random.default_rng(3)
    # Counts have few distinct values, which are sent to every block. Continuous data is pre-ranked.
    peaks = pd.DataFrame(rng.poisson(0.8, (90, 3)), columns=list("abc"), dtype=float)
    genes = pd.DataFrame(
        rng.normal(size=(90, 3)) * (peaks > 0).values, columns=list("xyz")
    )
    pairs = ["ax", "ay", "az", "bz", "cx", "cz"]
    links = spark.createDataFrame([(1, *pair) for pair in pairs], LINKS_SCHEMA)
    ranked = (
        correlation.as_ranks(to_sparse_matrix(spark, table)) for table in (peaks, genes)
    )
    actual = collect_sorted(
        correlation.correlate_links(*ranked, links), "predictor", "target", "rho"
    )
    expected = [peaks[peak].rank().corr(genes[gene].rank()) for peak, gene in pairs]
    assert [rho for *_, rho in actual] == pytest.approx(expected, abs=1e-9)


def test_split_thresholds_cover_continuous_predictor_range(fractional):
    result = importance.with_importance(*fractional, BoostingSettings(), 1)
    assert (
        result.where("predictor = 'true' AND target = 'upper'").first().importance > 0.9
    )


@pytest.mark.parametrize("all_linked", [True, False])
def test_boosting_is_independent_of_block_size(fractional, all_linked, monkeypatch):
    monkeypatch.setattr(tree_rounds, "PREDICTORS_PER_RANGE", 3)
    single_block, multi_block = (
        collect_sorted(importance.with_importance(*fractional, settings, 1, all_linked))
        for settings in (
            BoostingSettings(trees=2, cells_per_block=size) for size in (N_CELLS, 70)
        )
    )
    assert single_block == multi_block and sum(row[3] > 0 for row in single_block) >= 6


def test_multi_block_forest_matches_single_block_in_one_round_per_level(
    matrices, links, monkeypatch
):
    monkeypatch.setattr(tree_rounds, "PREDICTORS_PER_RANGE", 5)
    monkeypatch.setattr(importance, "GENES_WITH_SHARED_PREDICTORS", 1)
    calls = []
    monkeypatch.setattr(
        tree_rounds,
        "materialize",
        lambda *a, **k: calls.append(a) or materialize(*a, **k),
    )
    single_block, multi_block = (
        collect_sorted(
            importance.with_importance(links, *matrices, settings, 1, all_linked=True)
        )
        for settings in (
            ForestSettings(12, 3, cells_per_block=size) for size in (N_CELLS, 250)
        )
    )
    assert single_block == multi_block and len(calls) == 1 + 3
    top_predictor = {
        target: predictor
        for _, predictor, target, _ in sorted(single_block, key=lambda row: row[3])
    }
    assert [top_predictor[gene] for gene in ("follows a", "shuns b")] == ["a", "b"]


@pytest.mark.parametrize(
    "settings, all_linked",
    [(ForestSettings(trees=8), True), (BoostingSettings(trees=2), False)],
)
def test_large_sample_trains_without_distributed_rounds(
    spark, monkeypatch, settings, all_linked
):
    monkeypatch.setattr(
        importance, "grow_in_rounds", lambda *_: pytest.fail("took rounds")
    )
    cells = spark.range(0, 20_000, 1, 1).selectExpr(
        "1L AS sample_id", "string(id) barcode", "id"
    )

    def build_matrix(map_args):
        entries = cells.selectExpr(
            *CELL_KEYS, f"explode(map({map_args})) AS (feature, value)"
        )
        return CellMatrix.of(entries.where("value != 0"), cells)

    data = build_matrix("'cause', id % 3D, 'noise', id % 7D"), build_matrix(
        "'gene', id % 3D * 2"
    )
    links = spark.createDataFrame(
        [(1, "cause", "gene"), (1, "noise", "gene")], LINKS_SCHEMA
    )
    result = importance.with_importance(links, *data, settings, 1, all_linked)
    assert dict(collect_sorted(result, "predictor", "importance"))["cause"] > 0.99


def test_bootstrap_weights_are_independent_poisson_samples():
    params = trees.TreeParams(3, 2, 1.0, None, 1, seed=5, is_bagged=True)
    cell_hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 50_000)
    weights = np.array(
        [trees.cell_weights(cell_hashes, chain, params) for chain in params.chains]
    )
    np.testing.assert_allclose(np.cov(weights), np.eye(3), atol=0.03)
    assert (weights.mean(), (weights == 0).mean()) == pytest.approx(
        (1, np.exp(-1)), abs=0.01
    )


def test_rejects_unknown_learner_method():
    with pytest.raises(ValueError, match="the method of region_to_gene must be one of"):
        PERMISSIVE.updated(learners={"tf_to_gene": "forest", "region_to_gene": "lasso"})


def test_boosting_uses_only_candidate_links_and_is_deterministic(matrices, links):
    candidates = links.where(
        "predictor IN ('e', 'f') OR (predictor, target) = ('a', 'shuns b')"
    )
    repartitioned = [
        replace(matrix, entries=matrix.entries.repartition(5)) for matrix in matrices
    ]
    first, second = (
        collect_sorted(
            importance.with_importance(candidates, *data, BoostingSettings(), 1)
        )
        for data in (matrices, repartitioned)
    )
    assert first == second
    assert sum(row[3] for row in first if row[2] == "follows a") == pytest.approx(1)


@pytest.mark.parametrize("is_bagged, rate", [(False, 0.1), (True, 1.0)])
def test_batched_trees_match_sequential_reference(is_bagged, rate, monkeypatch):
    monkeypatch.setattr(trees, "SIDES_AT_ONCE", 1000)
    rng = np.random.default_rng(3)
    x = rng.integers(0, 5, (200, 4)).astype(float)
    y = rng.normal(size=(200, 3))
    params = trees.TreeParams(
        5, 3, rate, 1.0, 10, seed=0, step=2.0**-24, is_bagged=is_bagged
    )
    expected = np.zeros((4, 3))
    cell_hashes = rng.integers(-(2**63), 2**63, 200)

    def compute_sse(values):
        return ((values - values.mean()) ** 2).sum()

    def grow_tree(gene, residuals, cells, depth):
        splits = [
            (p, x[cells, p] > threshold)
            for p in range(4)
            for threshold in range(4)
            if depth
        ]
        node_values = residuals[cells]
        candidates = [
            (
                compute_sse(node_values)
                - compute_sse(node_values[above])
                - compute_sse(node_values[~above]),
                p,
                above,
            )
            for p, above in splits
            if min(above.sum(), (~above).sum()) >= 10
        ]
        if not candidates:
            residuals[cells] -= rate * node_values.mean()
            return
        gain, predictor, above = max(candidates, key=lambda candidate: candidate[0])
        expected[predictor, gene] += gain * rate * (2 - rate)
        grow_tree(gene, residuals, cells[above], depth - 1)
        grow_tree(gene, residuals, cells[~above], depth - 1)

    for gene in range(3):
        residuals = y[:, gene] - y[:, gene].mean()
        for chain in params.chains if is_bagged else params.chains * 5:
            sampled_cells = np.repeat(
                np.arange(200), np.int64(trees.cell_weights(cell_hashes, chain, params))
            )
            grow_tree(
                gene, residuals.copy() if is_bagged else residuals, sampled_cells, 3
            )
        sse_reduction = compute_sse(y[:, gene]) - compute_sse(residuals)
        assert is_bagged or expected[:, gene].sum() == pytest.approx(sse_reduction)
    bins = trees.BinnedPredictors(np.uint8(x.T), np.full(4, 4))
    ensemble = trees.Ensemble.unfitted(bins.owners, np.ones((4, 3), bool), params)
    standardized = (y - y.mean(axis=0)) / y.std(axis=0)
    trees.fit(ensemble, bins, standardized.T, cell_hashes, params)
    np.testing.assert_allclose(ensemble.reductions * y.var(axis=0), expected, rtol=1e-4)


def test_selects_top_links_per_peak(spark):
    correlations = [
        ("g1", "p", 0.9),
        ("g2", "p", -0.5),
        ("g2", "q", 0.04),
        ("g3", "p", 0.3),
    ]
    df = spark.createDataFrame(
        [(1, *link) for link in correlations], ["sample_id", "gene", "peak", "rho"]
    )
    settings = RegulonSettings(percentiles=(), top_per_gene=(), top_per_peak=(2,))
    selected = regulons.select_links(regulons.with_squared_rho_importance(df), settings)
    assert collect_sorted(selected, "gene", "rule", "link_sign") == [
        ("g1", "peak_top2", "+"),
        ("g2", "peak_top2", "-"),
    ]


def test_orders_links_by_importance_times_abs_correlation(spark):
    links = spark.createDataFrame(
        [(1, "x", "important", 0.6, 0.1), (1, "x", "correlated", 0.4, -0.9)],
        "sample_id long, owner string, name string, importance double, rho double",
    )
    order = "importance_x_abs_rho"
    settings = RegulonSettings(percentiles=(), top_per_gene=(1,), order_peaks_by=order)
    peaks = links.withColumnsRenamed({"owner": "gene", "name": "peak"})
    genes = links.withColumnsRenamed({"owner": "tf", "name": "gene"})
    assert collect_sorted(regulons.select_links(peaks, settings), "peak") == [
        ("correlated",)
    ]
    assert collect_sorted(
        regulons.rank_genes_per_tf(genes, order).where("place = 1"), "gene"
    ) == [("correlated",)]


def reference_enrichment_score(importances, gene_set):
    total = sum(importances[rank] for rank in gene_set)
    running_sum, max_deviation = 0.0, 0.0
    for rank, weight in enumerate(importances if total else []):
        running_sum += (
            weight / total
            if rank in gene_set
            else -1 / (len(importances) - len(gene_set))
        )
        max_deviation = max(max_deviation, round(running_sum, 9), key=abs)
    return max_deviation


def test_permutation_p_values_approximate_exact_p_values(spark, monkeypatch):
    monkeypatch.setattr(permutation, "PLACES_PER_STEP", 3000)
    importances = [0.5, 0.3, 0.3, 0.1, 0.05, 0.02, 0.01, 0.0, 0.0, 0.0]
    gene_sets = [
        (0,),
        (8,),
        (0, 1, 2),
        (1, 4, 6),
        (7, 8, 9),
        (0, 3, 5, 6, 9),
        tuple(range(10)),
    ]
    modules = spark.createDataFrame(
        [
            (1, "tf", len(genes), reference_enrichment_score(importances, genes))
            for genes in gene_sets
        ],
        "sample_id long, tf string, n_genes int, es double",
    )
    rankings = spark.createDataFrame(
        [
            (1, tf, rank + 1, weight)
            for tf in ("tf", "no module")
            for rank, weight in enumerate(importances)
        ],
        "sample_id long, tf string, place int, strength double",
    )
    actual = collect_sorted(permutation.with_p_values(modules, rankings, 1000, 666))
    assert len(actual) == len(gene_sets)
    assert actual == collect_sorted(
        permutation.with_p_values(modules, rankings.repartition(3), 1000, 666)
    )
    for _, _, size, score, p_value in actual:
        exceedances = [
            reference_enrichment_score(importances, s) >= score
            for s in combinations(range(10), size)
        ]
        assert p_value == pytest.approx(np.mean(exceedances), abs=0.05)
