"""Histogram-based regression trees for a batch of genes, grown level by level.

Supports gradient boosting (Friedman 2001) and random forests (Breiman 2001).
:class:`CellTrainingState` computes split histograms for a partition of cells,
:func:`find_best_splits` selects splits from the aggregated histograms, and :class:`Ensemble` stores
them. Residuals are quantized to multiples of a small step, so the sums are bitwise identical
regardless of how the cells are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from math import factorial, prod
from typing import NamedTuple

import numpy as np

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum gain as a fraction of a gene's total squared error. Smaller gains are rounding noise.
MIN_GAIN = 1e-6

# Sentinel split with every cell above it. It provides a node's totals and represents "no split".
ALL_CELLS_SPLIT = 0

SIDES_AT_ONCE = 1 << 23
# Small enough that a chunk's split masks stay in cache and its sums almost always fit in float32.
CELLS_AT_ONCE = 2048
POISSON_CDF = np.cumsum([np.exp(-1) / factorial(k) for k in range(16)])


class TreeParams(NamedTuple):
    """Hyperparameters of the tree ensemble."""

    trees: int
    depth: int
    learning_rate: float
    predictor_share: float | None
    """Probability of sampling a predictor at each node. Defaults to 1 / sqrt(n_predictors)."""
    min_leaf_cells: int
    seed: int
    step: float = 2.0**-10
    """Residual quantization step: a power of two, in standard deviations of the gene."""
    is_bagged: bool = False

    @property
    def chains(self) -> list[range]:
        """Ranges of levels, indexed across all trees, that must be trained sequentially.

        Boosted trees form one chain. Bagged trees are independent and can be trained in parallel.
        """
        n_levels = self.trees * self.depth
        length = self.depth if self.is_bagged else n_levels
        return [range(start, start + length) for start in range(0, n_levels, length)]


class Splits(NamedTuple):
    """The best ``split`` per ``[node, gene]``, with node and upper-child counts and sums."""

    gain: np.ndarray
    split: np.ndarray
    n: np.ndarray
    total: np.ndarray
    upper_n: np.ndarray
    upper: np.ndarray

    @classmethod
    def best_of(cls, candidates: Sequence[Splits]) -> Splits:
        """Select the highest-gain candidate across split ranges, taking the first on ties."""
        stacked = cls(*map(np.stack, zip(*candidates)))
        best_index = stacked.gain.argmax(axis=0)[None]
        return cls(*(np.take_along_axis(field, best_index, 0)[0] for field in stacked))


def find_best_splits(
    histograms: np.ndarray, offered: np.ndarray, params: TreeParams
) -> Splits:
    """Find the best splits allowed by ``offered[node, gene, split]``, using global histograms."""
    n, total = np.float32(histograms[..., ALL_CELLS_SPLIT])
    gains = np.zeros(histograms.shape[1:], np.float32)
    indices = np.flatnonzero(np.broadcast_to(offered, gains.shape))
    upper_n, upper_sum = np.float32(histograms.reshape(2, -1).take(indices, axis=1))
    node_n, node_sum = (
        np.stack([n, total]).reshape(2, -1).take(indices // gains.shape[2], axis=1)
    )
    is_valid = np.minimum(upper_n, node_n - upper_n) >= params.min_leaf_cells
    scale = np.maximum(node_n * upper_n * (node_n - upper_n), 1)
    gains.put(
        indices, is_valid * (node_n * upper_sum - upper_n * node_sum) ** 2 / scale
    )
    gain = gains.max(axis=2)
    gain[gain <= MIN_GAIN * n.sum(axis=0)] = 0
    best = np.where(gain > 0, gains.argmax(axis=2), ALL_CELLS_SPLIT)
    upper_stats = np.float32(
        np.take_along_axis(histograms, best[None, ..., None], 3)[..., 0]
    )
    return Splits(gain, best, n, total, *upper_stats)


class Ensemble(NamedTuple):
    """The trees for a batch of genes, stored in heap order and populated level by level."""

    owners: np.ndarray
    """The predictor index of each split."""
    linked: np.ndarray
    splits: np.ndarray
    """Indexed by ``[tree, node, gene]``. A level with n nodes occupies node indices ``[n, 2n)``."""
    leaves: np.ndarray
    removed: np.ndarray
    """The squared error reduction of each split, in units of the gene's variance."""

    @classmethod
    def unfitted(
        cls, owners: np.ndarray, linked: np.ndarray, params: TreeParams
    ) -> Ensemble:
        shape = params.trees, 2**params.depth, linked.shape[1]
        return cls(
            owners, linked, *(np.zeros(shape, dtype) for dtype in ("i4", "f4", "f4"))
        )

    @property
    def reductions(self) -> np.ndarray:
        """The total squared error reduction per ``[predictor, gene]``."""
        totals = np.zeros(self.linked.shape)
        genes = np.arange(self.linked.shape[1])
        np.add.at(totals, (self.owners[self.splits], genes), self.removed)
        return totals

    def offered(self, level: int, params: TreeParams) -> np.ndarray:
        """Sample a ``[node, gene, predictor]`` mask of candidate predictors for ``level``."""
        fraction = params.predictor_share
        linked = self.linked.T
        if fraction is None:
            fraction = np.maximum(linked.sum(axis=1, keepdims=True), 1) ** -0.5
        shape = 2 ** (level % params.depth), *linked.shape
        return linked & (
            np.random.default_rng([params.seed, level]).random(shape) < fraction
        )

    def take(self, level: int, best: Splits, params: TreeParams) -> None:
        """Record the splits for ``level``, indexed across all trees, and any resulting leaves."""
        (tree, depth), rate = divmod(level, params.depth), params.learning_rate
        nodes = slice(2**depth, 2 * 2**depth)
        self.splits[tree, nodes] = best.split
        self.removed[tree, nodes] = best.gain * rate * (2 - rate)
        if depth + 1 == params.depth:
            sizes = np.maximum(np.concatenate([best.n - best.upper_n, best.upper_n]), 1)
            means = np.concatenate([best.total - best.upper, best.upper]) / sizes
            self.leaves[tree] = rate * means


class BinnedPredictors:
    """Predictors encoded as one-byte bin indices, ``codes[predictor, cell]``.

    A bin index is the number of cut points that a value exceeds. ``ALL_CELLS_SPLIT`` comes first,
    followed by one split per cut point in predictor order.
    """

    def __init__(self, codes: np.ndarray, n_cuts: np.ndarray) -> None:
        self._codes, self._n_cuts, self.owners = codes, n_cuts, self.owners_of(n_cuts)
        offsets = np.repeat(np.cumsum(n_cuts) - n_cuts, n_cuts)
        self._least = np.append(0, np.arange(len(offsets)) - offsets + 1).astype(
            np.uint8
        )

    @staticmethod
    def owners_of(n_cuts: np.ndarray) -> np.ndarray:
        return np.append(0, np.repeat(np.arange(len(n_cuts)), n_cuts)).astype(np.int32)

    def of_cells(self, cells: np.ndarray) -> BinnedPredictors:
        return BinnedPredictors(self._codes.take(cells, axis=1), self._n_cuts)

    def above(
        self, splits: np.ndarray | slice, cells: slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the ``cells`` above the threshold of each of ``splits``."""
        return self._codes[self.owners[splits], cells] >= self._least[splits][..., None]

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values[..., cell]`` above each split, returning ``[..., split]``.

        Partial sums from multiple chunks of cells are accumulated in float64.
        """
        *shape, n_cells = values.shape
        rows = values.reshape(prod(shape), n_cells)
        sums = self._sum_within(rows, slice(CELLS_AT_ONCE))
        for start in range(CELLS_AT_ONCE, n_cells, CELLS_AT_ONCE):
            sums = sums.astype(float, copy=False)
            sums += self._sum_within(rows, slice(start, start + CELLS_AT_ONCE))
        return sums.reshape(*shape, -1)

    def _sum_within(self, rows: np.ndarray, cells: slice) -> np.ndarray:
        """Sum one chunk of cells, building split masks in batches if too large to cache."""
        if len(self.owners) * rows.shape[1] <= SIDES_AT_ONCE:
            return rows[:, cells] @ self._all_sides[:, cells].T
        step = SIDES_AT_ONCE // CELLS_AT_ONCE + 1
        batches = (
            slice(start, start + step) for start in range(0, len(self.owners), step)
        )
        return np.hstack(
            [
                rows[:, cells] @ np.float32(self.above(batch, cells)).T
                for batch in batches
            ]
        )

    @cached_property
    def _all_sides(self) -> np.ndarray:
        return np.float32(self.above(slice(None)))


class CellTrainingState:
    """Node assignments and residuals for a partition of cells while training one chain of levels.

    ``y[gene, cell]`` holds the standardized targets, and ``weights`` holds each cell's weight.
    """

    def __init__(
        self, bins: BinnedPredictors, y: np.ndarray, weights: np.ndarray
    ) -> None:
        self._bins = bins
        self._weights = np.float32(weights)
        self._residuals = np.array(y, np.float32, order="C")
        self._nodes = self._roots = np.broadcast_to(self._weights, (1, *y.shape))
        self._tallied = self._of_parents = self._rounded = None

    def tally(self, params: TreeParams) -> np.ndarray:
        """Compute cell counts and residual sums above each split, as ``[2, node, gene, split]``."""
        if self._of_parents is None:
            nodes = self._nodes
            quantized = np.rint(self._residuals / params.step)
            # float32 is faster, and still exact as long as no chunk's sum can exceed its precision.
            chunk_starts = np.arange(0, quantized.shape[1], CELLS_AT_ONCE)
            abs_sums = np.add.reduceat(
                np.abs(quantized * self._weights), chunk_starts, axis=1
            )
            is_exact = abs_sums.max(initial=0) < 2**23
            self._rounded = quantized * (np.float32 if is_exact else np.float64)(
                params.step
            )
        else:
            nodes = self._nodes[len(self._nodes) // 2 :]
        if len(self._nodes) == 1:
            sums = self._bins.sum_above(
                np.vstack([self._weights, self._weights * self._rounded])
            )
            self._tallied = np.stack(
                np.broadcast_arrays(sums[None, :1], sums[None, 1:])
            )
        else:
            values = np.empty((2, *nodes.shape), self._rounded.dtype)
            values[0] = nodes
            np.multiply(nodes, self._rounded, values[1])
            self._tallied = self._bins.sum_above(values)
        if self._of_parents is not None:
            self._tallied = np.hstack([self._of_parents - self._tallied, self._tallied])
        return self._tallied

    def descend(self, ensemble: Ensemble, level: int, params: TreeParams) -> None:
        """Route cells to child nodes. At the leaves, subtract predictions from the residuals."""
        tree, n = level // params.depth, len(self._nodes)
        children = np.empty((2 * n, *self._residuals.shape), np.float32)
        np.multiply(
            self._nodes,
            self._bins.above(ensemble.splits[tree, n : 2 * n]),
            children[n:],
        )
        np.subtract(self._nodes, children[n:], out=children[:n])
        self._nodes, self._of_parents, self._tallied = children, self._tallied, None
        if 2 * n == 2**params.depth:
            self._residuals -= np.einsum("ng,ngc->gc", ensemble.leaves[tree], children)
            self._nodes, self._of_parents = self._roots, None


def cell_weights(lots: np.ndarray, chain: range, params: TreeParams) -> np.ndarray:
    """Return each cell's weight for a chain: 1 for boosting, or its bootstrap count for bagging.

    Counts are Poisson distributed (Oza and Russell 2001) and derived from each cell's 64-bit random
    key in ``lots``, so partitions draw their parts of one bootstrap sample without coordination.
    """
    if not params.is_bagged:
        return np.ones(len(lots))
    rng = np.random.default_rng([params.seed, chain.start, chain.stop])
    factor, offset = rng.integers(2**64, size=2, dtype=np.uint64)
    return np.searchsorted(
        POISSON_CDF, (lots.view(np.uint64) * (factor | 1) + offset) / 2.0**64
    )


def fit(
    ensemble: Ensemble,
    bins: BinnedPredictors,
    y: np.ndarray,
    lots: np.ndarray,
    params: TreeParams,
) -> None:
    """Fit the ensemble in place. The inputs must contain all cells."""
    for chain in params.chains:
        # Skip out-of-bag cells (about a third), which contribute nothing to the histograms.
        weights = cell_weights(lots, chain, params)
        in_bag = np.flatnonzero(weights)
        in_bag_bins = bins if len(in_bag) == len(lots) else bins.of_cells(in_bag)
        state = CellTrainingState(in_bag_bins, y[:, in_bag], weights[in_bag])
        for level in chain:
            candidate_mask = ensemble.offered(level, params).take(
                ensemble.owners, axis=2
            )
            ensemble.take(
                level,
                find_best_splits(state.tally(params), candidate_mask, params),
                params,
            )
            if level != chain[-1]:
                state.descend(ensemble, level, params)
