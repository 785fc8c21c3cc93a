"""Batched Re-Pair compression (Larsson and Moffat, 2000), with a separate grammar per text.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair repeats.
A replacement only lowers the counts of overlapping pairs. A pair that outranks every pair it
overlaps therefore keeps its count until it is replaced, so all such pairs are replaced in one pass.
A pair that occurs once can never repeat later, so it is excluded from subsequent passes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import dense_codes, run_starts, splitmix64

register_pickle_by_value(__name__)


class Derivation(NamedTuple):
    """Internal nodes of the derivation trees, with positions as word offsets across all texts.

    A node's ``rule`` expands to the words in ``[start, stop)``, and ``boundary`` is the split
    point between its two children. Nodes with the same rule expand to the same words.
    """

    rule: np.ndarray
    start: np.ndarray
    boundary: np.ndarray
    stop: np.ndarray

    def where(self, selector: np.ndarray | slice) -> Derivation:
        return self._make(column[selector] for column in self)


def build_derivation(word_ids: np.ndarray, bounds: np.ndarray) -> Derivation:
    """Compress the texts delimited by ``bounds`` and return their derivation trees.

    Word IDs must be less than ``len(word_ids)`` and must not be shared between texts. The symbols
    remaining after Re-Pair are combined into a balanced tree of single-use rules per text, so
    every gap between two words is the boundary of one node.
    """
    n_words = len(word_ids)
    # A symbol is stored at its first word's offset. A gap uses the offset of the symbol after it.
    symbols = word_ids.astype(np.int64)
    is_start = np.ones(n_words, bool)
    stops = np.arange(n_words) + 1
    prev_starts = np.arange(n_words + 1) - 1
    gaps = np.delete(np.arange(n_words + 1), bounds)
    nodes, n_symbols = [], n_words
    while len(gaps):
        pairs = dense_codes(symbols[prev_starts[gaps]] << 32 | symbols[gaps])
        is_counted = _non_overlapping_mask(gaps, pairs, stops)
        counts = np.bincount(pairs[is_counted])
        is_repeated = counts[pairs] > 1
        gaps = gaps[is_repeated]
        pairs = pairs[is_repeated]
        is_counted = is_counted[is_repeated]
        is_dominant = _dominant_pair_mask(gaps, pairs, counts, stops) & (counts > 1)
        is_merged = is_dominant[pairs] & is_counted
        merged_gaps = gaps[is_merged]
        rules = (n_symbols + np.cumsum(is_dominant) - 1)[pairs[is_merged]]
        node = Derivation(
            rules, prev_starts[merged_gaps], merged_gaps, stops[merged_gaps]
        )
        symbols[node.start], stops[node.start], prev_starts[node.stop] = (
            rules,
            node.stop,
            node.start,
        )
        is_start[merged_gaps] = False
        nodes.append(node)
        gaps = gaps[~is_merged]
        n_symbols = n_symbols + is_dominant.sum()
    nodes.append(_build_balanced_trees(np.flatnonzero(is_start), bounds, n_symbols))
    return Derivation(*map(np.concatenate, zip(*nodes)))


def _non_overlapping_mask(
    gaps: np.ndarray, pairs: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Flag non-overlapping occurrences of each pair: every other one in a run of equal symbols."""
    overlaps_previous = np.append(
        False, (pairs[1:] == pairs[:-1]) & (stops[gaps[:-1]] == gaps[1:])
    )
    index = np.arange(len(gaps))
    return (index - np.maximum.accumulate(index * ~overlaps_previous)) & 1 == 0


def _dominant_pair_mask(
    gaps: np.ndarray, pairs: np.ndarray, counts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Flag pairs that are more frequent than every pair they overlap, breaking ties by hash."""
    overlaps = np.flatnonzero(
        (stops[gaps[:-1]] == gaps[1:]) & (pairs[1:] != pairs[:-1])
    )
    left, right = pairs[overlaps], pairs[overlaps + 1]
    tie_breaker = splitmix64(left.astype(np.uint64)) < splitmix64(
        right.astype(np.uint64)
    )
    left_ranks_lower = np.where(
        counts[left] == counts[right], tie_breaker, counts[left] < counts[right]
    )
    is_dominant = np.ones(len(counts), bool)
    is_dominant[np.where(left_ranks_lower, left, right)] = False
    return is_dominant


def _build_balanced_trees(
    starts: np.ndarray, bounds: np.ndarray, first_rule: int
) -> Derivation:
    """Build a balanced tree for each text over the symbols that begin at ``starts``."""
    symbol_bounds = np.searchsorted(starts, bounds)
    text_indices = np.searchsorted(bounds, starts, "right") - 1
    splits = np.delete(np.arange(len(starts)), run_starts(text_indices))
    positions = splits - symbol_bounds[text_indices[splits]]
    half_widths = positions & -positions
    word_offsets = np.append(starts, bounds[-1])
    stops = word_offsets[
        np.minimum(splits + half_widths, symbol_bounds[text_indices[splits] + 1])
    ]
    return Derivation(
        first_rule + splits, starts[splits - half_widths], starts[splits], stops
    )
