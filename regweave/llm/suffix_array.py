"""Word-level suffix array for finding repeated substrings in pages (Manber and Myers, 1993)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import run_starts

register_pickle_by_value(__name__)


class Repeats(NamedTuple):
    """Substrings, each with one occurrence's start, a length in words and a distinct page count."""

    start: np.ndarray
    length: np.ndarray
    holders: np.ndarray


class SuffixArray:
    """The suffix array (``order``) and longest common prefix (LCP) array (``common``) of ``words``.

    Suffixes end at page boundaries, and ``pages`` must be ascending. Ties are broken by page.
    """

    def __init__(self, words: np.ndarray, pages: np.ndarray) -> None:
        self._pages = pages
        n_pages = pages.max(initial=-1) + 1
        self._room = np.cumsum(np.bincount(pages))[pages] - np.arange(len(words))
        # Terminate each page with a unique sentinel that sorts before all words.
        positions = np.arange(len(words)) + pages
        symbols = np.repeat(np.arange(n_pages), np.bincount(pages) + 1)
        symbols[positions] = words + n_pages
        levels = _rank_by_prefix_doubling(symbols)
        self.order = np.empty(len(words), np.int64)
        self.order[levels[-1][positions] - n_pages] = np.arange(len(words))
        current = positions[self.order[1:]]
        previous = positions[self.order[:-1]]
        self.common = np.append(0, _compute_lcps(levels, current, previous))[
            : len(words)
        ]

    def repeats(self, min_length: int) -> Repeats:
        """Return each distinct ``min_length``-word substring, extended while all occurrences match."""
        starts = np.flatnonzero(self.common < min_length)
        length_bounds = np.where(
            self.common < min_length, self._room[self.order], self.common
        )
        lengths = np.minimum.reduceat(length_bounds, starts)
        groups = np.cumsum(self.common < min_length) - 1
        group_page_keys = np.sort(groups << 32 | self._pages[self.order])
        candidates = Repeats(
            self.order[starts],
            lengths,
            np.bincount(group_page_keys[run_starts(group_page_keys)] >> 32),
        )
        return Repeats(*(column[lengths >= min_length] for column in candidates))


def _rank_by_prefix_doubling(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... symbols until all ranks are unique.

    A rank is the number of smaller suffixes, so only those that are still tied are sorted again.
    """
    ranks = np.zeros(len(symbols), np.int64)
    levels = []
    tied, keys = np.arange(len(symbols)), symbols
    while True:
        order = np.argsort(keys)
        tied, index = tied[order], np.arange(len(tied))
        is_key_start, is_rank_start = (
            np.diff(values, prepend=-1) != 0 for values in (keys[order], ranks[tied])
        )
        ranks[tied] += np.maximum.accumulate(
            index * is_key_start
        ) - np.maximum.accumulate(index * is_rank_start)
        levels.append(ranks.astype(np.int32))
        if is_key_start.all():
            return levels
        tied = tied[~(is_key_start & np.append(is_key_start[1:], True))]
        keys = ranks[tied] << 32 | ranks[tied + 2 ** (len(levels) - 1)]


def _compute_lcps(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    matching_pairs = [np.arange(len(a))]
    lcps = np.zeros(len(a), np.int64)
    for ranks in levels:
        matching_pairs.append(
            matching_pairs[-1][
                ranks[a[matching_pairs[-1]]] == ranks[b[matching_pairs[-1]]]
            ]
        )
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        pairs = matching_pairs[level + 1]
        can_extend = ranks[a[pairs] + lcps[pairs]] == ranks[b[pairs] + lcps[pairs]]
        lcps[pairs[can_extend]] += 2**level
    return lcps
