"""External-memory induced suffix sorting, based on Bingmann, Fischer and Osipov (2013).

A suffix is *S-type* (``small``) if it sorts before the suffix at the next position, and *L-type*
otherwise. A leftmost S-type (*LMS*) suffix (``valleys``) is an S-type suffix immediately after an
L-type one. Once the LMS suffixes are sorted, an ascending scan induces the rank of each L-type
suffix from the suffix at the next position, and a descending scan does the same for S-type
suffixes. LMS suffixes are sorted by replacing each LMS substring with its rank and recursively
sorting the reduced text.

Pending suffixes are held in a disk-backed priority queue. Each carries a lower bound on its longest
common prefix (LCP) with its neighbour: one more than its inducer's, if their inducers were also
adjacent. The final LCP computation therefore only compares symbols beyond that bound.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
from numpy.typing import DTypeLike

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import sliding_uint64_view
from regweave.llm.spilling import SpillingQueue, Workspace

register_pickle_by_value(__name__)

# Suffix positions, and the LCP length of each suffix with the one listed before it.
Suffixes = tuple[np.ndarray, np.ndarray]

MAX_TEXT_LENGTH = 2**31 - 1

# A queue key packs a suffix's first symbol and a tiebreaker: its inducer's rank, starting at
# FIRST_RANK, or a number of at least SEED for the suffixes that seed a scan. PENDING is a placeholder
# for an inducer whose rank is still being computed. A value packs a position and an LCP length.
TURN_BITS, COMMON_BITS = 33, 32
FIRST_RANK, PENDING, SEED = 2, 2**32 - 2, 2**32
LCP_MASK = 2**COMMON_BITS - 1


class SymbolBuffer:
    """A writable ``symbols`` array, padded so that it can be compared eight bytes at a time."""

    def __init__(self, length: int, dtype: DTypeLike, workspace: Workspace) -> None:
        if length > MAX_TEXT_LENGTH:
            raise ValueError(
                f"a text to sort may have {MAX_TEXT_LENGTH} symbols, not {length}"
            )
        padded = workspace.zeros(length + 8, dtype)
        self.symbols = padded[:length]
        self._words = sliding_uint64_view(padded)

    def common_prefix(
        self,
        a: np.ndarray,
        b: np.ndarray,
        min_lcp: np.ndarray,
        max_lcp: np.ndarray | int,
    ) -> np.ndarray:
        """Return the LCP lengths of suffixes ``a`` and ``b``, from ``min_lcp`` up to ``max_lcp``."""
        itemsize = self.symbols.itemsize
        max_lcp = np.minimum(max_lcp, len(self.symbols) - np.maximum(a, b)) * itemsize
        a = a * itemsize
        b = b * itemsize
        matched_bytes = min_lcp * itemsize
        active = np.flatnonzero(matched_bytes < max_lcp)
        while len(active):
            offsets = matched_bytes[active]
            difference = (
                self._words[a[active] + offsets] ^ self._words[b[active] + offsets]
            )
            offsets += np.bitwise_count(~difference & (difference - np.uint64(1))) >> 3
            matched_bytes[active] = offsets
            active = active[(difference == 0) & (offsets < max_lcp[active])]
        return np.minimum(matched_bytes, max_lcp) // itemsize


def iter_suffixes_descending(
    text: SymbolBuffer, max_lcp: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield suffix array blocks in descending order, with LCP lengths capped at ``max_lcp``."""
    return _complete_lcps(_sort_suffixes(text, max_lcp, workspace), text, max_lcp)


def _complete_lcps(
    suffixes: Iterable[Suffixes], text: SymbolBuffer, max_lcp: int
) -> Iterator[Suffixes]:
    previous = len(text.symbols)
    for positions, min_lcp in suffixes:
        neighbours = np.append(previous, positions[:-1])
        yield positions, text.common_prefix(neighbours, positions, min_lcp, max_lcp)
        previous = positions[-1]


def _sort_suffixes(
    text: SymbolBuffer, max_lcp: int, workspace: Workspace
) -> Iterator[Suffixes]:
    """Yield all suffixes in descending order, with their induced LCP lower bounds."""
    if not len(text.symbols):
        return iter(())
    level = _RecursionLevel(text, workspace)
    return level.induce(_complete_lcps(level.ordered_valleys(max_lcp), text, max_lcp))


class _RecursionLevel:
    """One level of the recursion: a text with its suffix types and LMS positions."""

    def __init__(self, text: SymbolBuffer, workspace: Workspace) -> None:
        self.text = text
        self.symbols = text.symbols
        self.workspace = workspace
        length = len(self.symbols)
        self.is_small = workspace.zeros(length, bool)
        for block in reversed(workspace.blocks(length - 1)):
            symbols = self.symbols[block]
            next_symbols = self.symbols[block.start + 1 : block.stop + 1]
            mismatch_indices = np.where(
                symbols != next_symbols, np.arange(len(symbols)), len(symbols)
            )
            is_ascending = np.append(symbols < next_symbols, self.is_small[block.stop])
            self.is_small[block] = is_ascending[
                np.minimum.accumulate(mismatch_indices[::-1])[::-1]
            ]
        # LMS positions followed by the text length, and a lookup from position to 1-based LMS index.
        self.valleys = workspace.zeros(length // 2 + 1, np.int64)
        self.valley_numbers = workspace.zeros(length, np.int32)
        self.n_valleys = 0
        for block in workspace.blocks(length - 1):
            is_lms = (
                self.is_small[block.start + 1 : block.stop + 1] & ~self.is_small[block]
            )
            lms_positions = np.flatnonzero(is_lms) + block.start + 1
            lms_indices = self.n_valleys + np.arange(len(lms_positions))
            self.valleys[lms_indices], self.valley_numbers[lms_positions] = (
                lms_positions,
                lms_indices + 1,
            )
            self.n_valleys += len(lms_positions)
        self.valleys[self.n_valleys] = length

    def induce(self, lms_suffixes: Iterable[Suffixes]) -> Iterator[Suffixes]:
        """Induce all suffixes in descending order from the LMS suffixes in descending order."""
        return self._scan(self._scan(lms_suffixes, small=False), small=True)

    def ordered_valleys(self, max_lcp: int) -> Iterator[Suffixes]:
        """Yield the LMS suffixes in descending order."""
        reduced_text, sorted_lms, n_distinct = self._name_stretches()
        if n_distinct == self.n_valleys:
            yield from self._unrelated(sorted_lms)
            return
        for indices, lcps in _sort_suffixes(reduced_text, max_lcp, self.workspace):
            yield self.valleys[indices], self.valleys[indices + lcps] - self.valleys[
                indices
            ]

    def _unrelated(self, lms_positions: np.ndarray) -> Iterator[Suffixes]:
        blocks = self.workspace.blocks(self.n_valleys)
        return (
            (lms_positions[block], np.zeros_like(lms_positions[block]))
            for block in blocks
        )

    def _name_stretches(self) -> tuple[SymbolBuffer, np.ndarray, int]:
        """Return the LMS substrings' ranks, positions by descending rank, and distinct count.

        Inducing from LMS suffixes in any order sorts them by their LMS substrings.
        """
        reduced_text = SymbolBuffer(self.n_valleys, np.int32, self.workspace)
        sorted_lms = self.workspace.zeros(self.n_valleys, np.int64)
        n_distinct = offset = previous = previous_length = 0
        for positions, _ in self.induce(self._unrelated(self.valleys)):
            lms_numbers = self.valley_numbers[positions]
            positions = positions[lms_numbers > 0]
            lms_numbers = lms_numbers[lms_numbers > 0]
            if not len(positions):
                continue
            lengths = self.valleys[lms_numbers] + 1 - positions
            max_lcp = lengths * (lengths == np.append(previous_length, lengths[:-1]))
            neighbours = np.append(previous, positions[:-1])
            lcps = self.text.common_prefix(neighbours, positions, 0 * lengths, max_lcp)
            ranks = n_distinct + np.cumsum(lcps < lengths)
            reduced_text.symbols[lms_numbers - 1] = self.n_valleys - ranks
            sorted_lms[offset : offset + len(positions)] = positions
            offset += len(positions)
            n_distinct = ranks[-1]
            previous = positions[-1]
            previous_length = lengths[-1]
        return reduced_text, sorted_lms, n_distinct

    def _scan(self, seeds: Iterable[Suffixes], small: bool) -> Iterator[Suffixes]:
        """Induce S-type suffixes in descending order, or L-type suffixes in ascending order.

        ``seeds`` must be in the opposite order. Only the descending scan includes them in its output.
        """
        queue = self._seeded_queue(seeds, small)
        rank, last_key = FIRST_RANK, PENDING
        while queue:
            keys, values, deferred = self._place(*queue.pop(), rank, last_key, small)
            positions = values >> COMMON_BITS
            induced = values[deferred] - 2**COMMON_BITS + 1
            queue.push(
                self._keys(positions[deferred] - 1, rank + deferred, small), induced
            )
            rank, last_key = rank + len(keys), keys[-1]
            selection = slice(None) if small else (keys & SEED) == 0
            if len(positions := positions[selection]):
                yield positions, values[selection] & LCP_MASK

    def _keys(
        self, positions: np.ndarray, tiebreakers: np.ndarray | int, small: bool
    ) -> np.ndarray:
        scale = np.int64(-(2**TURN_BITS) if small else 2**TURN_BITS)
        return self.symbols[positions] * scale + tiebreakers

    def _seeded_queue(self, seeds: Iterable[Suffixes], small: bool) -> SpillingQueue:
        queue = SpillingQueue(self.workspace)
        tiebreaker = SEED + MAX_TEXT_LENGTH
        # The scan reverses the seed order, so each seed takes the LCP of the next seed in the input.
        for (positions, lcps), (_, next_lcps) in pairwise(chain(seeds, [(None, [0])])):
            keys = self._keys(positions, tiebreaker - np.arange(len(positions)), small)
            queue.push(
                keys, positions << COMMON_BITS | np.append(lcps[1:], next_lcps[0])
            )
            tiebreaker -= len(positions)
        if not small:
            # The empty suffix sorts first and induces the suffix at the last position.
            last = np.array([len(self.symbols) - 1])
            queue.push(self._keys(last, 0, small), last << COMMON_BITS)
        return queue

    def _place(
        self,
        keys: np.ndarray,
        values: np.ndarray,
        base_rank: int,
        last_key: int,
        small: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend a popped block with the suffixes that it induces within its own key range.

        Return the sorted keys and values, and the indices of the entries whose induced
        suffixes must be deferred to the queue.
        """
        n_popped, max_key = len(keys), keys[-1]
        rounds = [(keys, values, np.arange(n_popped))]
        deferred = []
        offset = 0
        while len(values):
            predecessors = (values >> COMMON_BITS) - 1
            inducers = np.flatnonzero(
                (self.is_small[predecessors] == small) & (predecessors >= 0)
            )
            keys = self._keys(predecessors[inducers], PENDING, small)
            in_range = keys < max_key
            deferred.append(offset + inducers[~in_range])
            inducers = inducers[in_range]
            rounds.append(
                (
                    keys[in_range],
                    predecessors[inducers] << COMMON_BITS,
                    offset + inducers,
                )
            )
            offset = offset + len(values)
            values = rounds[-1][1]
        keys, values, inducers = (np.concatenate(column) for column in zip(*rounds))
        ranks = (
            _compute_induced_ranks(keys, inducers) if len(keys) > n_popped else inducers
        )
        keys[n_popped:] += base_rank + ranks[inducers[n_popped:]] - PENDING
        order = np.empty_like(ranks)
        order[ranks] = np.arange(len(ranks))
        keys = keys[order]

        # An inherited LCP is valid only if the suffix and its neighbour have consecutive keys.
        is_consecutive = (np.diff(keys, prepend=last_key) == 1)[ranks]
        lcps, start = values & LCP_MASK, n_popped
        lcps[:n_popped] *= is_consecutive[:n_popped]
        for _, _, sources in rounds[1:]:
            round_slice = slice(start, start := start + len(sources))
            lcps[round_slice] = (lcps[sources] + 1) * is_consecutive[round_slice]
        return keys, (values & ~LCP_MASK | lcps)[order], ranks[np.concatenate(deferred)]


def _compute_induced_ranks(keys: np.ndarray, inducers: np.ndarray) -> np.ndarray:
    """Rank items by key, breaking ties by the rank of their inducers."""
    ranks = np.zeros(len(keys), np.int64)
    ancestors = inducers.copy()
    tied, sort_keys = np.arange(len(keys)), keys
    while len(tied):
        order = np.argsort(sort_keys)
        tied, sort_keys = tied[order], sort_keys[order]
        old_ranks = ranks[tied]
        index = np.arange(len(tied))
        is_group_start = np.append(True, sort_keys[1:] != sort_keys[:-1])
        was_group_start = np.append(True, old_ranks[1:] != old_ranks[:-1])
        offsets = np.maximum.accumulate(index * is_group_start) - np.maximum.accumulate(
            index * was_group_start
        )
        ranks[tied] = old_ranks + offsets
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        sort_keys = ranks[tied] * len(keys) + ranks[ancestors[tied]]
        ancestors[tied] = ancestors[ancestors[tied]]
    return ranks
