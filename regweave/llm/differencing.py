"""Multiway number partitioning by the largest differencing method (Karmarkar and Karp, 1982).

Each piece starts in its own partition, with one window containing it and all others empty. The
two partitions with the largest spread are repeatedly merged, pairing the heaviest windows of one
with the lightest of the other so their imbalances cancel. The final partition has near-equal loads.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)


class Piece(NamedTuple):
    """A span of ``length`` token ids in ``document``, beginning at offset ``start``."""

    document: int
    start: int
    length: int


class Window(NamedTuple):
    """A packed window, ordered by load and then by pieces to break ties deterministically."""

    load: int
    pieces: tuple[Piece, ...]


class Partition(NamedTuple):
    """A min-heap of non-empty ``windows``, with their maximum load in ``heaviest``.

    Empty windows are implicit, so the cost of a merge scales with the smaller partition.
    """

    windows: list[Window]
    heaviest: int

    @classmethod
    def of(cls, piece: Piece) -> Partition:
        return cls([Window(piece.length, (piece,))], piece.length)

    def spread(self, n_windows: int) -> int:
        """Return the maximum load minus the minimum load across ``n_windows`` windows."""
        return self.heaviest - (
            self.windows[0].load if len(self.windows) == n_windows else 0
        )


def fill_windows(
    pieces: Sequence[Piece], capacity: int, max_padding: float
) -> list[Window]:
    """Pack ``pieces`` into windows of at most ``capacity`` tokens. No piece may exceed that size.

    Differencing starts with the minimum possible window count and retries with more windows
    whenever one overflows. Once adding windows would push the padding fraction above
    ``max_padding``, the overflow is instead split into new pieces and merged back in.
    """
    total_tokens = sum(piece.length for piece in pieces)
    n_windows, step = -(-total_tokens // capacity), 1
    max_windows = (
        len(pieces)
        if max_padding >= 1
        else int(total_tokens / (capacity * (1 - max_padding)))
    )
    windows = merge_by_differencing(map(Partition.of, pieces), n_windows)
    while any(window.load > capacity for window in windows):
        if n_windows < max_windows:
            n_windows = min(n_windows + step, max_windows)
            step = 2 * step
            windows = merge_by_differencing(map(Partition.of, pieces), n_windows)
        else:
            trimmed, overflow = zip(
                *(_split_overflow(window, capacity) for window in windows)
            )
            singletons = map(Partition.of, chain.from_iterable(overflow))
            windows = merge_by_differencing(
                [Partition(sorted(trimmed), capacity), *singletons], n_windows
            )
    return sorted(windows, key=lambda window: window.pieces)


def merge_by_differencing(
    partitions: Iterable[Partition], n_windows: int
) -> list[Window]:
    """Merge partitions of ``n_windows`` windows each, largest spread first, until one remains."""
    heap = [
        (-part.spread(n_windows), index, part) for index, part in enumerate(partitions)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partitions(left, right, n_windows)
        heapq.heappush(heap, (-merged.spread(n_windows), index, merged))
    return heap[0][2].windows if heap else []


def _merge_partitions(left: Partition, right: Partition, n_windows: int) -> Partition:
    """Merge windows in opposite load order, pairing the heaviest with the other side's empty ones."""
    small, large = sorted((left.windows, right.windows), key=len)
    overlap = max(len(small) + len(large) - n_windows, 0)
    from_small, from_large = (
        [heapq.heappop(heap) for _ in range(overlap)] for heap in (small, large)
    )
    merged = [
        Window(a.load + b.load, a.pieces + b.pieces)
        for a, b in zip(from_small, from_large[::-1])
    ]
    for window in (*small, *merged):
        heapq.heappush(large, window)
    return Partition(
        large, max(left.heaviest, right.heaviest, *(w.load for w in merged))
    )


def _split_overflow(window: Window, capacity: int) -> tuple[Window, list[Piece]]:
    """Return the window trimmed to capacity and its overflow. Trim already split documents first."""
    if window.load <= capacity:
        return window, []
    retained, overflow, remaining = [], [], capacity
    for document, start, length in sorted(
        window.pieces, key=lambda p: (p.start > 0, -p.length)
    ):
        fit_length = min(length, remaining)
        remaining -= fit_length
        retained += [Piece(document, start, fit_length)] * (fit_length > 0)
        overflow += [Piece(document, start + fit_length, length - fit_length)] * (
            fit_length < length
        )
    return Window(capacity, tuple(retained)), overflow
