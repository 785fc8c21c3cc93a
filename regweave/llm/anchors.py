"""Content-defined anchors for matching identical byte windows across a corpus.

A window's anchor is a substring just over half its length, positioned by the window's minimum
8-byte n-gram hash (a mod-minimizer; Groot Koerkamp and Pibiri, 2024). Identical windows have the
same anchor, and runs of adjacent windows share one, so there are far fewer anchors than bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import (
    sliding_uint64_view,
    get_bytes_and_offsets,
    run_starts,
    splitmix64,
    expand_ranges,
)

register_pickle_by_value(__name__)

GRAM_BYTES = 8
WINDOWS_PER_BATCH = 1 << 15


class AnchorRuns(NamedTuple):
    """Runs of ``length`` adjacent windows sharing an ``anchor``, from offset ``first`` in ``text``.

    ``repeats`` is true if the anchor occurs more than once within the run.
    """

    anchor: np.ndarray
    text: np.ndarray
    first: np.ndarray
    length: np.ndarray
    repeats: np.ndarray

    def where(self, mask: np.ndarray) -> AnchorRuns:
        return self._make(column[mask] for column in self)


class ByteWindows:
    """Fixed-width sliding byte windows over an array of texts."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        data, self._bounds = get_bytes_and_offsets(texts)
        self._grams = sliding_uint64_view(
            np.append(data, np.zeros(width + GRAM_BYTES, np.uint8))
        )
        self._width = width
        self._reach = (width - GRAM_BYTES) // 2

    def runs(self) -> AnchorRuns:
        """Return runs covering each window exactly once. A text's runs depend only on that text."""
        text_offsets = self._bounds
        start_limits = np.maximum(text_offsets[1:] - self._width + 1, text_offsets[:-1])
        boundaries = np.sort(np.append(text_offsets, start_limits))
        batch_starts = range(0, max(text_offsets[-1], 1), WINDOWS_PER_BATCH)
        starts, positions = np.concatenate(
            [self._changes(start, boundaries) for start in batch_starts], axis=1
        )
        lengths = np.diff(starts, append=text_offsets[-1])
        text_idx = np.searchsorted(text_offsets, starts, "right") - 1
        in_bounds = starts < start_limits[text_idx]
        starts = starts[in_bounds]
        positions = positions[in_bounds]
        lengths = lengths[in_bounds]
        text_idx = text_idx[in_bounds]
        anchors = self._fingerprints(positions, self._width - self._reach)
        run_idx = np.union1d(run_starts(anchors), run_starts(text_idx))
        has_repeats = np.minimum.reduceat(positions, run_idx) != np.maximum.reduceat(
            positions, run_idx
        )
        text_idx = text_idx[run_idx]
        lengths = np.add.reduceat(lengths, run_idx)
        return AnchorRuns(
            anchors[run_idx],
            text_idx,
            starts[run_idx] - text_offsets[text_idx],
            lengths,
            has_repeats,
        )

    def singles(self, runs: AnchorRuns) -> AnchorRuns:
        """Expand ``runs`` into single-window runs, each anchored by a hash of the full window."""
        text_idx = np.repeat(runs.text, runs.length)
        starts = expand_ranges(runs.first, runs.length)
        anchors = self._fingerprints(self._bounds[text_idx] + starts, self._width)
        return AnchorRuns(
            anchors, text_idx, starts, np.ones_like(starts), np.zeros(len(starts), bool)
        )

    def _changes(self, start: int, boundaries: np.ndarray) -> np.ndarray:
        """Return window and anchor offsets at each anchor change or boundary in one batch."""
        n_windows = min(WINDOWS_PER_BATCH, self._bounds[-1] - start)
        n_grams = self._width - GRAM_BYTES + 1
        offsets = np.arange(n_windows + n_grams - 1)
        minimizers = self._grams[start : start + len(offsets)] * np.uint64(
            0x9E3779B97F4A7C15
        )
        minimizers = (minimizers.view(np.int64) & -(2**32)) | offsets
        span = 1
        while span < n_grams:
            step = min(span, n_grams - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        positions = minimizers & 0xFFFFFFFF
        positions -= (positions - offsets[:n_windows] > self._reach) * (
            self._width - self._reach - GRAM_BYTES
        )
        is_run_start = np.diff(positions, prepend=-1) != 0
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [start, start + n_windows]))]
            - start
        ] = True
        return start + np.stack([np.flatnonzero(is_run_start), positions[is_run_start]])

    def _fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES):
            hashes = splitmix64(hashes ^ self._grams[starts + offset])
        return hashes.view(np.int64)
