"""Simple-8b encoding of token ids (Anh and Moffat, 2010), with escapes for outliers.

The top four bits of each 64-bit word are a selector, which gives the number of equal-width values
packed into the other 60. Ids are stored as id + 1. The value 0 is an escape: the id is the next
entry in a separate list. Each block escapes its few unusually wide ids so that they don't increase
the bit width of adjacent values. No word spans two blocks, so blocks decode independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Values per word and bits per value, indexed by selector. The first two encode runs of id 0.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SELECTOR_SHIFT = 60

BLOCK_IDS = 1024
MAX_ESCAPES_PER_BLOCK = 16


class EncodedIds(NamedTuple):
    """Encoded ids. ``offsets`` holds each block's id, word and escape offsets, then the totals."""

    words: np.ndarray
    escapes: np.ndarray
    offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids."""
    values = ids.astype(np.uint64) + np.uint64(1)
    escape_positions = _find_outliers(values)
    values[escape_positions] = 0
    selectors = _choose_selectors(values)
    block_starts = np.arange(0, len(ids), BLOCK_IDS)

    # Each word starts where the previous one ends, so vectorize across blocks rather than words.
    is_word_start = np.zeros(len(ids), bool)
    cursors = block_starts
    block_ends = np.minimum(block_starts + BLOCK_IDS, len(ids))
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        is_active = cursors < block_ends
        cursors = cursors[is_active]
        block_ends = block_ends[is_active]
    word_starts = np.flatnonzero(is_word_start)

    selectors = selectors[word_starts]
    words = selectors.astype(np.uint64) << SELECTOR_SHIFT
    for word_indices, count, width in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            packed |= values[slot:][starts] << slot * width
        words[word_indices] = packed
    bounds = np.append(block_starts, len(ids))
    offsets = [
        bounds,
        np.searchsorted(word_starts, bounds),
        np.searchsorted(escape_positions, bounds),
    ]
    return EncodedIds(
        words, ids[escape_positions].astype(np.uint32), np.stack(offsets, axis=1)
    )


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode the ids of any sequence of complete blocks from their words and escapes."""
    selectors = (words >> SELECTOR_SHIFT).astype(np.uint8)
    counts = COUNTS[selectors]
    word_starts = np.cumsum(counts) - counts
    values = np.ones(counts.sum(), np.uint64)
    for word_indices, count, width in _group_by_selector(selectors):
        starts = word_starts[word_indices]
        packed = words[word_indices]
        for slot in range(count):
            values[slot:][starts] = (packed >> slot * width) & (2**width - 1)
    ids = values.astype(np.uint32) - np.uint32(1)
    ids[values == 0] = escapes
    return ids


def _group_by_selector(selectors: np.ndarray):
    """Yield (word indices, value count, bit width) for each used selector of nonzero width."""
    for selector in np.flatnonzero(
        np.bincount(selectors, minlength=len(WIDTHS)) * WIDTHS
    ):
        yield np.flatnonzero(selectors == selector), int(COUNTS[selector]), int(
            WIDTHS[selector]
        )


def _pad_to_blocks(values: np.ndarray, fill_value: int) -> np.ndarray:
    padding = np.full(-len(values) % BLOCK_IDS, fill_value, values.dtype)
    return np.append(values, padding).reshape(-1, BLOCK_IDS)


def _find_outliers(values: np.ndarray) -> np.ndarray:
    """Return the positions of values exceeding the bit width that fits nearly all their block."""
    blocks = _pad_to_blocks(values, values.max(initial=0))
    cutoff_rank = BLOCK_IDS - 1 - MAX_ESCAPES_PER_BLOCK
    cutoffs = np.partition(blocks, cutoff_rank, axis=1)[:, cutoff_rank]
    max_values = (2**WIDTHS - 1).astype(np.uint64)
    is_outlier = blocks > max_values[np.searchsorted(max_values, cutoffs), None]
    return np.flatnonzero(is_outlier.ravel()[: len(values)])


def _choose_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values within the block."""
    bit_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    bit_widths[values <= 1] ^= 1
    # Sliding maximum over the next ``window_size`` widths; a sentinel column ends each block.
    max_widths = np.pad(
        _pad_to_blocks(bit_widths, 255), ((0, 0), (0, 1)), constant_values=255
    ).ravel()
    selectors = np.full(len(max_widths), len(COUNTS), np.uint8)
    window_size = 1
    for count, width in zip(COUNTS[::-1].tolist(), WIDTHS[::-1].tolist()):
        if step := count - window_size:
            max_widths = np.maximum(max_widths[:-step], max_widths[step:])
            window_size = count
        selectors[: len(max_widths)] -= max_widths <= width
    return selectors.reshape(-1, BLOCK_IDS + 1)[:, :-1].ravel()[: len(values)]
