"""Order MinHash sketches (Marçais et al., 2019) and exact verification of candidate pairs.

A k-mer here is a sequence of consecutive words, labelled with its number of earlier occurrences in
the text. A sketch holds the lowest-ranked k-mers under a random permutation, in text order. Two
texts therefore share a sketch only if both contain its k-mers in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import (
    combine_hashes,
    splitmix64,
    split_words,
    slice_by_text_bytes,
    window_hashes,
)

register_pickle_by_value(__name__)

VALUES_PER_BATCH = 1 << 20
MAX_STRIDE = 1024
BITS_PER_WORD = 4


@dataclass(frozen=True)
class OrderMinHash:
    """Configuration for the near-duplicate threshold and candidate generation.

    The only match criterion is that edit similarity (1 minus the word-level edit distance divided
    by the longer text's word count) is at least ``similarity``. Candidates share one of up to 64
    ``sketches``. With the defaults and randomly distributed edits, long texts become candidates
    with probability above 0.99 at a similarity of 0.85, and about 0.9 at 0.8. Groups of more than
    ``crowd`` candidates are prefiltered with bitmaps, which does not affect the result.
    """

    kmer_words: int = 5
    similarity: float = 0.8
    kmers_per_sketch: int = 2
    sketches: int = 64
    crowd: int = 200
    seed: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.sketches <= 64:
            raise ValueError("there must be 1 to 64 sketches")

    def allowed_edits(self, max_lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for a match, given the longer text's word count."""
        return ((1 - self.similarity) * max_lengths + 1e-9).astype(np.int64)


def hash_word_sequences(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the word hashes of each text, ignoring case and surrounding punctuation."""
    for chunk in slice_by_text_bytes(texts):
        words = split_words(texts[chunk]).folded()
        yield from np.split(
            words.hashes(), words.bounds(chunk.stop - chunk.start)[1:-1]
        )


def hash_labelled_kmers(words: np.ndarray, kmer_words: int) -> np.ndarray:
    """Return a distinct hash per k-mer occurrence, in order. Short texts are padded to one k-mer."""
    if len(words) < kmer_words:
        words = np.append(words, np.zeros(kmer_words - len(words), np.uint64))
    kmers = window_hashes(words, kmer_words)
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        occurrence = np.arange(len(kmers)) - np.searchsorted(sorted_kmers, sorted_kmers)
        kmers[np.argsort(kmers, kind="stable")] += splitmix64(
            occurrence.astype(np.uint64)
        )
    return kmers


def sketch_texts(
    texts: pa.Array, config: OrderMinHash
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch hashes and word count of each text."""
    sketch_indices = np.arange(config.sketches, dtype=np.uint64)
    multipliers = (
        splitmix64(sketch_indices + np.uint64(config.seed << 32)).astype(np.uint32) | 1
    )
    keys = np.empty((len(texts), config.sketches), np.uint64)
    n_words = np.empty(len(texts), int)
    position_weights = (
        splitmix64(np.arange(1, config.kmers_per_sketch + 1, dtype=np.uint64)) | 1
    )
    for row, words in enumerate(hash_word_sequences(texts)):
        kmers = hash_labelled_kmers(words, config.kmer_words)
        min_kmers = kmers[
            _min_kmer_positions(kmers, multipliers, config.kmers_per_sketch)
        ]
        keys[row], n_words[row] = min_kmers @ position_weights, len(words)
    return combine_hashes([keys, sketch_indices]).view(np.int64), n_words


def _min_kmer_positions(
    kmers: np.ndarray, multipliers: np.ndarray, count: int
) -> np.ndarray:
    """Return the sorted positions of the ``count`` lowest-ranked k-mers under each permutation."""
    kmers32 = kmers.astype(np.uint32)
    positions = np.empty((len(multipliers), count), np.int64)
    batch_size = max(VALUES_PER_BATCH // len(kmers), 1)
    for start in range(0, len(multipliers), batch_size):
        permuted = multipliers[start : start + batch_size, None] * kmers32
        for column in positions[start : start + batch_size].T:
            column[:] = permuted.argmin(axis=1)
            permuted[np.arange(len(column)), column] = 0xFFFFFFFF
    return np.sort(positions, axis=1)


def word_bitmaps(texts: pa.Array) -> pa.Array:
    """Build a power-of-two-sized bitmap for each text, hashing each word occurrence to one bit."""
    bitmaps = []
    for words in hash_word_sequences(texts):
        bits = np.zeros(max(64, 1 << (BITS_PER_WORD * len(words)).bit_length()), bool)
        bits[hash_labelled_kmers(words, 1) % len(bits)] = True
        bitmaps.append(np.packbits(bits).tobytes())
    return pa.array(bitmaps, pa.binary())


def edit_distance_lower_bound(
    bitmaps: Sequence[bytes], pairs: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the edit distance for each pair of indices into ``bitmaps``.

    A bit set for only one text implies a word missing from the other, which costs an edit.
    The wider of two bitmaps is OR-folded to the width of the narrower one.
    """
    bitmaps = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps]
    widths = np.array([len(bitmap) for bitmap in bitmaps])[pairs].min(axis=1)
    min_edits = np.zeros(len(pairs), np.int64)
    for width in np.unique(widths).tolist():
        pair_indices = np.flatnonzero(widths == width)
        batch_size = max(VALUES_PER_BATCH // width, 1)
        bitmap_indices, local_pairs = np.unique(
            pairs[pair_indices], return_inverse=True
        )
        folded = np.array(
            [
                np.bitwise_or.reduce(bitmaps[i].reshape(-1, width))
                for i in bitmap_indices
            ]
        )
        for start in range(0, len(pair_indices), batch_size):
            a, b = folded[local_pairs[start : start + batch_size].T]
            missing_counts = (
                np.bitwise_count(diff).sum(axis=1) for diff in (a & ~b, b & ~a)
            )
            min_edits[pair_indices[start : start + batch_size]] = np.maximum(
                *missing_counts
            )
    return min_edits


def _count_shared_kmers(
    kmers: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the k-mers shared by each ``left`` and ``right`` text. Not valid for self-pairs."""
    sizes = np.array([len(text_kmers) for text_kmers in kmers])
    all_kmers = np.concatenate(kmers)
    order = np.argsort(all_kmers)
    text_indices = np.repeat(np.arange(len(kmers)), sizes)[order]
    all_kmers = all_kmers[order]
    is_repeat = np.append(False, all_kmers[1:] == all_kmers[:-1])
    is_shared = is_repeat | np.append(is_repeat[1:], False)
    text_indices = text_indices[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    shared_counts = np.zeros((len(left), len(right)))
    batch_size = max(VALUES_PER_BATCH // len(kmers), 1)
    for start in range(0, columns.max(initial=-1) + 1, batch_size):
        chunk = slice(*np.searchsorted(columns, [start, start + batch_size]))
        incidence = np.zeros((len(kmers), columns[chunk][-1] + 1 - start), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        shared_counts += incidence[left] @ incidence[right].T
    return shared_counts


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the edit distance between ``a`` and ``b`` is at most ``max_edits``.

    The banded alignment tracks the furthest row reachable on each diagonal with the edits so far
    (Ukkonen, 1985). Its cost grows with the actual distance rather than with ``max_edits``.
    """
    target_diagonal = len(b) - len(a)
    if abs(target_diagonal) > max_edits:
        return False
    if abs(target_diagonal) + np.count_nonzero(a[: len(b)] != b[: len(a)]) <= max_edits:
        return True
    sentinels = np.full(2, -len(a) - len(b) - max_edits - 2)
    furthest = np.zeros(1, np.int64)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)
        last_rows = np.minimum(len(a), len(b) - diagonals)
        furthest = np.minimum(furthest, last_rows)
        active = np.flatnonzero(furthest < last_rows)
        stride = 2
        while len(active):
            rows = furthest[active, None] + np.arange(stride)
            is_equal = a.take(rows, mode="clip") == b.take(
                rows + diagonals[active, None], mode="clip"
            )
            prefix_matches = np.logical_and.accumulate(
                is_equal & (rows < last_rows[active, None]), axis=1
            )
            furthest[active] += prefix_matches.sum(axis=1)
            active = active[prefix_matches[:, -1]]
            stride = min(32 * stride, MAX_STRIDE)
        if abs(target_diagonal) <= edits and furthest[target_diagonal + edits] == len(
            a
        ):
            return True
        padded = np.concatenate([sentinels, furthest, sentinels])
        furthest = np.maximum(padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1)
    return False


def find_spanning_edges(
    texts: pa.Array, classes: np.ndarray, candidates: np.ndarray, config: OrderMinHash
) -> list[tuple[int, int]]:
    """Return a minimal set of verified edges connecting all near duplicates in ``candidates``.

    Each candidate is a pair of indices into ``texts``. Texts in the same class are already
    connected. Every word of the longer text that is missing from the other costs an edit, so this
    lower bound skips most failing alignments without introducing false negatives.
    """
    text_indices, pairs = np.unique(candidates, return_inverse=True)
    if not len(text_indices):
        return []
    words = list(hash_word_sequences(texts.take(text_indices)))
    (left, rows), (right, columns) = (
        np.unique(side, return_inverse=True) for side in pairs.T
    )
    shared_counts = _count_shared_kmers(
        [hash_labelled_kmers(hashes, 1) for hashes in words], left, right
    )[rows, columns]
    max_lengths = np.array([len(hashes) for hashes in words])[pairs].max(axis=1)
    max_edits = config.allowed_edits(max_lengths)
    is_viable = max_lengths - shared_counts <= max_edits
    classes, edges = classes[text_indices], []
    for (i, j), edit_limit in zip(
        pairs[is_viable].tolist(), max_edits[is_viable].tolist()
    ):
        if classes[i] != classes[j] and is_within_edit_distance(
            words[i], words[j], edit_limit
        ):
            classes[classes == classes[j]] = classes[i]
            edges.append((text_indices[i], text_indices[j]))
    return edges
