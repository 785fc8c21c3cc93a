"""Arrow and NumPy utilities for processing batches of text on executors."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20
PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—…、。！？"


class Words(NamedTuple):
    """Dictionary-encoded words in order: word i is ``vocabulary[codes[i]]`` in text ``owners[i]``."""

    codes: np.ndarray
    owners: np.ndarray
    vocabulary: pa.Array

    def folded(self) -> Words:
        """Lowercase words and strip surrounding punctuation, preserving punctuation-only words."""
        stripped = pc.utf8_trim(pc.utf8_lower(self.vocabulary), PUNCTUATION)
        normalized = pc.if_else(
            pc.equal(stripped, ""), self.vocabulary, stripped
        ).dictionary_encode()
        codes = normalized.indices.to_numpy()[self.codes]
        return self._replace(codes=codes, vocabulary=normalized.dictionary)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        return digests[self.codes]

    def bounds(self, n_texts: int) -> np.ndarray:
        """Return the starting word offset of each text, followed by the final end offset."""
        return np.searchsorted(self.owners, np.arange(n_texts + 1))


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    nonempty = codes != pc.index(encoded.dictionary, "").as_py()
    return Words(
        codes[nonempty],
        pc.list_parent_indices(tokens).to_numpy()[nonempty],
        encoded.dictionary,
    )


def slice_by_size(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices whose total size exceeds ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [*run_starts(offsets // target_size).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def slice_by_text_bytes(texts: pa.Array) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with a few megabytes of ``text`` each to bound memory usage."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_text_bytes(batch["text"])
        )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64_view(padded: np.ndarray) -> np.ndarray:
    """Return a uint64 view in which element i is the eight bytes starting at byte offset i."""
    return np.ndarray((padded.nbytes - 7,), "<u8", padded, strides=(1,))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of integers."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def dense_codes(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode ``values`` as integer codes below ``len(values)``."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    columns = iter(columns)
    combined = next(columns).copy()
    for column in columns:
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += column
    return splitmix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        hashes[offset : offset + n_windows] for offset in range(width)
    )
