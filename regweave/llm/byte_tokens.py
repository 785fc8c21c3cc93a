"""Batch byte-level BPE tokenization that encodes each distinct word once."""

from __future__ import annotations

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import get_bytes_and_offsets

register_pickle_by_value(__name__)

MAX_CACHED_CHUNKS = 600_000
MAX_CACHED_CHUNK_LENGTH = 40
CHUNKS_PER_CALL = 500

# Byte classes. The byte-level pre-tokenizer never merges punctuation with a preceding letter or
# digit, or whitespace with a preceding non-whitespace character.
SPACE, ALPHANUMERIC, MARK, OTHER = range(4)
_CLASSES = np.full(256, OTHER, np.uint8)
_CLASSES[list(string.whitespace.encode())] = SPACE
_CLASSES[list((string.ascii_letters + string.digits).encode())] = ALPHANUMERIC
_CLASSES[list(string.punctuation.encode())] = MARK

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


class ByteLevelEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    Texts are chunked at guaranteed pre-tokenizer boundaries, and the ids are cached per chunk.
    Other tokenizer types, and texts containing an added token, fall back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._can_chunk = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text."""
        if not self._can_chunk:
            return list(map(self._whole, texts.to_pylist()))
        data, text_offsets = get_bytes_and_offsets(texts)
        chunk_offsets = _chunk_bounds(data, text_offsets)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(chunk_offsets) - 1, buffers
        )
        chunks = chunks.dictionary_encode()
        ids, id_offsets = get_bytes_and_offsets(
            self._coded(chunks.dictionary).take(chunks.indices)
        )
        encoded = np.split(
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets[1:-1])] // 4,
        )
        batch_bytes = data.tobytes()
        for token in (token for token in self._added if token.encode() in batch_bytes):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                encoded[row] = self._whole(texts[row].as_py())
        return encoded

    def _whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def _coded(self, chunks: pa.Array) -> pa.Array:
        chunk_texts = chunks.to_numpy(zero_copy_only=False)
        encoded = list(map(self._remembered.get, chunk_texts))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), CHUNKS_PER_CALL):
            indices = cache_misses[start : start + CHUNKS_PER_CALL]
            for index, ids in zip(indices, self._learn(chunk_texts[indices].tolist())):
                encoded[index] = ids
        return pa.array(encoded, pa.large_binary())

    def _learn(self, chunks: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32).tobytes()
        offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(chunks) + 1))
        ).tolist()
        encoded = [ids[start:stop] for start, stop in zip(offsets, offsets[1:])]
        if len(self._remembered) < MAX_CACHED_CHUNKS:
            pairs = zip(chunks, encoded)
            self._remembered.update(
                pair for pair in pairs if len(pair[0]) <= MAX_CACHED_CHUNK_LENGTH
            )
        return encoded


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    classes = _CLASSES.take(data)
    left, right = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (right == SPACE) & (left != SPACE) | (right == MARK) & (
        left == ALPHANUMERIC
    )
    ambiguous = np.flatnonzero((right == SPACE) & (left == OTHER))
    is_boundary[ambiguous + 1] = (data[ambiguous] > 127) & ~np.isin(
        data[ambiguous - 1], _WIDE_SPACE_BYTES
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
