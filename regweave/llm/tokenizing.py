"""Batch encoding of texts to token ids with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from regweave.execution import register_pickle_by_value
from regweave.llm.batches import get_bytes_and_offsets, split_words

register_pickle_by_value(__name__)

MAX_CACHED_WORDS = 600_000
WORDS_PER_CALL = 500

# Used to detect whether a tokenizer ignores whitespace and case, and splits words on punctuation.
_PROBE_TEXT = "It's  THE\tend\r\nof\va\fWord " + " ".join(
    f"at{char}it" for char in string.punctuation
)
_ENDS_WORD = np.isin(np.arange(256), list(string.punctuation.replace("'", "").encode()))


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer encodes words independently, each distinct word is encoded only once, which
    is many times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.lower() for token in added_tokens]
        self._remembered: dict[str, bytes] = {}
        probe = pa.array([_PROBE_TEXT])
        self._wordwise = self._by_words(probe).equals(self._directly(probe))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        if not self._wordwise:
            return self._directly(texts)
        # Added tokens are case-sensitive and are matched before the text is split into words.
        lowercased = pc.ascii_lower(texts)
        has_added_token = np.zeros(len(texts), bool)
        batch_bytes = get_bytes_and_offsets(lowercased)[0].tobytes()
        for token in (token for token in self._added if token.encode() in batch_bytes):
            has_added_token |= pc.match_substring(lowercased, token).to_numpy(
                zero_copy_only=False
            )
        if not has_added_token.any():
            return self._by_words(texts)
        parts = [
            self._by_words(texts.filter(~has_added_token)),
            self._directly(texts.filter(has_added_token)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(has_added_token, kind="stable"))
        )

    def _directly(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.large_list(pa.uint32()))

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(_normalize_texts(texts))
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._remembered.get, vocabulary))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            for index, ids in zip(indices, self._learn(vocabulary[indices].tolist())):
                encoded[index] = ids
        data, byte_offsets = get_bytes_and_offsets(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        token_offsets = byte_offsets[words.bounds(len(texts))] // 4
        return pa.LargeListArray.from_arrays(token_offsets, data.view(np.uint32))

    def _learn(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        id_bytes = np.array(encoding.ids, np.uint32).tobytes()
        byte_offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        encoded = [
            id_bytes[start:stop] for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
        if len(self._remembered) < MAX_CACHED_WORDS:
            self._remembered.update(
                pair for pair in zip(words, encoded) if len(pair[0]) < 40
            )
        return encoded


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and insert spaces before punctuation to shrink the vocabulary.

    Only ASCII letters followed by an ASCII character are affected, because Unicode normalization
    cannot combine those pairs.
    """
    data, offsets = get_bytes_and_offsets(texts)
    data = data.copy()
    data[:-1] += ((data[:-1] - np.uint8(ord("A")) < 26) & (data[1:] < 128)) * np.uint8(
        32
    )
    before_punctuation = np.flatnonzero(_ENDS_WORD[data[1:]])
    insert_at = (
        before_punctuation[data[before_punctuation] - np.uint8(ord("a")) < 26] + 1
    )
    buffers = [
        offsets + np.searchsorted(insert_at, offsets),
        np.insert(data, insert_at, ord(" ")),
    ]
    return pa.Array.from_buffers(
        pa.large_string(), len(texts), [None, *map(pa.py_buffer, buffers)]
    )
