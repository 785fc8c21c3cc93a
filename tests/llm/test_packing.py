import os
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regweave.llm.byte_tokens import ByteLevelEncoder
from regweave.llm.corpus import read_table
from regweave.llm.differencing import (
    Partition,
    Piece,
    merge_by_differencing,
    fill_windows,
)
from regweave.llm.packing import PackingConfig, pack_documents, build_padded_sequences
from regweave.llm.queries import PACKING_TOKENIZER_FILE, TOKENIZER_FILE, packed_pieces
from tests.llm.texts import documents, edge_case_rows, generate_prose
from tests.support import data_folder, collect_sorted

FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0  　.,'!é…😀語1a", "'s", "word", "<|endoftext|>"]


def tokenizer_path(name=PACKING_TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoders(name=PACKING_TOKENIZER_FILE):
    tokenizer_json = Path(tokenizer_path(name)).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), ByteLevelEncoder(tokenizer_json)


def reference_token_ids(text):
    return [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 0]


def as_pieces(lengths):
    return [Piece(doc_index, 0, length) for doc_index, length in enumerate(lengths)]


def reference_differencing(lengths, n_windows):
    partitions = [[0] * (n_windows - 1) + [length] for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda loads: loads[-1] - loads[0]
        )
        partitions.append(sorted(a + b for a, b in zip(left, reversed(right))))
    return partitions[0]


def validated_sequence_lengths(pieces):
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths[:-1])] and min(lengths) > 0
    return [sum(length for _, length in spans) for spans in sequences.values()]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER_FILE, TOKENIZER_FILE])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=200, database=None)
def test_cached_chunk_encoding_matches_reference_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 7, 20])
def test_sparse_differencing_matches_reference(count):
    lengths = random.Random(count).sample(range(1, 10**12), 60)
    windows = merge_by_differencing(map(Partition.of, as_pieces(lengths)), count)
    assert sorted(window.load for window in windows) == reference_differencing(
        lengths, count
    )


def test_adds_windows_until_none_exceeds_capacity():
    windows = fill_windows(as_pieces([7, 7, 6]), capacity=10, max_padding=1)
    assert [window.pieces for window in windows] == [
        (piece,) for piece in as_pieces([7, 7, 6])
    ]
    assert [window.load for window in fill_windows(as_pieces([7, 7, 6]), 10, 0)] == [
        10,
        10,
    ]


@given(st.lists(st.integers(1, 50), max_size=80), st.sampled_from([0, 0.05, 0.3, 1]))
@settings(deadline=None, max_examples=200, database=None)
def test_packs_each_token_once_within_padding_limit(lengths, max_padding):
    windows = fill_windows(as_pieces(lengths), 50, max_padding)
    pieces = [piece for window in windows for piece in window.pieces]
    positions = sorted(
        (piece.document, piece.start + k)
        for piece in pieces
        for k in range(piece.length)
    )
    assert positions == [
        (doc_index, k) for doc_index, n in enumerate(lengths) for k in range(n)
    ]
    assert all(sum(piece.length for piece in w.pieces) == w.load <= 50 for w in windows)
    assert 50 * len(windows) - sum(lengths) <= max(
        max_padding * 50 * len(windows) + 1e-6, 49
    )
    assert max_padding < 1 or len(pieces) == len(lengths)


def test_edge_case_rows_round_trip_through_packing(spark, odd_docs, no_docs):
    config = PackingConfig(capacity=64, pool_bytes=3000)
    duplicates = [(7, "Said <|endoftext|> again.")] * 100
    docs_df = odd_docs.unionByName(documents(spark, duplicates), True)
    pieces_df = pack_documents(docs_df, tokenizer_path(), config)
    pieces = pieces_df.collect()
    sequences = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, config, 9).collect()
    }
    assert sorted(validated_sequence_lengths(pieces)) == sorted(
        row.n_tokens for row in sequences.values()
    )
    actual = Counter()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        is_power_of_two = sequence.n_tokens.bit_count() == 1
        assert ids[sequence.n_tokens :] == [9] * (
            0 if is_power_of_two else 64 - sequence.n_tokens
        )
        assert piece.offset in sequence.boundaries and sequence.n_tokens <= 64
        indexed_tokens = enumerate(ids[piece.offset :][: piece.length], piece.start)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in indexed_tokens
        )
    expected = [
        (row[0], reference_token_ids(row[1])) for row in edge_case_rows() + duplicates
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in expected
        for indexed_token in enumerate(ids)
    )
    assert pack_documents(no_docs, tokenizer_path()).count() == 0


def test_packing_is_independent_of_row_order(spark):
    rows = [(k % 40, generate_prose(k, 5 + k % 3)) for k in range(60)]
    original, reordered = (
        collect_sorted(
            pack_documents(
                docs_df, tokenizer_path(), PackingConfig(capacity=48, pool_bytes=4000)
            )
        )
        for docs_df in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(5),
        )
    )
    assert original == reordered


def test_packs_corpus_with_under_one_percent_padding(spark):
    folder = data_folder("sf0.01")
    docs = read_table(spark, folder, "documents").collect()
    ids_by_doc = {row.doc_id: reference_token_ids(row.text) for row in docs}
    pieces = packed_pieces(spark, folder).orderBy("doc_id", "start").collect()
    packed_lengths = Counter()
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            packed_lengths[piece.doc_id],
            crc32(expected_ids),
        )
        packed_lengths[piece.doc_id] += piece.length
    assert packed_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    sequence_lengths = validated_sequence_lengths(pieces)
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.99 * 1024
