import os
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from regweave.llm.queries import TOKENIZER_FILE, export_tokens
from regweave.llm.simple8b import decode, encode
from regweave.llm.token_files import TokenFile, read_token_files, write_token_files
from regweave.llm.tokenizing import Encoder
from tests.llm.texts import documents, edge_case_rows, generate_prose
from tests.support import collect_sorted

FRAGMENTS = [*"aJIΣσ'.,!<|>1 \t\n\x1f ̸̇̌😀é", "'S", "<|endoftext|>", "<|EndOfText|>"]


def tokenizer_path(name=TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=300, database=None)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts)).to_pylist() == expected


@given(st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8))
@settings(deadline=None, database=None)
def test_blocks_decode_independently(segments):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[0], *(rng.integers(0, 2**bits, n) for bits, n in segments)]
    )[1:]
    encoded = encode(ids.astype(np.uint32))
    assert np.array_equal(decode(encoded.words, encoded.escapes), ids)
    for starts, stops in zip(encoded.offsets, encoded.offsets[1:]):
        id_slice, word_slice, escape_slice = map(slice, starts, stops)
        assert np.array_equal(
            decode(encoded.words[word_slice], encoded.escapes[escape_slice]),
            ids[id_slice],
        )


def test_simple8b_uses_densest_selectors_and_escapes_outliers():
    assert (encode(np.zeros(360, np.uint32)).words >> 60).tolist() == [0, 1]
    assert encode(np.array([0, 1, 2, 30_000], np.uint32)).words.tolist() == [
        12 << 60 | 30_001 << 45 | 3 << 30 | 2 << 15 | 1
    ]
    ids = np.full(1024, 5, np.uint32)
    ids[[7, 500]] = 2**32 - 1, 40_000
    encoded = encode(ids)
    assert len(encoded.words) == 52 and encoded.escapes.tolist() == [2**32 - 1, 40_000]
    assert np.array_equal(decode(encoded.words, encoded.escapes), ids)


def test_token_files_round_trip_all_rows_in_order(
    spark, odd_docs, tmp_path, tiny_groups
):
    extra_rows = [(100 - k, generate_prose(k, 30_000 * (k % 2))) for k in range(40)]
    docs = odd_docs.unionByName(documents(spark, extra_rows), True)
    write_token_files(docs, f"{tmp_path}/a b", tokenizer_path(), 2, ids_per_file=1)
    stored = read_token_files(spark, f"{tmp_path}/a b").orderBy("start").collect()
    doc_ids = [row.doc_id for row in stored]
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    inputs = [*edge_case_rows(), *extra_rows]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encodings = tokenizer.encode_batch_fast(
        [row[1] or "" for row in inputs], add_special_tokens=False
    )
    expected = [
        (row[0] or 0, [*encoding.ids, 2]) for row, encoding in zip(inputs, encodings)
    ]
    actual = [
        (row.doc_id or 0, np.frombuffer(row.ids, "<u4").tolist()) for row in stored
    ]
    assert sorted(actual) == sorted(expected)
    with pytest.raises(FileExistsError):
        write_token_files(docs, f"{tmp_path}/a b", tokenizer_path(), 2)


def test_empty_input_round_trips_and_truncated_file_is_rejected(
    spark, no_docs, tmp_path
):
    write_token_files(no_docs, str(tmp_path), tokenizer_path(), 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(pa.BufferReader(bytes(100)))


def test_checksums_match_reference_tokenizer_ids(spark):
    texts = [generate_prose(1), None, "Naïve café, 42!"]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]
    actual = collect_sorted(
        export_tokens(documents(spark, list(enumerate(texts)))), "doc_id", "ids_crc32"
    )
    assert actual == [
        (k, crc32(np.array(ids, "<u4"))) for k, ids in enumerate(expected_ids)
    ]
