"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Documents are hash-partitioned into pools of a few megabytes. This also mixes the sources, so every
pool reflects the corpus's length distribution. It is the only shuffle: each pool is tokenized and
packed in one task, and the pieces of a sequence are emitted contiguously. Long documents fill full
sequences first, and the remainders are balanced across windows (see ``differencing``).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from regweave.execution import register_pickle_by_value, estimate_task_count
from regweave.figures import measure
from regweave.llm.batches import run_starts, split_batches
from regweave.llm.byte_tokens import ByteLevelEncoder
from regweave.llm.corpus import doc_id, text_or_empty
from regweave.llm.differencing import Piece, fill_windows

register_pickle_by_value(__name__)

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
SEQUENCES_PER_POOL = 1 << 32

# Added to each text's size to bound the number of documents per pool.
TEXT_OVERHEAD = 128

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    Padding is at most a ``max_padding`` fraction of a pool's shared sequences, or else less than
    one sequence. Higher values split fewer documents; at 1, only those over capacity are split.
    """

    capacity: int = 1024
    end_id: int = 0
    max_padding: float = 0.01
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_bytes < 1 or not 0 <= self.max_padding <= 1:
            raise ValueError(
                "sequences and pools need a size, and padding a share from 0 to 1"
            )


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id`` to each, and pack every token once.

    Returns one row per piece: doc_id, its ``start`` within the document's ``doc_tokens``, its
    ``length``, its ``offset`` in the sequence ``sequence_id``, and its ``ids`` as little-endian
    unsigned 32-bit integers. Sequence ids are unique, but not consecutive across pools.

    A null or empty text yields only ``end_id``. Every row is packed, so null ids and duplicate rows
    count as separate documents. The result is independent of row order and partitioning. Each
    text, however long, is loaded in full by one task. Empty input gives empty output, and other
    columns are ignored.
    """
    texts_df = docs.select(doc_id(), text_or_empty())
    n_bytes = measure(texts_df, f"sum(octet_length(text) + {TEXT_OVERHEAD})") or 0
    n_pools = n_bytes // config.pool_bytes + 1
    pooled_df = texts_df.selectExpr(
        "*", f"int(pmod(xxhash64(doc_id, text), {n_pools})) AS pool"
    )
    partitioned_df = pooled_df.repartitionById(
        min(n_pools, estimate_task_count(texts_df, waves=4)), "pool"
    )
    partitioned_df = partitioned_df.sortWithinPartitions("pool", "doc_id", "text")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    tokenizer_state = {"json": Path(tokenizer_file).read_text("utf-8")}
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_state)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = tokenizer_broadcast.value
        if "encoder" not in state:
            state["encoder"] = ByteLevelEncoder(state["json"])
        for pool_id, pool_batches in groupby(
            _split_by_pool(batches), lambda batch: batch["pool"][0].as_py()
        ):
            next_sequence_id = pool_id * SEQUENCES_PER_POOL
            for documents in _chunk_pool(
                _encode_documents(pool_batches, state["encoder"], config), config
            ):
                sequences = _pack_sequences(
                    [len(token_ids) for _, token_ids in documents], config
                )
                yield _build_piece_batch(documents, sequences, next_sequence_id)
                next_sequence_id += len(sequences)

    return partitioned_df.mapInArrow(pack_partition, PIECES_SCHEMA)


def build_padded_sequences(
    pieces_df: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one row per training sequence.

    ``ids`` are padded to capacity unless ``n_tokens`` is a power of two, which already suits
    batching by length. ``boundaries`` holds the piece offsets, for attention masking.
    """
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, string(ids) AS ids))) AS pieces"),
        expr("sum(length) AS n_tokens"),
    )
    pad_count_sql = f"if(bit_count(n_tokens) = 1, 0, int({config.capacity} - n_tokens))"
    padding_sql = (
        f"repeat(string(X'{pad_id.to_bytes(4, 'little').hex()}'), {pad_count_sql})"
    )
    ids_sql = f"binary(array_join(pieces.ids, '') || {padding_sql}) AS ids"
    return sequences_df.selectExpr(
        "sequence_id", "n_tokens", "pieces.offset AS boundaries", ids_sql
    )


def _split_by_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        bounds = [*run_starts(batch["pool"].to_numpy()).tolist(), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(bounds))


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: ByteLevelEncoder, config: PackingConfig
) -> Iterator[_Document]:
    end_token = np.array([config.end_id], "<u4")
    for batch in batches:
        encoded = (
            np.concatenate([ids, end_token], dtype="<u4")
            for ids in encoder.encode(batch["text"])
        )
        yield from zip(batch["doc_id"].to_pylist(), encoded)


def _chunk_pool(
    documents: Iterator[_Document], config: PackingConfig
) -> Iterator[list[_Document]]:
    """Yield a pool as one chunk, or as several bounded chunks if duplicate rows have skewed it."""
    chunk, size = [], 0
    for document in documents:
        chunk.append(document)
        size += len(document[1]) + TEXT_OVERHEAD
        if size > 2 * config.pool_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _pack_sequences(
    lengths: list[int], config: PackingConfig
) -> list[tuple[Piece, ...]]:
    capacity, full_sequences, remainders = config.capacity, [], []
    for doc_index, length in enumerate(lengths):
        remainder = length % capacity
        full_sequences += [
            (Piece(doc_index, start, capacity),)
            for start in range(0, length - remainder, capacity)
        ]
        remainders += [Piece(doc_index, length - remainder, remainder)] * (
            remainder > 0
        )
    return full_sequences + [
        window.pieces
        for window in fill_windows(remainders, capacity, config.max_padding)
    ]


def _build_piece_batch(
    documents: list[_Document],
    sequences: list[tuple[Piece, ...]],
    first_sequence_id: int,
) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_index, start, length in pieces:
            document_id, token_ids = documents[doc_index]
            piece_bytes = token_ids[start : start + length].tobytes()
            rows.append(
                (
                    document_id,
                    start,
                    length,
                    len(token_ids),
                    sequence_id,
                    offset,
                    piece_bytes,
                )
            )
            offset += length
    *int_columns, token_ids = zip(*rows)
    columns = [
        *(pa.array(column, pa.int64()) for column in int_columns),
        pa.array(token_ids, pa.binary()),
    ]
    return pa.record_batch(
        columns, [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
    )
