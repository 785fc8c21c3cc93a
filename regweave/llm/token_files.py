"""Read and write a tokenized corpus as Simple-8b files, in ascending doc_id order.

A folder holds the ``.s8b`` files and a Parquet ``manifest`` listing each file and its starting
token offset. Only listed files are read, so orphans from failed task attempts are harmless. Each
file has the following sections, in order and all little-endian:

    words       uint64  the encoded ids (see ``simple8b``)
    blocks      int64   id, word and escape offsets of each block; then the three totals
    documents   int64   doc_id, null flag (1 if doc_id is null) and id count of each document
    escapes     uint32
    footer      int64   word, block row, document and escape counts; then ``MAGIC``

The folder must be on a filesystem that ``pyarrow.fs`` can open on the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from regweave.execution import (
    repartition_by_keys,
    materialize,
    register_pickle_by_value,
)
from regweave.filesystem import FileSystem
from regweave.llm.batches import split_batches, slice_by_size
from regweave.llm.corpus import doc_id, text_or_empty
from regweave.llm.simple8b import decode, encode
from regweave.llm.tokenizing import Encoder
from regweave.operators.ordering import with_running_aggregates

register_pickle_by_value(__name__)

MAGIC = b"SIMPLE8B"
FOOTER_BYTES = 4 * 8 + len(MAGIC)
IDS_PER_FILE = 1 << 24
IDS_PER_READ = 1 << 19


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        footer = source.read_at(FOOTER_BYTES, max(source.size() - FOOTER_BYTES, 0))
        if len(footer) < FOOTER_BYTES or not footer.endswith(MAGIC):
            raise ValueError("not a whole Simple-8b token file")
        n_words, n_blocks, n_documents, _ = np.frombuffer(footer, "<i8", 4).tolist()
        tables = self._read(
            "<i8", 8 * n_words, 0, 3 * (n_blocks + n_documents)
        ).reshape(-1, 3)
        self._blocks = tables[:n_blocks]
        self.documents = tables[n_blocks:]
        self._escapes_at = 8 * n_words + tables.nbytes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in [``start``, ``stop``), reading only the blocks that contain them."""
        start_block = self._blocks[
            np.searchsorted(self._blocks[:, 0], start, "right") - 1
        ]
        stop_block = self._blocks[np.searchsorted(self._blocks[:, 0], stop)]
        words = self._read("<u8", 0, start_block[1], stop_block[1])
        escapes = self._read("<u4", self._escapes_at, start_block[2], stop_block[2])
        return decode(words, escapes)[start - start_block[0] : stop - start_block[0]]

    def _read(self, dtype: str, base_offset: int, start: int, stop: int) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        data = self._source.read_at(
            item_size * (stop - start), base_offset + item_size * start
        )
        return np.frombuffer(data, dtype)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id`` to each, and write them to ``folder``.

    The folder must be empty. Null or empty text produces only ``eos_id``. Every row is written,
    including duplicates. Null doc_ids sort last, and ties are broken by text hash. Every text,
    however long, is loaded in full by one task. Empty input gives an empty manifest, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    filesystem = FileSystem(spark, folder)
    filesystem.make_empty_folder(folder)
    folder_uri = filesystem.qualified(folder)
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    worker_state = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_file).read_text("utf-8")}
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = worker_state.value
        partition_id = TaskContext.get().partitionId()
        if "encoder" not in state:
            state["encoder"] = Encoder(state["json"])
        tokenize = state["encoder"].encode
        tokenized = (
            (batch["doc_id"], tokenize(batch["text"]))
            for batch in split_batches(batches)
        )
        for file_index, first_batch in enumerate(tokenized):
            name = f"tokens-{partition_id:06d}-{file_index:05d}-{uuid.uuid4().hex[:12]}.s8b"
            arrow_fs, path = _resolve_path(folder_uri, name)
            with arrow_fs.open_output_stream(path) as sink:
                n_ids = _write_file(
                    sink, chain([first_batch], tokenized), eos_id, ids_per_file
                )
            entry = {
                "task": partition_id,
                "number": file_index,
                "file": name,
                "n_ids": n_ids,
            }
            yield pa.RecordBatch.from_pylist([entry])

    # Salt with the input partition id to split large runs of identical rows; their order is irrelevant.
    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    salted_docs = docs.select(
        doc_id(), text_or_empty(), spark_partition_id().alias("origin")
    )
    sorted_docs = (
        salted_docs.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    schema = "task long, number long, file string, n_ids long"
    written_files = materialize(sorted_docs.mapInArrow(write_partition, schema))
    worker_state.destroy()
    manifest = with_running_aggregates(
        written_files, [], ["task", "number"], start=("sum", "n_ids")
    )
    manifest.select("file", "start", "n_ids").write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return doc_id, ``start`` (global token offset), ``n_tokens`` and ``ids`` for each document.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    folder_uri = FileSystem(spark, folder).qualified(folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            arrow_fs, path = _resolve_path(folder_uri, entry["file"])
            with arrow_fs.open_input_file(path) as source:
                yield from _read_document_batches(TokenFile(source), entry["start"])

    manifest = repartition_by_keys(spark.read.parquet(f"{folder}/manifest"), "file")
    return manifest.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(f"{folder}/{name}", safe="/:@"))


def _write_file(
    sink: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, pa.Array]],
    eos_id: int,
    ids_per_file: int,
) -> int:
    """Write (doc_ids, token lists) batches until ``ids_per_file`` is reached; return the id count."""
    blocks = []
    documents = []
    escapes = []
    totals = np.zeros(3, np.int64)
    for doc_ids, token_lists in batches:
        lengths = token_lists.value_lengths().to_numpy()
        encoded = encode(
            np.insert(token_lists.flatten().to_numpy(), np.cumsum(lengths), eos_id)
        )
        sink.write(encoded.words.astype("<u8", copy=False))
        blocks.append(totals + encoded.offsets[:-1])
        null_flags = doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents.append(
            np.stack([doc_ids.fill_null(0).to_numpy(), null_flags, lengths + 1], axis=1)
        )
        escapes.append(encoded.escapes)
        totals += encoded.offsets[-1]
        if totals[0] >= ids_per_file:
            break
    blocks = np.vstack([*blocks, totals])
    documents = np.vstack(documents)
    sink.write(np.vstack([blocks, documents]).astype("<i8").tobytes())
    sink.write(np.concatenate(escapes).astype("<u4").tobytes())
    footer = np.array([totals[1], len(blocks), len(documents), totals[2]], "<i8")
    sink.write(footer.tobytes() + MAGIC)
    return int(totals[0])


def _read_document_batches(
    token_file: TokenFile, start_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, null_flags, lengths = token_file.documents.T
    bounds = np.append(0, np.cumsum(lengths))
    for doc_slice in slice_by_size(lengths, IDS_PER_READ):
        batch_bounds = bounds[doc_slice.start : doc_slice.stop + 1]
        byte_offsets = (4 * (batch_bounds - batch_bounds[0])).astype(np.int32)
        ids = token_file.ids(batch_bounds[0], batch_bounds[-1]).astype(
            "<u4", copy=False
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids[doc_slice], mask=null_flags[doc_slice] == 1),
                "start": start_offset + batch_bounds[:-1],
                "n_tokens": lengths[doc_slice],
                "ids": pa.Array.from_buffers(
                    pa.binary(), len(batch_bounds) - 1, buffers
                ),
            }
        )
