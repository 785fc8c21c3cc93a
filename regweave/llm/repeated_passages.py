"""Remove every passage that already occurs earlier in the corpus, using sharded suffix arrays.

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs earlier. A single
suffix array over the corpus would find these, but can't be distributed. Instead, the text is
partitioned by anchor so that equal windows share a shard, and each shard gets its own suffix array:

1. Windows whose anchor occurs only once in the corpus can't repeat and are filtered out.
2. All others are routed to a shard determined by one occurrence of their anchor. Adjacent anchors
   pick the same shard, so a repeated passage is shuffled as one piece.
3. A hot anchor (one found in very many texts) would skew its shard with all of its different
   contexts. It keeps only the windows that are themselves hot; the rest are routed individually.
4. Identical texts and pieces are deduplicated to their earliest occurrence.
5. Each shard is sorted by external induced sorting. In each range of suffixes that share a window,
   all but the earliest are repeats.

Anchor hashes are only used for routing, so collisions cost time but never change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from regweave.execution import (
    repartition_by_keys,
    materialize,
    get_scratch_folder,
    register_pickle_by_value,
)
from regweave.filesystem import FileSystem
from regweave.llm.anchors import GRAM_BYTES, AnchorRuns, ByteWindows
from regweave.llm.batches import (
    dense_codes,
    get_bytes_and_offsets,
    run_starts,
    splitmix64,
    split_batches,
)
from regweave.llm.corpus import doc_id, document_key, text_digest, text_or_empty
from regweave.llm.induced_sorting import SymbolBuffer, iter_suffixes_descending
from regweave.llm.spilling import Workspace
from regweave.operators.joins import broadcast_if_small, lookup_join

register_pickle_by_value(__name__)

# Anchors share a shard if their representative occurrences lie in the same segment of a text.
SEGMENT_BITS = 12
MAX_HOT_ANCHORS = 1_000_000
CORPUS_BYTES_PER_BUCKET = 16 << 20

# Induced sorting processes periodic text one period at a time. Short pieces, delimited by a byte
# that never occurs in UTF-8, can all be processed simultaneously.
WINDOWS_PER_PIECE = 1680
SEPARATOR = "X'FF'"

ROUTED_SCHEMA = "text_hash long, first int, stop int, home long"
PLAIN_RUN, REPEATING_RUN, COMMON_RUN = 0, 1, 2
NO_WINDOW, EARLIEST, REPEAT = 0, 1, 2


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings. None of them affect the result.

    A workspace without a folder spills to ``spark.checkpoint.dir``, regardless of its URI scheme.
    """

    corpus_bytes_per_shard: int = 4 << 20
    # Anchors in at least this many texts are hot, as estimated from one text in ``sample_one_in``.
    crowded_texts: int = 2048
    sample_one_in: int = 64
    workspace: Workspace = Workspace()


class _HotAnchors(NamedTuple):
    """Anchors that occur in very many texts, and their most frequent windows."""

    anchors: np.ndarray
    windows: np.ndarray


def remove_repeats(
    docs: DataFrame, min_length: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Return doc_id, ``n_bytes``, ``removed`` and ``kept`` for each row of ``docs`` (doc_id, text).

    ``removed`` lists the maximal ranges of removed UTF-8 bytes as [``start``, ``stop``).
    ``kept`` holds the remaining bytes; it is binary because a range may split a character.
    Matches never cross documents, may overlap, and are evaluated against the original input.

    Documents are ordered by doc_id, nulls last, with ties broken by a hash. Null text is treated
    as empty. Duplicate rows count as one document, and each gets that document's result. Every
    text, however long, is loaded in full by one task. Empty input gives empty output, and other
    columns are ignored.
    """
    if min_length < GRAM_BYTES:
        raise ValueError(f"min_length must be at least {GRAM_BYTES}")
    workspace = _workspace(docs.sparkSession, sharding.workspace)
    keyed_docs = docs.select(doc_id(), document_key(), text_or_empty())
    hashed_texts = keyed_docs.select("text", xxhash64("text").alias("text_hash"))
    catalog, distinct_texts = _build_text_catalog(keyed_docs)
    n_bytes = distinct_texts.agg(F.sum("size")).first()[0] or 0

    routed_runs = _route_runs(
        hashed_texts,
        min_length,
        _find_hot_anchors(hashed_texts, min_length, sharding),
        n_bytes,
    )
    n_shards = _estimate_partition_count(
        docs.sparkSession, n_bytes, sharding.corpus_bytes_per_shard
    )
    pieces = _extract_pieces(
        keyed_docs, distinct_texts, routed_runs, n_shards, min_length
    )

    duplicates = lookup_join(
        catalog, distinct_texts.drop("size").where("n > 1"), "digest", counted_by="n"
    )
    duplicates = duplicates.where(f"key != earliest.key AND size >= {min_length}")
    ranges = _find_repeated_ranges(pieces, min_length, workspace).unionByName(
        duplicates.selectExpr("key", "0 AS start", "size AS stop").distinct()
    )
    removed = _merge_ranges(ranges, ["key"], "start").groupBy("key")
    removed = removed.agg(
        expr("sort_array(collect_list(struct(start, stop))) AS removed")
    )
    removed = broadcast_if_small(materialize(removed), "80 + 32 * size(removed)")
    joined = keyed_docs.join(removed, "key", "left").selectExpr(
        "doc_id", "binary(text) AS bytes", "coalesce(removed, array()) AS removed"
    )
    n_bytes = F.length("bytes").cast("long").alias("n_bytes")
    return joined.select("doc_id", n_bytes, "removed", _kept_bytes().alias("kept"))


def _workspace(spark: SparkSession, workspace: Workspace) -> Workspace:
    folder = workspace.folder or get_scratch_folder(spark)
    return replace(workspace, folder=FileSystem(spark, folder).qualified(folder))


def _estimate_partition_count(
    spark: SparkSession, n_bytes: int, bytes_per_partition: int
) -> int:
    """Return a partition count for the target size, with several per task to even out hash skew."""
    return max(
        n_bytes // bytes_per_partition + 1,
        4 * int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def _build_text_catalog(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's key and digest, and each distinct text's ``earliest`` document."""
    metadata_cols = [
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("size"),
    ]
    catalog = materialize(docs.select("doc_id", "key", text_digest(), *metadata_cols))
    distinct_texts = catalog.groupBy("digest", "text_hash", "size").agg(
        expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key)) AS earliest"),
        expr("count(*) AS n"),
    )
    return catalog.select("key", "digest", "size"), materialize(distinct_texts)


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, ByteWindows, AnchorRuns]]:
    """Yield text hashes, windows and anchor runs, deduplicating texts within each batch."""
    for batch in batches:
        _, unique_indices = np.unique(dense_codes(batch["text"]), return_index=True)
        for chunk in split_batches([batch.take(unique_indices)]):
            windows = ByteWindows(chunk["text"], width)
            yield chunk["text_hash"].to_numpy(), windows, windows.runs()


def _find_hot_anchors(
    hashed_texts: DataFrame, width: int, sharding: ShardingConfig
) -> _HotAnchors:
    sample = hashed_texts.where(
        pmod("text_hash", lit(sharding.sample_one_in)) == 0
    ).distinct()

    def find_frequent(
        select_runs: Callable[[ByteWindows, AnchorRuns], AnchorRuns], min_count: float
    ) -> np.ndarray:
        def extract_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, windows, runs in _iter_anchor_runs(batches, width):
                yield pa.record_batch({"anchor": select_runs(windows, runs).anchor})

        counts = (
            sample.mapInArrow(extract_anchors, "anchor long").groupBy("anchor").count()
        )
        frequent = counts.where(col("count") * sharding.sample_one_in >= min_count)
        return (
            frequent.orderBy(desc("count"))
            .limit(MAX_HOT_ANCHORS)
            .toArrow()["anchor"]
            .to_numpy()
        )

    def explode_hot_runs(windows: ByteWindows, runs: AnchorRuns) -> AnchorRuns:
        return windows.singles(runs.where(np.isin(runs.anchor, hot_anchors)))

    hot_anchors = find_frequent(lambda _, runs: runs, sharding.crowded_texts)
    hot_windows = (
        find_frequent(explode_hot_runs, sharding.crowded_texts / 4)
        if len(hot_anchors)
        else hot_anchors
    )
    return _HotAnchors(hot_anchors, hot_windows)


def _split_hot_anchor_runs(
    windows: ByteWindows, runs: AnchorRuns, hot_keys: _HotAnchors
) -> tuple[AnchorRuns, np.ndarray]:
    """Split rare windows of hot anchors into their own runs; return all runs and their kinds."""
    is_hot = np.isin(runs.anchor, hot_keys.anchors)
    hot_runs = runs.where(is_hot)
    singletons = windows.singles(hot_runs)
    run_ids = np.repeat(np.arange(len(hot_runs.anchor)), hot_runs.length)
    is_common = np.isin(singletons.anchor, hot_keys.windows)
    starts = run_starts(2 * run_ids + is_common)
    anchors = hot_runs.anchor[run_ids[starts]]
    lengths = np.diff(starts, append=len(run_ids))
    common_runs = (
        singletons.where(starts)
        ._replace(anchor=anchors, length=lengths)
        .where(is_common[starts])
    )
    field_arrays = zip(common_runs, runs.where(~is_hot), singletons.where(~is_common))
    runs = AnchorRuns(*map(np.concatenate, field_arrays))
    kinds = np.where(runs.repeats, REPEATING_RUN, PLAIN_RUN)
    kinds[: len(common_runs.anchor)] = COMMON_RUN
    return runs, kinds


def _compute_routing_keys(text_hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return keys that order segments by text first, so adjacent anchors pick the same text."""
    return splitmix64(text_hashes.view(np.uint64)).view(np.int64) ^ (
        positions >> SEGMENT_BITS
    )


def _route_runs(
    hashed_texts: DataFrame, width: int, hot_keys: _HotAnchors, n_bytes: int
) -> DataFrame:
    """Return the runs whose anchor repeats, each with the anchor's routing key (``home``).

    Runs are shuffled as packed columns, one row per batch and anchor bucket. Common runs are known
    to repeat and use their anchor as the routing key, so they need no co-location and are bucketed
    by text hash instead.
    """
    n_buckets = _estimate_partition_count(
        hashed_texts.sparkSession, n_bytes, CORPUS_BYTES_PER_BUCKET
    )
    dtypes = {
        "anchor": "i4",
        "text_hash": "i8",
        "first": "i4",
        "length": "i4",
        "kind": "i1",
    }

    def pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_hashes, windows, runs in _iter_anchor_runs(batches, width):
            runs, kinds = _split_hot_anchor_runs(windows, runs, hot_keys)
            run_text_hashes = text_hashes[runs.text]
            buckets = (
                np.where(kinds == COMMON_RUN, run_text_hashes, runs.anchor) >> 32
            ) % n_buckets
            order = np.argsort(buckets, kind="stable")
            columns = (runs.anchor, run_text_hashes, runs.first, runs.length, kinds)
            starts = run_starts(buckets[order])
            bounds = np.append(starts, len(order)).astype(np.int32)
            packed = {"bucket": buckets[order[starts]]}
            for (name, dtype), column in zip(dtypes.items(), columns):
                column = column[order].astype(dtype)
                buffers = [
                    None,
                    pa.py_buffer(bounds * column.itemsize),
                    pa.py_buffer(column),
                ]
                packed[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield pa.record_batch(packed)

    def filter_repeated_runs(bucket: pa.Table) -> pa.Table:
        anchors, *columns = (
            np.frombuffer(
                get_bytes_and_offsets(bucket[name].combine_chunks())[0], dtype
            )
            for name, dtype in dtypes.items()
        )
        order = np.argsort(anchors)
        text_hashes, positions, lengths, kinds = (column[order] for column in columns)
        starts = run_starts(anchors[order])
        sizes = np.diff(starts, append=len(order))
        group_starts = np.repeat(starts, sizes)
        differs = (text_hashes != text_hashes[group_starts]) | (
            positions != positions[group_starts]
        )
        is_repeated = np.repeat(
            np.logical_or.reduceat(differs | (kinds != PLAIN_RUN), starts), sizes
        )
        routing_keys = np.repeat(
            np.minimum.reduceat(_compute_routing_keys(text_hashes, positions), starts),
            sizes,
        )
        routing_keys = np.where(kinds == COMMON_RUN, anchors[order], routing_keys)
        columns = [text_hashes, positions, positions + lengths, routing_keys]
        return pa.table(columns, ["text_hash", "first", "stop", "home"]).filter(
            is_repeated
        )

    schema = ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])
    buckets = repartition_by_keys(
        hashed_texts.mapInArrow(pack_runs, schema), "bucket"
    ).groupBy("bucket")
    return buckets.applyInArrow(filter_repeated_runs, ROUTED_SCHEMA)


def _merge_ranges(ranges: DataFrame, keys: list[str], start_col: str) -> DataFrame:
    """Merge overlapping or adjacent [``start_col``, ``stop``) ranges within each ``keys`` group."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col, "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_start = when(col(start_col) <= prev_max_stop, None).otherwise(col(start_col))
    ranges = ranges.withColumn("opens", new_start)
    merged_start = F.max("opens").over(
        window_spec.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.withColumn(start_col, merged_start)
        .groupBy(*keys, start_col)
        .agg(F.max("stop").alias("stop"))
    )


def _extract_pieces(
    docs: DataFrame,
    distinct_texts: DataFrame,
    routed_runs: DataFrame,
    n_shards: int,
    width: int,
) -> DataFrame:
    """Extract the bytes of all routed windows from the earliest copy of each text."""
    sharded = routed_runs.withColumn("shard", pmod(xxhash64("home"), lit(n_shards)))
    merged = _merge_ranges(sharded, ["text_hash", "shard"], "first").groupBy(
        "text_hash"
    )
    ranges = merged.agg(expr("collect_list(struct(shard, first, stop)) AS cuts"))
    ranges = materialize(
        distinct_texts.join(ranges, "text_hash").select("earliest.key", "cuts")
    )
    matched_docs = docs.join(broadcast_if_small(ranges, "80 + 40 * size(cuts)"), "key")
    pieces = matched_docs.selectExpr(
        "doc_id", "key", "binary(text) AS bytes", "inline(cuts)"
    )
    pieces = pieces.selectExpr(
        "*", f"explode(sequence(first, stop - 1, {WINDOWS_PER_PIECE})) at"
    )
    piece_expr = f"substring(bytes, at + 1, least(stop - at, {WINDOWS_PER_PIECE}) + {width - 1}) piece"
    return materialize(
        pieces.selectExpr("doc_id", "key", "at AS first", "shard", piece_expr)
    )


def _find_repeated_ranges(
    pieces: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Return the byte ranges of repeated windows as (key, start, stop)."""
    pieces = pieces.where(F.length("piece") >= width)
    earliest = expr("min(struct(doc_id IS NULL AS unnamed, doc_id, key, first)) AS at")
    distinct_pieces = pieces.groupBy("shard", "piece").agg(earliest)
    distinct_pieces = distinct_pieces.select(
        "shard", "piece", "at.doc_id", "at.key", "at.first"
    )
    duplicates = pieces.selectExpr(
        "shard", "key", "first", "first + length(piece) AS stop"
    )
    duplicates = duplicates.join(
        distinct_pieces, ["shard", "key", "first"], "left_anti"
    )
    window_spec = Window.partitionBy("shard").orderBy(
        col("doc_id").asc_nulls_last(), "key", "first"
    )
    shard_frame = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shards = repartition_by_keys(distinct_pieces, "shard", waves=4)
    shards = shards.withColumn("piece", expr(f"concat(piece, {SEPARATOR})"))
    shards = shards.withColumn(
        "shard_bytes", F.sum(F.length("piece")).over(shard_frame)
    )
    shards = shards.sortWithinPartitions(
        "shard", col("doc_id").asc_nulls_last(), "key", "first"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0].as_py()
        ):
            yield _find_shard_repeats(shard_batches, width, workspace)

    repeats = shards.mapInArrow(search_partition, "key binary, start int, stop int")
    return repeats.unionByName(duplicates.selectExpr("key", "first AS start", "stop"))


def _split_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [*run_starts(batch["shard"].to_numpy()).tolist(), len(batch)]
        yield from (batch[start:stop] for start, stop in pairwise(bounds))


def _find_shard_repeats(
    batches: Iterator[pa.RecordBatch], width: int, workspace: Workspace
) -> pa.RecordBatch:
    """Find the repeated ranges in one shard's pieces, which must arrive in corpus order."""
    first_batch = next(batches)
    length = first_batch["shard_bytes"][0].as_py()
    text = SymbolBuffer(length, np.uint8, workspace)
    states = workspace.zeros(length, np.uint8)
    piece_index, write_pos = [], 0
    for batch in chain([first_batch], batches):
        data, offsets = get_bytes_and_offsets(batch["piece"])
        run_lengths = np.stack(
            [np.diff(offsets) - width, np.full(len(batch), width)], axis=1
        )
        run_states = np.tile(np.array([EARLIEST, NO_WINDOW], np.uint8), len(batch))
        text.symbols[write_pos : write_pos + len(data)] = data
        states[write_pos : write_pos + len(data)] = np.repeat(
            run_states, run_lengths.ravel()
        )
        entries = batch.select(["key", "first"]).append_column(
            "offset", write_pos + offsets[:-1]
        )
        piece_index.append(entries.take(np.arange(len(batch))))
        write_pos += len(data)
    _mark_repeats(text, states, width, workspace)

    edges = [
        block.start
        + 1
        + np.flatnonzero(np.diff(states[block.start : block.stop + 1] == REPEAT))
        for block in workspace.blocks(length)
    ]
    starts, stops = np.concatenate(edges).reshape(-1, 2).T
    piece_index = pa.concat_batches(piece_index)
    piece_index = piece_index.take(
        np.searchsorted(piece_index["offset"].to_numpy(), starts, "right") - 1
    )
    shift = piece_index["first"].to_numpy() - piece_index["offset"].to_numpy()
    ranges = [(edge + shift).astype(np.int32) for edge in (starts, stops + width - 1)]
    return pa.record_batch([piece_index["key"], *ranges], ["key", "start", "stop"])


def _mark_repeats(
    text: SymbolBuffer, states: np.ndarray, width: int, workspace: Workspace
) -> None:
    """Mark all but the earliest occurrence of each window as ``REPEAT`` in ``states``."""
    carryover = np.zeros(0, np.int64)
    for positions, lcps in iter_suffixes_descending(text, width, workspace):
        groups = np.cumsum(lcps < width)
        is_window = states[positions] != NO_WINDOW
        windows = np.append(carryover, positions[is_window])
        window_groups = np.append(0 * carryover, groups[is_window])
        earliest = np.minimum.reduceat(windows, run_starts(window_groups))
        states[windows], states[earliest] = REPEAT, EARLIEST
        carryover = earliest[-1:][window_groups[-1:] == groups[-1]]


def _kept_bytes() -> Column:
    """Return ``bytes`` without the ``removed`` ranges.

    Slices are cast to strings, which concatenate in linear time and can hold arbitrary bytes.
    """
    starts = "concat(array(0), removed.stop)"
    stops = "concat(removed.start, array(length(bytes)))"
    gaps = (
        f"zip_with({starts}, {stops}, (a, b) -> string(substring(bytes, a + 1, b - a)))"
    )
    return expr(f"binary(array_join({gaps}, ''))")
