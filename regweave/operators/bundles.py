"""Compact shuffles for large numbers of matrix entries with long, low-cardinality names.

Before the shuffle, rows with the same key are packed into a *bundle*: a single row in which each
column is dictionary-encoded as its distinct values and one code per entry. Spark then shuffles and
sorts only a few bytes per entry. Rows may arrive in any order, but pack best when clustered by
sample. Codes that will be unpacked in Python are compressed and pass through Spark as opaque bytes.

A *bucket* (or lot) is a bounded-size group of a sample's entries, covering a subset of its cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct

from regweave.execution import (
    MAX_TASKS,
    apply_to_cogroups,
    repartition_by_keys,
    materialize,
    register_pickle_by_value,
    estimate_task_count,
)
from regweave.figures import measure
from regweave.operators.joins import is_small, make_salted_joiner

register_pickle_by_value(__name__)

ROWS_PER_BUFFER = 1 << 19
# Small enough for the codes to fit in 16 bits. This limit does not apply to compressed codes.
ROWS_PER_BUNDLE = 1 << 15
ENTRIES_PER_LOT = 1 << 18
ENTRIES_PER_TASK = 1 << 20
BUCKET_COLUMN = "_lot"
ARROW_JOIN_TYPES = {"inner": "inner", "left": "left outer", "left_semi": "left semi"}

CogroupFunction = Callable[[pa.Table, pa.Table], pa.Table]


def apply_grouped(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. Keys must be non-null integers."""
    grouped = repartition_by_keys(
        _bundle_rows(df, keys, compressed=True), *keys
    ).groupBy(*keys)
    return grouped.applyInArrow(
        lambda bundles: func(_unpack_bundles(bundles, keys)), schema
    )


def apply_cogrouped(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    func: CogroupFunction,
    schema: str,
) -> DataFrame:
    """Like :func:`apply_grouped`, but ``func`` also receives the key's small group of ``table``."""

    def unpack_and_apply(bundles: pa.Table, right: pa.Table) -> pa.Table:
        return func(_unpack_bundles(bundles, keys), right)

    return apply_to_cogroups(
        _bundle_rows(df, keys, compressed=True), table, keys, unpack_and_apply, schema
    )


def bucket_entries(entries: DataFrame) -> DataFrame:
    """Add and partition by ``BUCKET_COLUMN``, so grouping by bucket and cell needs no new shuffle.

    Duplicate rows may be dropped. Partitions are small enough to be grouped in memory.
    """
    layout = _BucketLayout(entries)
    tasks = max(
        estimate_task_count(entries),
        min(layout.n_entries // ENTRIES_PER_TASK, MAX_TASKS),
    )
    return repartition_bundled(
        layout.add_to(entries), BUCKET_COLUMN, tasks, merging=True
    )


def repartition_bundled(
    df: DataFrame, key: str, tasks: int, merging: bool = False
) -> DataFrame:
    """Run ``df.repartition(tasks, key)`` as a bundled shuffle. Keys must be non-null integers.

    If ``merging`` is set, duplicate rows may be dropped.
    """
    value_columns = [name for name in df.columns if name != key]
    bundles = _bundle_rows(df, [key], merging).repartition(tasks, key)
    exploded = bundles.selectExpr(
        "*", f"posexplode({value_columns[0]}_codes) AS (_place, _code)"
    )
    return exploded.selectExpr(
        key, *(f"{name}[{name}_codes[_place]] AS {name}" for name in value_columns)
    )


def join_entries(
    entries: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_bytes: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``entries`` to a materialized ``table`` of each sample's cells or features.

    ``how`` must be a key of ``ARROW_JOIN_TYPES``. A table too large to broadcast is joined bucket
    by bucket. Either way a cell's entries stay co-located, so partial aggregation shrinks per-cell
    and per-feature sums before they are shuffled.
    """
    keys = list(keys)
    broadcast_join = entries.join(broadcast(table), keys, how)
    if is_small(table, row_bytes):
        return broadcast_join
    layout = _BucketLayout(entries)
    columns = broadcast_join.columns

    def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        indexed_keys = right.select(keys).append_column(
            "_row", pa.array(np.arange(len(right)))
        )
        joined = left.join(
            indexed_keys, keys, join_type=ARROW_JOIN_TYPES[how], use_threads=False
        )
        for name in set(columns) - set(left.column_names):
            joined = joined.append_column(name, right[name].take(joined["_row"]))
        return joined.select(columns)

    bucketed_inputs = layout.add_to(entries), layout.add_to(table)
    return apply_cogrouped(
        *bucketed_inputs,
        [BUCKET_COLUMN],
        join_bucket,
        broadcast_join.schema.toNullable(),
    )


class _BucketLayout:
    """Splits each sample into buckets based on its entry count."""

    def __init__(self, entries: DataFrame) -> None:
        sizes = entries.groupBy("sample_id").agg(F.expr("count(*) AS _size"))
        sizes = materialize(sizes, observing=["sum(_size)", "max(_size)"])
        self.n_entries = measure(sizes, "sum(_size)") or 0
        needs_split = (measure(sizes, "max(_size)") or 0) > ENTRIES_PER_LOT
        self._join = make_salted_joiner(sizes, "64") if needs_split else None

    def add_to(self, df: DataFrame) -> DataFrame:
        """Bucket rows by ``barcode`` if present, else replicate them to all the sample's buckets."""
        if self._join is None:
            return df.selectExpr("*", f"xxhash64(bigint(sample_id)) AS {BUCKET_COLUMN}")
        n_buckets = f"ceil(nvl(_size, 1) / {ENTRIES_PER_LOT})"
        if "barcode" in df.columns:
            bucket_expr = f"pmod(xxhash64(barcode), {n_buckets})"
        else:
            bucket_expr = f"explode(sequence(0L, {n_buckets} - 1))"
        with_sizes = self._join(df, "sample_id", struct(*df.columns), "left")
        bucketed = with_sizes.selectExpr(*df.columns, f"{bucket_expr} AS _number")
        return bucketed.selectExpr(
            *df.columns, f"xxhash64(bigint(sample_id), _number) AS {BUCKET_COLUMN}"
        )


def _bundle_rows(
    df: DataFrame, keys: Sequence[str], merging: bool = False, compressed: bool = False
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buffer_batches(batches):
            yield _pack_bundles(table, keys, value_columns, merging, compressed)

    codes_expr = "binary('')" if compressed else "array(0S)"
    schema_exprs = (
        expr
        for n in value_columns
        for expr in (f"array({n}) AS {n}", f"{codes_expr} AS {n}_codes")
    )
    return df.mapInArrow(
        pack_batches, df.selectExpr(*keys, *schema_exprs).schema.toNullable()
    )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= ROWS_PER_BUFFER:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _pack_bundles(
    rows: pa.Table,
    keys: Sequence[str],
    value_columns: Sequence[str],
    merging: bool,
    compressed: bool,
) -> pa.RecordBatch:
    labels = np.array([rows[key].to_numpy() for key in keys])
    encoded = {
        name: rows[name].combine_chunks().dictionary_encode("encode")
        for name in value_columns
    }
    order = (
        _distinct_row_indices(labels, encoded.values())
        if merging
        else np.lexsort(labels)
    )
    is_bundle_start = np.append(True, np.diff(labels[:, order]).any(axis=0))
    if not compressed:
        is_bundle_start[::ROWS_PER_BUNDLE] = True
    bundle_ids = np.cumsum(is_bundle_start) - 1
    row_offsets = np.append(np.flatnonzero(is_bundle_start), len(order))
    columns = {
        key: rows[key].take(order[is_bundle_start]).combine_chunks() for key in keys
    }
    for name, dict_array in encoded.items():
        dict_size = len(dict_array.dictionary)
        # Codes are assigned in order of first appearance, so each bundle gets a contiguous range.
        pairs = pc.dictionary_encode(
            bundle_ids * dict_size + dict_array.indices.to_numpy()[order]
        )
        value_bundle_ids, value_indices = np.divmod(
            pairs.dictionary.to_numpy(), dict_size
        )
        dict_offsets = np.searchsorted(
            value_bundle_ids, np.arange(len(row_offsets))
        ).astype(np.int32)
        codes = pairs.indices.to_numpy() - dict_offsets[bundle_ids]
        columns[name] = pa.ListArray.from_arrays(
            dict_offsets, dict_array.dictionary.take(value_indices)
        )
        if compressed:
            columns[f"{name}_codes"] = pa.array(
                map(_compress_codes, np.split(codes, row_offsets[1:-1]))
            )
        else:
            columns[f"{name}_codes"] = pa.ListArray.from_arrays(
                row_offsets, np.int16(codes)
            )
    return pa.record_batch(columns)


def _distinct_row_indices(
    labels: np.ndarray, columns: Iterable[pa.DictionaryArray]
) -> np.ndarray:
    """Return one index per distinct row, sorted by labels and then codes so the codes form runs."""
    # NumPy sorts integers of up to 16 bits in linear time.
    codes = (
        np.min_scalar_type(len(c.dictionary)).type(c.indices.to_numpy())
        for c in columns
    )
    keys = [*labels, *codes]
    order = np.lexsort(keys[::-1])
    return order[
        np.append(True, np.any([np.diff(key[order]) != 0 for key in keys], axis=0))
    ]


def _compress_codes(codes: np.ndarray) -> bytes:
    """Serialize the codes as a 4-byte count followed by zstd-compressed deltas.

    The deltas are split into byte planes to improve compression.
    """
    deltas = np.diff(codes, prepend=0).astype("<i4")
    byte_planes = deltas.view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(codes).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress_codes(packed: bytes) -> np.ndarray:
    byte_planes = pa.decompress(packed[4:], 4 * int.from_bytes(packed[:4]), "zstd")
    return (
        np.frombuffer(byte_planes, np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
        .cumsum()
    )


def _unpack_bundles(bundles: pa.Table, keys: Sequence[str]) -> pa.Table:
    value_columns = bundles.column_names[len(keys) :: 2]
    row_counts = [
        int.from_bytes(packed[:4])
        for packed in bundles[f"{value_columns[0]}_codes"].to_pylist()
    ]
    bundle_ids = np.repeat(np.arange(len(bundles)), np.int64(row_counts))
    columns = {key: bundles[key].take(bundle_ids) for key in keys}
    for name in value_columns:
        dict_sizes = pc.list_value_length(bundles[name]).to_numpy()
        dict_offsets = np.cumsum(dict_sizes) - dict_sizes
        bundle_codes = map(_decompress_codes, bundles[f"{name}_codes"].to_pylist())
        codes = np.concatenate([np.zeros(0, np.int64), *bundle_codes])
        columns[name] = pc.list_flatten(bundles[name]).take(
            codes + dict_offsets[bundle_ids]
        )
    return pa.table(columns)
