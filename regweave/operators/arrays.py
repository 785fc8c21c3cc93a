"""Conversions between Arrow columns and NumPy arrays for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)


def sorted_labels(column: pa.ChunkedArray) -> pa.Array:
    """Return the distinct values, sorted so that results don't depend on input row order."""
    return pc.unique(column).sort()


def get_label_indices(
    column: pa.ChunkedArray | pa.Array, labels: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``labels``, or -1 if absent."""
    return pc.index_in(column, labels).fill_null(-1).to_numpy()


def merge_labels(
    chunks: Sequence[pa.DictionaryArray],
) -> tuple[pa.Array, Iterator[np.ndarray]]:
    """Return the combined :func:`sorted_labels` and each chunk's :func:`get_label_indices`.

    Indices are generated lazily, without decoding the chunks. Nulls are not treated as labels.
    """
    values = pa.concat_arrays([chunk.dictionary for chunk in chunks])
    ranks = pc.rank(values, tiebreaker="dense").to_numpy().astype(np.int64) - 1
    unique_indices = np.empty(ranks.max(initial=-1) + 1, np.int64)
    unique_indices[ranks] = np.arange(len(ranks))
    mappings = np.split(ranks, np.cumsum([len(chunk.dictionary) for chunk in chunks]))
    chunk_codes = (chunk.indices.fill_null(-1).to_numpy() for chunk in chunks)
    return values.take(unique_indices), (
        np.append(mapping, -1)[codes] for codes, mapping in zip(chunk_codes, mappings)
    )


def filter_equal(table: pa.Table, column: str, value: object) -> pa.Table:
    return table.filter(pc.equal(table[column], value))


def to_matrix(lists: pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_single_row_list(values: pa.Array | np.ndarray) -> pa.Array:
    """Wrap ``values`` in a single-row list column."""
    return pa.ListArray.from_arrays([0, len(values)], values)


def repeat_key_columns(
    table: pa.Table, columns: Sequence[str], n_rows: int
) -> dict[str, pa.Array]:
    """Repeat the first row's values of ``columns`` as the keys for ``n_rows`` result rows."""
    indices = np.zeros(n_rows, np.int64)
    return {column: table[column].take(indices) for column in columns}
