"""File-backed arrays and a spilling priority queue for task-side data that exceeds memory."""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_right
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote

import numpy as np
from numpy.typing import DTypeLike
from pyarrow import fs

from regweave.execution import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLES_PER_BLOCK = 256
ITEM_BYTES = 16


@dataclass(frozen=True)
class Workspace:
    """The spill location, spill threshold and number of items processed at a time.

    ``folder`` can be on any filesystem that ``pyarrow.fs`` supports, since queues only write whole
    files and read them sequentially. Random-access arrays also spill there if it is a local mount.
    """

    folder: str | None = None
    block: int = 1 << 16
    resident_bytes: int = 4 << 20

    @cached_property
    def location(self) -> tuple[fs.FileSystem, str]:
        if self.folder is None:
            raise ValueError(
                f"a workspace needs a folder beyond {self.resident_bytes} bytes"
            )
        scheme = "file:" if self.folder.startswith("/") else ""
        return fs.FileSystem.from_uri(scheme + quote(self.folder, safe="/:@"))

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array. Any backing file is anonymous, so it is freed with the array."""
        is_large = length * np.dtype(dtype).itemsize > self.resident_bytes
        if not (is_large and isinstance(self.location[0], fs.LocalFileSystem)):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.location[1]) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class _SortedRun:
    """Sorted (key, value) rows. Once they are spilled, only a sparse key index stays in memory."""

    def __init__(self, items: np.ndarray, stride: int) -> None:
        self._head = items
        self._stride = stride
        self._taken = 0
        self._length = len(items)
        self._samples = items[stride - 1 :: stride, 0].copy()
        self._file: tuple[fs.FileSystem, str] | None = None

    def __len__(self) -> int:
        return self._length - self._taken

    def move_to(self, filesystem: fs.FileSystem, folder: str) -> None:
        self._file = filesystem, f"{folder}/queue-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(self._file[1]) as sink:
            sink.write(self._head.ravel())
        self._head = self._head[:1].copy()

    def samples(self, count: int) -> np.ndarray:
        return self._samples[self._taken // self._stride :][:count]

    def take(self, max_key: int) -> np.ndarray:
        """Remove and return the items with keys up to and including ``max_key``."""
        if self._file and not (len(self._head) and self._head[-1, 0] > max_key):
            start = self._taken + len(self._head)
            stop = (
                int(self._samples.searchsorted(max_key, "right")) + 1
            ) * self._stride
            if (count := min(stop, self._length) - start) > 0:
                with self._file[0].open_input_file(self._file[1]) as source:
                    data = source.read_at(ITEM_BYTES * count, ITEM_BYTES * start)
                self._head = np.vstack(
                    [self._head, np.frombuffer(data, np.int64).reshape(-1, 2)]
                )
        count = bisect_right(self._head[:, 0], max_key)
        items = self._head[:count]
        remaining = self._head[count:]
        self._head, self._taken = (
            remaining.copy() if self._file else remaining
        ), self._taken + count
        if self._file and not self:
            self._file[0].delete_file(self._file[1])
        return items


class SpillingQueue:
    """A priority queue of distinct 64-bit keys with values, pushed and popped in batches.

    Each push adds a sorted run, and each pop merges the heads of the runs. When the in-memory runs
    exceed the workspace's limit, they are merged into a spill file, which is deleted once read.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self._stride = max(workspace.block // SAMPLES_PER_BLOCK, 1)
        self._resident: list[_SortedRun] = []
        self._spilled: list[_SortedRun] = []

    def __bool__(self) -> bool:
        return bool(self._resident or self._spilled)

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        if len(keys):
            items = np.stack([keys, values], axis=1).take(np.argsort(keys), axis=0)
            self._resident.append(_SortedRun(items, self._stride))
        if ITEM_BYTES * sum(map(len, self._resident)) > self._workspace.resident_bytes:
            merged = _SortedRun(
                _merge_runs(self._resident, np.iinfo(np.int64).max), self._stride
            )
            merged.move_to(*self._workspace.location)
            self._resident, self._spilled = [], [*self._spilled, merged]

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop roughly one block of the smallest keys in ascending order, with their values."""
        runs = self._spilled + self._resident
        n_samples = self._workspace.block // self._stride
        samples = np.sort(np.concatenate([run.samples(n_samples) for run in runs]))
        max_key = (
            samples[n_samples - 1]
            if len(samples) >= n_samples
            else np.iinfo(np.int64).max
        )
        keys, values = np.ascontiguousarray(_merge_runs(runs, max_key).T)
        self._resident = list(filter(None, self._resident))
        self._spilled = list(filter(None, self._spilled))
        return keys, values


def _merge_runs(runs: list[_SortedRun], max_key: int) -> np.ndarray:
    items = np.concatenate([run.take(max_key) for run in runs])
    return items.take(np.argsort(items[:, 0], kind="stable"), axis=0)
