"""Arrays and priority queues that spill to shared storage when they exceed a task's memory budget."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow.fs

from tillroll.llm.files import open_store

_MAX_KEY = np.iinfo(np.int64).max
_FENCES_PER_BATCH = 64


class SpillSpace:
    """A per-task spill directory under `folder`, created lazily and deleted when the `with` block exits.

    `memory_bytes` is the spill threshold for each array or queue.
    """

    def __init__(self, folder: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.n_files = 0
        self._uri = f"{folder}/{uuid4().hex}"

    def __enter__(self) -> SpillSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        if self.n_files:
            self._store.delete_dir(self._own_folder)

    def array(self, blocks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        """Concatenate `blocks` into one array, spilling it if it exceeds the memory budget.

        A spilled array is memory-mapped on a local filesystem and read back into memory otherwise.
        """
        blocks, buffered, n_bytes = (
            (block.astype(dtype, copy=False) for block in blocks),
            [np.empty(0, dtype)],
            0,
        )
        for block in blocks:
            buffered.append(block)
            n_bytes += block.nbytes
            if n_bytes > self.memory_bytes:
                path = self._write(chain(buffered, blocks))
                if isinstance(self._store, pyarrow.fs.LocalFileSystem):
                    return np.asarray(np.memmap(path, dtype, "r"))
                with self._store.open_input_file(path) as file:
                    return np.frombuffer(file.read_buffer(), dtype)
        return np.concatenate(buffered)

    def rows(self, rows: np.ndarray) -> _SpilledRows:
        path = self._write([rows])
        return _SpilledRows(self._store, path, rows.shape)

    def _write(self, blocks: Iterable[np.ndarray]) -> str:
        if not self.n_files:
            self._store, self._own_folder = open_store(self._uri)
            self._store.create_dir(self._own_folder)
        self.n_files += 1
        path = f"{self._own_folder}/{self.n_files}"
        with self._store.open_output_stream(path, compression=None) as file:
            for block in blocks:
                file.write(block.tobytes())
        return path


class DiskQueue:
    """A priority queue of int64 rows, keyed on the first column. Rows are pushed and popped in batches.

    Rows are stored in sorted runs. When the in-memory runs exceed the memory budget, they are merged into one run and
    spilled to disk. Every n-th key of a run stays in memory as a fence pointer, used to pick the next batch's maximum
    key.
    """

    def __init__(self, spill_space: SpillSpace, batch_rows: int):
        self._space = spill_space
        self._spacing = max(1, batch_rows // _FENCES_PER_BATCH)
        self._runs: list[_SortedRun] = []
        self._fences = np.empty(0, np.int64)

    def push(self, rows: np.ndarray) -> None:
        if not len(rows):
            return
        self._runs.append(_SortedRun(rows, self._spacing))
        self._fences = np.append(self._fences, self._runs[-1].fences)
        in_memory_runs = [run for run in self._runs if isinstance(run.rows, np.ndarray)]
        if sum(run.rows.nbytes for run in in_memory_runs) > self._space.memory_bytes:
            merged = _SortedRun(
                np.concatenate([run.take(_MAX_KEY) for run in in_memory_runs]),
                self._spacing,
            )
            if 2 * merged.rows.nbytes > self._space.memory_bytes:
                merged.rows = self._space.rows(merged.rows)
            self._runs = [run for run in self._runs if run.head is not None] + [merged]
            self._fences = np.concatenate(
                [run.fences[run.fences >= run.head] for run in self._runs]
            )

    def drain(self) -> Iterator[np.ndarray]:
        """Pop sorted batches, smallest keys first, until the queue is empty. Rows may be pushed between batches."""
        while self._runs:
            exceeds_batch = len(self._fences) > _FENCES_PER_BATCH
            max_key = (
                int(np.partition(self._fences, _FENCES_PER_BATCH)[_FENCES_PER_BATCH])
                if exceeds_batch
                else _MAX_KEY
            )
            batch = np.concatenate(
                [run.take(max_key) for run in self._runs if run.head <= max_key]
            )
            self._runs = [run for run in self._runs if run.head is not None]
            self._fences = self._fences[self._fences > max_key]
            yield _sort_by_key(batch)


def _sort_by_key(rows: np.ndarray) -> np.ndarray:
    keys = rows[:, 0]
    return (
        rows
        if (keys[1:] >= keys[:-1]).all()
        else rows.take(np.argsort(keys, kind="stable"), axis=0)
    )


class _SortedRun:
    """A sorted run of rows, consumed sequentially. `head` is the next key, or None once the run is exhausted."""

    def __init__(self, rows: np.ndarray, spacing: int):
        self.rows = _sort_by_key(rows)
        self.fences = self.rows[spacing - 1 :: spacing, 0].copy()
        self.head = int(self.rows[0, 0])
        self._spacing, self._taken = spacing, 0

    def take(self, max_key: int) -> np.ndarray:
        candidates = self.rows[
            self._taken : (self.fences.searchsorted(max_key, "right") + 1)
            * self._spacing
        ]
        count = candidates[:, 0].searchsorted(max_key, "right")
        self._taken += count
        self.head = int(candidates[count, 0]) if count < len(candidates) else None
        if self.head is None and isinstance(self.rows, _SpilledRows):
            self.rows.discard()
        return candidates[:count]


class _SpilledRows:
    """Rows stored in a spill file and read on demand by slicing."""

    def __init__(
        self, filesystem: pyarrow.fs.FileSystem, path: str, shape: tuple[int, int]
    ):
        self._store, self._path, (self._length, self._width) = filesystem, path, shape

    def __getitem__(self, rows: slice) -> np.ndarray:
        start, end, _ = rows.indices(self._length)
        with self._store.open_input_file(self._path) as file:
            content = file.read_at(
                (end - start) * 8 * self._width, start * 8 * self._width
            )
        return np.frombuffer(content, np.int64).reshape(-1, self._width)

    def discard(self) -> None:
        self._store.delete_file(self._path)
