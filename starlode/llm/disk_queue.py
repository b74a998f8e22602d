"""Arrays and a priority queue that spill to disk when they exceed one page."""

from __future__ import annotations

import io
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class Workspace:
    """Per-task scratch storage, backed by anonymous temporary files in ``folder``, or by memory if it is None.

    Files are deleted when their last reference is closed, even if the task is killed. ``page`` is the maximum number
    of entries that an array or a queue may hold in memory.
    """

    folder: str | None
    page: int = 1 << 20

    def file(self) -> BinaryIO:
        return (
            io.BytesIO()
            if self.folder is None
            else tempfile.TemporaryFile(dir=self.folder)
        )

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if self.folder is None or size <= self.page:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def pages(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.page, size))
            for start in range(0, size, self.page)
        ]


class Spool:
    """An append-only array builder backed by workspace storage."""

    def __init__(self, space: Workspace, dtype: DTypeLike):
        self._file = space.file()
        self._dtype = dtype
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype).tobytes())
        self.size += len(values)

    def finish(self) -> np.ndarray:
        if isinstance(self._file, io.BytesIO):
            return np.frombuffer(self._file.getbuffer(), self._dtype)
        with self._file as file:
            return (
                np.asarray(np.memmap(file, self._dtype, "r+"))
                if self.size
                else np.zeros(0, self._dtype)
            )


class DiskQueue:
    """A priority queue of (priority, position, common prefix) tuples, where each priority below ``size`` occurs once.

    Only the current page of priorities is held in memory. Tuples for later pages are buffered and spilled as
    runs sorted by page, so each tuple is written and read at most once, using sequential I/O.
    """

    def __init__(self, space: Workspace, size: int, dtype: DTypeLike):
        self._space = space
        self._size = size
        self._dtype = np.dtype(dtype)
        self._first = 0
        self._length = min(space.page, size)
        self._positions, self._common = np.empty((2, self._length), dtype)
        self._present = np.zeros(self._length + 1, bool)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._file: BinaryIO | None = None
        self._runs: list[np.ndarray] = []

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, prefix_lengths: np.ndarray
    ) -> None:
        if self._first + self._length < self._size:
            deferred = priorities >= self._first + self._length
            self._buffer.append(
                np.array(
                    [
                        priorities[deferred],
                        positions[deferred],
                        prefix_lengths[deferred],
                    ],
                    self._dtype,
                )
            )
            self._buffered += self._buffer[-1].shape[1]
            if self._buffered >= self._length:
                self._write_run()
            priorities = priorities[~deferred]
            positions = positions[~deferred]
            prefix_lengths = prefix_lengths[~deferred]
        self._place(priorities, positions, prefix_lengths)

    def drain(
        self, max_batch_size: int = 1 << 15
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of positions and common prefix lengths in priority order.

        A batch stops at the first priority that has not been pushed yet.
        """
        for page, page_slice in enumerate(self._space.pages(self._size)):
            if page:
                self._load(page)
            cursor = 0
            while cursor < page_slice.stop - page_slice.start:
                end = cursor + min(int(self._present[cursor:].argmin()), max_batch_size)
                if end == cursor:
                    raise RuntimeError(
                        f"Priority {page_slice.start + cursor} was due before it was pushed."
                    )
                yield self._positions[cursor:end].astype(np.int64), self._common[
                    cursor:end
                ].copy()
                cursor = end
        if self._file:
            self._file.close()

    def _place(
        self, priorities: np.ndarray, positions: np.ndarray, prefix_lengths: np.ndarray
    ) -> None:
        slots = priorities - np.int64(self._first)
        self._positions[slots], self._common[slots], self._present[slots] = (
            positions,
            prefix_lengths,
            True,
        )

    def _write_run(self) -> None:
        entries = np.hstack(self._buffer)
        last_page = (self._size - 1) // self._length
        page_ids = (entries[0] // self._length).astype(np.min_scalar_type(last_page))
        end_offsets = (
            np.cumsum(np.bincount(page_ids, minlength=last_page + 1))
            * 3
            * self._dtype.itemsize
        )
        self._file = self._file or self._space.file()
        self._runs.append(self._file.seek(0, io.SEEK_END) + np.append(0, end_offsets))
        self._file.write(
            entries.take(page_ids.argsort(kind="stable"), axis=1).tobytes("F")
        )
        self._buffer, self._buffered = [], 0

    def _load(self, page: int) -> None:
        if self._buffered:
            self._write_run()
        self._first, self._present[:] = page * self._length, False
        for offsets in self._runs:
            self._file.seek(offsets[page])
            self._place(
                *np.frombuffer(
                    self._file.read(offsets[page + 1] - offsets[page]), self._dtype
                )
                .reshape(-1, 3)
                .T
            )
