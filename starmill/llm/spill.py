"""Arrays and a priority queue for suffix sorting that spill to disk when they outgrow memory.

Spill files are anonymous temporary files owned by a single task. They are deleted whether the task
succeeds or fails, and a retried task creates its own.
"""

from __future__ import annotations

import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import numpy as np
from numpy.typing import DTypeLike

from starmill.llm.hashing import run_start_mask

_EMPTY_SLOT = -1


@dataclass(frozen=True)
class Workspace:
    """Allocator for arrays and files that spill to ``folder`` once they exceed ``memory_bytes``.

    Spilling is disabled if no folder is set. Arrays are processed ``block`` items at a time, and a
    queue holds ``page`` tuples in memory.
    """

    folder: str | None = None
    memory_bytes: int = 24 << 20
    block: int = 1 << 16
    page: int = 1 << 21

    def blocks(self, length: int) -> Iterator[slice]:
        """Return consecutive slices that cover ``length`` items."""
        starts = range(0, length, self.block)
        return (slice(start, min(start + self.block, length)) for start in starts)

    def _spills(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.memory_bytes

    def zeros(self, length: int, dtype: DTypeLike = np.int32) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the spill threshold."""
        if not self._spills(int(length) * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(int(length),)))

    def file(self) -> IO[bytes]:
        """Create a temporary file that stays in memory until it exceeds the spill threshold."""
        max_size = self.memory_bytes if self.folder else 0
        return tempfile.SpooledTemporaryFile(max_size, dir=self.folder)

    def contents(self, file: IO[bytes], dtype: DTypeLike) -> np.ndarray:
        """Return a workspace ``file`` as an array that remains valid after the file is closed."""
        spilled = self._spills(file.tell())
        file.seek(0)
        if spilled:
            return np.asarray(np.memmap(file, dtype, "r"))
        return np.frombuffer(file.read(), dtype)


class SuffixQueue:
    """A disk-backed priority queue of (rank, position, longest common prefix length) tuples.

    Ranks are unique and are popped in order. Only the current page of ranks is held in memory.
    Tuples for later pages are buffered, spilled in runs grouped by page, and read back once when
    their page is loaded, so all file I/O happens in large sequential chunks.
    """

    def __init__(self, length: int, space: Workspace, file: IO[bytes]) -> None:
        self.popped = 0
        self._space, self._file = space, file
        self._size = min(length, space.page)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._buffer: list[np.ndarray] = []
        self._buffered = 0
        self._look_ahead = 1
        self._open_page()

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray) -> None:
        """Add tuples, which must be sorted by ascending rank."""
        split = ranks.searchsorted(self._first + self._size)
        self._place(ranks[:split], positions[:split], lcps[:split])
        if split < len(ranks):
            overflow = np.array(
                [ranks[split:], positions[split:], lcps[split:]], np.int32
            )
            self._buffer.append(overflow)
            self._buffered += len(ranks) - split
            if self._buffered >= self._space.page // 8:
                self._write_buffer()

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next ranks' positions and prefix lengths, stopping at the first missing rank."""
        if self.popped == self._first + self._size:
            self._open_page()
        start = self.popped - self._first
        candidates = self._positions[start : start + self._look_ahead]
        min_index = int(candidates.argmin())
        count = min_index if candidates[min_index] == _EMPTY_SLOT else len(candidates)
        self._look_ahead = min(4 * count + 1024, self._space.block)
        self.popped += count
        return candidates[:count], self._prefixes[start : start + count]

    def room(self) -> int:
        """Return the maximum number of ranks that can be skipped in one call."""
        return min(self._first + self._size - self.popped, self._space.block)

    def skip(self, count: int) -> None:
        """Advance past the next ``count`` ranks, as if they had been pushed and popped."""
        self.popped += count

    def _place(
        self, ranks: np.ndarray, positions: np.ndarray, lcps: np.ndarray
    ) -> None:
        slots = np.subtract(ranks, self._first, dtype=np.intp)
        self._positions[slots], self._prefixes[slots] = positions, lcps

    def _write_buffer(self) -> None:
        tuples = np.hstack(self._buffer)
        self._buffer, self._buffered = [], 0
        pages = tuples[0] // self._size
        order = pages.argsort(kind="stable")
        for indices in np.split(
            order, np.flatnonzero(run_start_mask(pages[order]))[1:]
        ):
            run = tuples.take(indices, axis=1).tobytes()
            self._runs[int(pages[indices[0]])].append((self._file.seek(0, 2), len(run)))
            self._file.write(run)

    def _open_page(self) -> None:
        if self._buffer:
            self._write_buffer()
        self._first = self.popped
        self._positions = np.full(self._size, _EMPTY_SLOT, np.int32)
        self._prefixes = np.empty(self._size, np.int32)
        for offset, n_bytes in self._runs.pop(self._first // self._size, []):
            self._file.seek(offset)
            self._place(
                *np.frombuffer(self._file.read(n_bytes), np.int32).reshape(3, -1)
            )
