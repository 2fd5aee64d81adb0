"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, the files are private to one task attempt. They are anonymous, deleted
on close and never read by another task, so executor loss does not lose any results.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np


@dataclass(frozen=True)
class SpillManager:
    """Storage allocator that limits each array or queue to ``buffer_bytes`` of memory."""

    buffer_bytes: int

    @property
    def block(self) -> int:
        """Number of elements to process at a time, leaving headroom for NumPy temporaries."""
        return min(max(16, self.buffer_bytes // 512), 1 << 22)

    def blocks(self, length: int) -> Iterator[slice]:
        """Return block-sized slices covering ``length`` elements."""
        return (
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        )

    def file(self) -> BinaryIO:
        """Open an anonymous temp file in the executor's first Spark local directory, if any."""
        local_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(
            dir=local_dir if os.path.isdir(local_dir) else None
        )

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds ``buffer_bytes``."""
        if length * np.dtype(dtype).itemsize <= self.buffer_bytes:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=(length,)))


class BucketQueue:
    """A priority queue of integer tuples, FIFO within each priority.

    Tuples are pushed and popped in blocks, as arrays with one row per field. When the buffer is
    full, each priority's tuples are spilled contiguously so that I/O is in long sequential runs.
    """

    def __init__(self, spill_manager: SpillManager, num_fields: int, dtype: type):
        self._space = spill_manager
        self._nothing = np.empty((num_fields, 0), dtype)
        self._buffered: defaultdict[int, deque[np.ndarray]] = defaultdict(deque)
        self._spilled: defaultdict[int, deque[tuple[int, int]]] = defaultdict(deque)
        self._buffered_bytes = 0
        self._file: BinaryIO | None = None

    def close(self) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, tuples: np.ndarray) -> None:
        block = tuples.astype(self._nothing.dtype, order="C")
        self._buffered[priority].append(block)
        self._buffered_bytes += block.nbytes
        if self._buffered_bytes > self._space.buffer_bytes:
            self._spill()

    def pop(self, priority: int, target_count: float = np.inf) -> np.ndarray:
        """Pop a priority's oldest blocks until ``target_count`` tuples are reached (default: all)."""
        spilled = self._spilled[priority]
        buffered = self._buffered[priority]
        blocks, count = [self._nothing], 0
        while count < target_count and (spilled or buffered):
            if spilled:
                blocks.append(self._read(*spilled.popleft()))
            else:
                blocks.append(buffered.popleft())
                self._buffered_bytes -= blocks[-1].nbytes
            count += blocks[-1].shape[1]
        return np.concatenate(blocks, axis=1)

    def _spill(self) -> None:
        self._file = self._file or self._space.file()
        self._file.seek(0, os.SEEK_END)
        for priority, blocks in self._buffered.items():
            tuples = np.concatenate([self._nothing, *blocks], axis=1)
            blocks.clear()
            for block_slice in self._space.blocks(tuples.shape[1]):
                offset = self._file.tell()
                size = self._file.write(tuples[:, block_slice].tobytes())
                self._spilled[priority].append((offset, size))
        self._buffered_bytes = 0

    def _read(self, offset: int, size: int) -> np.ndarray:
        self._file.seek(offset)
        values = np.frombuffer(self._file.read(size), self._nothing.dtype)
        return values.reshape(len(self._nothing), -1)
