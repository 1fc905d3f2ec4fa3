"""Arrays and a priority queue that spill to a task's local disk.

Spill files are created in Spark's local directories. They are anonymous and private to one task attempt, so
nothing else reads them and they are removed when the attempt ends.
"""

import os
import tempfile
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

# Vectors of this length fit in the CPU cache.
_BLOCK_SIZE = 1 << 14


def create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)


class Workspace:
    """Array allocator that keeps arrays of up to ``capacity`` items in memory and memory-maps larger ones.

    ``block`` is the number of items to process at a time.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.block = min(capacity, _BLOCK_SIZE)

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        if length <= self.capacity:
            return np.zeros(length, dtype)
        with create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=int(length)))

    def indices(self, length: int, max_value: int) -> np.ndarray:
        """Allocate a zero-filled integer array whose dtype can hold values up to ``max_value``."""
        return self.zeros(length, np.int32 if max_value < 2**31 else np.int64)

    def blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]


class Spool:
    """An append-only array of unknown length that is written to disk incrementally."""

    def __init__(self, dtype: DTypeLike):
        self._dtype = dtype
        self._file = create_spill_file()

    def extend(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, self._dtype))

    def finish(self) -> np.ndarray:
        with self._file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self._dtype, "r"))
                if file.tell()
                else np.zeros(0, self._dtype)
            )


class DiskQueue:
    """A monotone priority queue of 64-bit items, where each priority in ``range(size)`` is pushed exactly once.

    Only the page of priorities being drained is held in memory. Items for later pages are appended to their
    page's region of a spill file and loaded in bulk when that page is reached, so each is written and read once.
    """

    def __init__(self, space: Workspace, size: int):
        self._size = size
        self._page_size = min(size, space.capacity)
        self._page_start = 0
        self._page, self._present = np.zeros(self._page_size, np.int64), np.zeros(
            self._page_size + 1, bool
        )
        self._stored_items = space.zeros(size, np.int64)
        self._stored_places = space.zeros(size, np.int32)
        self._stored_until = list(range(0, size, space.capacity))
        self._block = space.block

    def push(self, priorities: np.ndarray, items: np.ndarray) -> None:
        """Add items, which must be sorted by ascending priority."""
        num_pushed = 0
        while num_pushed < len(items):
            page = int(priorities[num_pushed]) // self._page_size
            page_slice = slice(
                num_pushed,
                num_pushed := int(
                    priorities.searchsorted((page + 1) * self._page_size)
                ),
            )
            offsets = priorities[page_slice] - page * self._page_size
            if page * self._page_size == self._page_start:
                self._page[offsets], self._present[offsets] = items[page_slice], True
            else:
                spill_slice = slice(
                    self._stored_until[page], self._stored_until[page] + len(offsets)
                )
                self._stored_items[spill_slice], self._stored_places[spill_slice] = (
                    items[page_slice],
                    offsets,
                )
                self._stored_until[page] = spill_slice.stop

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(first_priority, items)`` for blocks of consecutive priorities, in ascending order.

        More items may be pushed between iterations.
        """
        for page in range(len(self._stored_until)):
            self._page_start = page * self._page_size
            spill_slice = slice(self._page_start, self._stored_until[page])
            self._page[self._stored_places[spill_slice]] = self._stored_items[
                spill_slice
            ]
            self._present[self._stored_places[spill_slice]] = True
            offset = 0
            while self._present[offset]:
                num_ready = (
                    int(self._present[offset : offset + self._block].argmin())
                    or self._block
                )
                yield self._page_start + offset, self._page[offset : offset + num_ready]
                offset += num_ready
            if offset < min(self._page_size, self._size - self._page_start):
                raise LookupError(
                    f"nothing was pushed with the priority {self._page_start + offset}"
                )
            self._present[:] = False
