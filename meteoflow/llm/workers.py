"""Memory of the Python workers, which Spark keeps for the tasks to come."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def frugal(run: Callable[[Batches], Batches]) -> Callable[[Batches], Batches]:
    """`run`, for mapInArrow, giving the memory it has freed back to the system when its task ends.

    Otherwise every idle worker holds on to the most that any of its tasks took.
    """

    def task(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
            trim(0)

    return task
