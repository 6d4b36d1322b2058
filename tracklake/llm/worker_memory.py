"""Memory of Python workers, which Spark keeps for later tasks beside the executor's own."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system; Arrow and the C library would keep it for the process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def leaves_no_memory(run: Callable[[Iterator], Iterator], *caches) -> Callable[[Iterator], Iterator]:
    """``run``, a function for ``mapInArrow``, in a worker without earlier tasks' free memory; its own goes at the end.

    ``caches`` are functions under ``lru_cache`` whose results no later task should find in memory.
    """
    def task(batches):
        give_back()
        yield from run(batches)
        for cache in caches:
            cache.cache_clear()
        give_back()

    return task
