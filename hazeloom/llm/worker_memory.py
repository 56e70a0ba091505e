"""Manage Python worker memory between tasks.

Spark reuses workers for the whole application, so memory retained by one step adds to the usage of all later steps.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa

Built = TypeVar("Built")

_worker_cache: dict[tuple[Hashable, ...], Any] = {}
# malloc_trim is glibc-only. Unless it is called, glibc retains freed pages located below a page still in use.
_trim_heap = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def get_or_build_cached(factory: Callable[..., Built], *args: Hashable) -> Built:
    """Return ``factory(*args)``, cached across this worker's tasks. A cache miss evicts the previous entry."""
    key = (factory, *args)
    if key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[key] = factory(*args)
    return _worker_cache[key]


@contextmanager
def task_memory(keep: bool) -> Iterator[None]:
    """Clear the worker cache on entry unless ``keep`` is set, and release freed memory to the OS on exit."""
    if _worker_cache and not keep:
        _worker_cache.clear()
        _release_freed_memory()
    try:
        yield
    finally:
        _release_freed_memory()


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    if _trim_heap:
        _trim_heap(ctypes.c_size_t(0))
