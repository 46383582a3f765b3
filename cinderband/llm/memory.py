"""Reduce the memory footprint of Python workers between tasks.

Workers are reused, and their allocators retain memory that a task has freed. Over a multi-stage
job, every worker, including idle ones, would otherwise stay at its peak memory usage.
"""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Return unused memory to the OS from the Arrow pool and, where supported, the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
