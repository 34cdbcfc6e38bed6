"""Reduce the memory footprint of Python workers between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release memory freed by the Arrow and libc allocators back to the operating system.

    Spark keeps idle workers alive. Without this, each would stay at its peak memory usage, which counts
    against the executor's memory limit in all later stages.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
