"""Reduce Python worker memory usage between tasks."""

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory to the OS. Spark keeps idle workers alive, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
