"""NumPy views of Arrow batches, for vectorized kernels that process many texts at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Kernels allocate several arrays with one element per byte of text. At this slice size they fit in the CPU cache.
SLICE_BYTES = 1 << 16


def giving_memory_back(
    kernel: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
) -> Callable:
    """Run a kernel with Arrow on the system allocator, shared with NumPy, and release unused memory when it ends.

    Python workers are reused across tasks, and Arrow's default allocator would retain much of a task's peak memory
    indefinitely.
    """

    def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        default_pool = pa.default_memory_pool()
        system_pool = pa.system_memory_pool()
        default_pool.release_unused()
        pa.set_memory_pool(system_pool)
        try:
            yield from kernel(batches)
        finally:
            pa.set_memory_pool(default_pool)
            system_pool.release_unused()

    return wrapper


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly ``target_bytes`` each, without splitting any text."""
    starts = run_starts(flatten_bytes(texts)[1][:-1] // target_bytes)
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``keys``."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start.nonzero()[0]


def run_lengths(starts: np.ndarray, num_rows: int) -> np.ndarray:
    """Return the length of each run, given the runs' start indices and the total row count."""
    return np.concatenate([starts[1:], [num_rows]])[: len(starts)] - starts


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    shifts = (starts - lengths.cumsum() + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted record batches so that no group spans two batches. The caller must bound the group size."""
    pending = None
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_starts(*(pending[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending
