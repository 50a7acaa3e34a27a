"""Utilities for ragged NumPy arrays, stored as flat values plus offsets, and conversion to and from Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

T = TypeVar("T")

# Kernels use a few dozen bytes of memory per character, so they process about this much text at a time.
SLICE_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, breaks: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of true values, splitting runs at the positions in ``breaks``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[breaks] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def overlap_group_starts(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Given intervals sorted by start, return the indices of those that neither overlap nor adjoin an earlier one."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    return np.flatnonzero(is_group_start)


def chunk_runs(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Group runs into consecutive ranges of at most ``max_size`` elements. An oversized run gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, stop
        start = stop


def batch_by_weight(
    items: Iterable[T], weight_fn: Callable[[T], int], target_weight: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each as soon as it reaches ``target_weight``."""
    batch, total_weight = [], 0
    for item in items:
        batch.append(item)
        total_weight += weight_fn(item)
        if total_weight >= target_weight:
            yield batch
            batch, total_weight = [], 0
    if batch:
        yield batch


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` bytes in ``column``."""
    for batch in batches:
        for start, stop in chunk_runs(
            lengths_to_offsets(pc.binary_length(batch[column]).to_numpy()), target_bytes
        ):
            yield batch.slice(start, stop - start)
        # Arrow's memory pool retains freed memory, which an idle worker would otherwise hold through later stages.
        pa.default_memory_pool().release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no key spans multiple batches."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := run_offsets(batch[key].to_numpy())[-2]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, along with their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each run of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of non-null numeric lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
