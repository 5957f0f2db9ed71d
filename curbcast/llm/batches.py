"""Executor-side Arrow helpers for size-bounded batching and flattened lists with offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 2**20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    return concat_ranges(0, np.diff(run_offsets(is_run_start)))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a list array, which must have no nulls."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into one binary value without copying the data."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def cuts(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each total at most ``limit``, excluding their last element."""
    bounds = run_offsets(mark_run_starts(sizes_to_offsets(sizes)[:-1] // limit))
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


def compute_text_slices(texts: pa.Array) -> list[slice]:
    return cuts(pc.binary_length(texts).to_numpy() + 64, SLICE_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in compute_text_slices(batch["text"]):
            yield batch[row_slice]
    # Python workers are reused across tasks, so release the memory these batches used.
    pa.default_memory_pool().release_unused()


def group_into_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group batch slices into shards of about ``target_bytes`` to amortize work over many texts."""
    shard, shard_bytes = [], 0
    for batch in split_text_batches(batches):
        shard.append(batch)
        shard_bytes += batch.nbytes
        if shard_bytes >= target_bytes:
            yield shard
            shard, shard_bytes = [], 0
    if shard:
        yield shard


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``keys``."""
    pending = []
    for batch in filter(len, batches):
        key_batch = pa.concat_batches(
            [*(prev[-1:] for prev in pending[-1:]), batch]
        ).select(keys)
        is_run_start = mark_run_starts(
            *(column.to_numpy() for column in key_batch.columns)
        )[-len(batch) :]
        if is_run_start.any():
            last_run_start = np.flatnonzero(is_run_start)[-1]
            if pending or last_run_start:
                yield pa.concat_batches([*pending, batch[:last_run_start]])
            pending, batch = [], batch[last_run_start:]
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)
