"""Convert between Arrow batches and flat NumPy arrays inside a task."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Bytes of text to process at a time, so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


def slice_batches(
    batches: Batches, column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = run_offsets(np.cumsum(sizes, dtype=np.int64) // target_bytes)
        for start, stop in pairwise(offsets):
            yield batch.slice(start, stop - start)
    # Python workers are reused, so release unused Arrow memory before the next task.
    pa.default_memory_pool().release_unused()


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks that reach ``target_size``. The last may be smaller."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_group(batches: Batches, *keys: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric ``keys`` so that no group spans multiple batches."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            last_group_start = run_offsets(*columns_to_numpy(batch, *keys))[-2]
            if last_group_start:
                yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
                pending = []
            elif pending and any(pending[0][key][0] != batch[key][0] for key in keys):
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def flatten_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating null as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the row index of each."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), segment_ids(sizes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def extract_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[slice, pa.Array]]:
    """Copy spans of ``data`` in bounded chunks, yielding (slice of span indices, binary array)."""
    for start, stop in pairwise(run_offsets(np.cumsum(sizes) // SLICE_BYTES)):
        chunk = slice(start, stop)
        yield chunk, to_binary_array(
            data[concat_ranges(starts[chunk], sizes[chunk])],
            sizes_to_offsets(sizes[chunk]),
        )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def aggregate_over_runs(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each run with ``ufunc`` and repeat the result per element. Runs must be non-empty."""
    return np.repeat(ufunc.reduceat(values, offsets[:-1]), np.diff(offsets))
