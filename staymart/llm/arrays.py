"""NumPy and Arrow helpers that run on the executors.

A column of variable-length values is represented as one flat array and its *offsets*: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
# Added to each row's text size, so that a batch of empty texts is also bounded.
_ROW_OVERHEAD_BYTES = 64


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the value that contains each of the given flat-array positions."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative integers, returning the sorted keys and their original indices."""
    keys, index_bits = keys.astype(np.int64, copy=False), len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting values is several times faster than ``argsort``, so pack the indices into the low bits.
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. An oversized item gets its own slice."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(parent_indices(prefix_sums, prefix_sums[start] + max_weight)), start + 1
        )
        yield slice(start, stop)
        start = stop


def flatten_binary(
    values: pa.Array | pa.ChunkedArray, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a non-null binary column, with ``suffix`` appended to each value."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if suffix:
        values = pc.binary_join_element_wise(
            values, *pa.array([b"", suffix], pa.large_binary())
        )
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from a flat array and its offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans of a flat array, but never across value boundaries."""
    starts, order = sort_with_indices(starts)
    running_max_end = np.maximum.accumulate(ends[order])
    is_start = run_start_mask(parent_indices(offsets, starts))
    is_start[1:] |= starts[1:] > running_max_end[:-1]
    return starts[is_start], running_max_end[np.roll(is_start, -1)]


SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def to_span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert sorted spans of a flat array to a ``SPANS_TYPE`` column, relative to the start of each value."""
    base_offsets = offsets[parent_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    return to_list_array(spans, np.searchsorted(starts, offsets))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches, ending each with the row at which column ``by`` reaches ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        prefix_sums = lengths_to_offsets(
            pc.binary_length(batch[by]).to_numpy() + _ROW_OVERHEAD_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(prefix_sums, prefix_sums[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining_bytes = remaining_bytes - (prefix_sums[stop] - prefix_sums[start])
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def split_last_group(
    batch: pa.RecordBatch, key: str
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split a batch sorted by ``key`` into its complete groups and the last, which may continue in the next batch."""
    keys = batch[key].to_numpy()
    split_index = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
    return batch[:split_index], batch[split_index:]
