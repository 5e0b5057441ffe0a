"""Content-defined anchors (minimizers), which co-locate identical byte windows without shuffling every window.

A window's anchor is the minimum hash of its n-grams, so identical windows have the same anchor.
Adjacent windows usually share an anchor, and such a run of windows is called a *segment*.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from staymart.llm.arrays import run_start_mask, parent_indices, concat_ranges

# Small enough for a batch's hashes to fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Segments(NamedTuple):
    """Runs of ``count`` consecutive windows, each run beginning at byte offset ``start``."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> Segments:
        return Segments(*(column[indexer] for column in self))

    def cut(self, max_windows: np.ndarray | int) -> Segments:
        """Split the segments into runs of at most ``max_windows``, given as a scalar or per segment."""
        max_windows = np.broadcast_to(max_windows, self.count.shape)
        n_parts = -(-self.count // max_windows)
        parents = self.take(np.repeat(np.arange(len(n_parts)), n_parts))
        step = np.repeat(max_windows, n_parts)
        part_offsets = concat_ranges(0, n_parts) * step
        return Segments(
            parents.start + part_offsets,
            np.minimum(parents.count - part_offsets, step),
            parents.anchor,
        )


def find_segments(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Segments:
    """Group all windows that don't cross a text boundary into segments of at most ``window_size`` windows."""
    n_windows = len(data) - window_size + 1
    boundaries = np.sort(np.concatenate([offsets, offsets - window_size + 1]))
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_end = min(batch_start + _WINDOWS_PER_BATCH, n_windows)
        minimizers = _compute_minimizers(
            data[batch_start : batch_end + window_size - 1], window_size
        )
        is_start = run_start_mask(minimizers)
        is_start[
            boundaries[slice(*np.searchsorted(boundaries, [batch_start, batch_end]))]
            - batch_start
        ] = True
        start_indices = np.flatnonzero(is_start)
        starts.append(batch_start + start_indices)
        anchors.append(minimizers[start_indices])
    start = np.concatenate(starts)
    # Minimum hashes are skewed toward small values, so rehash them to use the full bit range.
    segments = Segments(
        start, np.diff(start, append=n_windows), _mix_hash(np.concatenate(anchors))
    )
    return segments.take(
        start + window_size <= offsets[parent_indices(offsets, start) + 1]
    ).cut(window_size)


def _compute_minimizers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's anchor. Half-window n-grams rarely match by chance and still give long segments."""
    gram_size = 8 * max(window_size // 16, 1)
    uint64_words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - gram_size + 1, np.uint64)
    for step in range(0, gram_size, 8):
        hashes = _mix_hash(hashes + uint64_words[step : step + len(hashes)])
    grams_covered = 1
    grams_per_window = window_size - gram_size + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        grams_covered = grams_covered + step
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    return (values ^ values >> 32) * _HASH_MULTIPLIER
