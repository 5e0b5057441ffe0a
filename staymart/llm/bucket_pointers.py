"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

from __future__ import annotations

import numpy as np

from staymart.llm.arrays import run_start_mask, sort_with_indices

# Five bytes and the suffix index fit into one sort key.
_QGRAM_LENGTH = 5


def build_suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``data``, sorted by the first ``depth`` bytes, and each suffix's bucket pointer.

    A bucket is a range of the suffix array whose suffixes are still tied, and a suffix's pointer is the start index
    of its bucket. Suffixes are initially bucketed by their leading q-gram. Buckets with multiple suffixes are then
    sorted by the pointers at a later offset, and split where those differ. Each pass reads the pointers updated by
    the previous pass, so the offset doubles. On return, two suffixes have the same pointer if and only if their
    first ``depth`` bytes are equal.
    """
    sorted_depth = min(_QGRAM_LENGTH, depth)
    # Add 1 to every byte so that the end-of-data padding sorts first.
    padded = np.pad(data.astype(np.int64) + 1, (0, sorted_depth))
    qgrams = np.zeros(len(data), np.int64)
    for step in range(sorted_depth):
        qgrams = qgrams * 257 + padded[step : step + len(data)]

    suffixes = np.arange(len(data))
    pointers = np.full(len(data) + depth, -1)
    tied_ranks = _refine_buckets(suffixes, pointers, np.arange(len(data)), qgrams)
    while sorted_depth < depth and len(tied_ranks):
        offset = min(sorted_depth, depth - sorted_depth)
        tied_suffixes = suffixes[tied_ranks]
        keys = (
            pointers[tied_suffixes] * (len(data) + 1)
            + pointers[tied_suffixes + offset]
            + 1
        )
        tied_ranks = _refine_buckets(suffixes, pointers, tied_ranks, keys)
        sorted_depth = sorted_depth + offset
    return suffixes, pointers[: len(data)]


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, ranks: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at ``ranks`` by key and update their bucket pointers in place. Return the ranks still tied."""
    keys, order = sort_with_indices(keys)
    sorted_suffixes = suffixes[ranks][order]
    is_bucket_start = run_start_mask(keys)
    suffixes[ranks] = sorted_suffixes
    pointers[sorted_suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
    return ranks[~(is_bucket_start & np.roll(is_bucket_start, -1))]
