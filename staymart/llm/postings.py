"""Phrase and proximity matching over the positional postings of one index segment."""

from __future__ import annotations

import numpy as np

from staymart.llm.arrays import lengths_to_offsets, concat_ranges, slice_by_weight

# Term id used to pad shorter windows to a common width.
PADDING = -1
_CANDIDATES_PER_BATCH = 1 << 19
# Gives each term its own key range. The gap between ranges exceeds any window length, so matches cannot cross them.
_TERM_STRIDE = 1 << 33


class Postings:
    """Sorted position lists, concatenated in ascending term id order."""

    def __init__(
        self,
        term_ids: np.ndarray,
        positions: np.ndarray,
        lengths: np.ndarray,
        n_terms: int,
    ):
        self._positions = positions
        self._lengths = np.zeros(n_terms, np.int64)
        self._lengths[term_ids] = lengths
        self._offsets = lengths_to_offsets(self._lengths)
        keys = np.repeat(term_ids.astype(np.int64), lengths) * _TERM_STRIDE + positions
        self._keys = np.append(keys, n_terms * _TERM_STRIDE)

    def occurrences(self, windows: np.ndarray, slop: int) -> np.ndarray:
        """Find in-order matches of the terms in each row of ``windows``, allowing up to ``slop`` intervening words.

        Returns four rows: window index, start position, earliest end for that start, and number of skipped words.
        """
        term_freqs = np.where(
            windows == PADDING, np.iinfo(np.int64).max, self._lengths[windows]
        )
        min_freqs = term_freqs.min(axis=1)
        candidate_idx = np.flatnonzero(min_freqs)
        matches = [np.empty((4, 0), np.int64)]
        for batch_slice in slice_by_weight(
            min_freqs[candidate_idx] * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            window_idx = candidate_idx[batch_slice]
            rows, starts = self._intersect(
                windows[window_idx], np.argsort(term_freqs[window_idx], axis=1), slop
            )
            ends, n_skipped = self._follow(windows[window_idx[rows]], starts)
            matches.append(
                np.stack([window_idx[rows], starts, ends, n_skipped])[
                    :, n_skipped <= slop
                ]
            )
        return np.hstack(matches)

    def _intersect(
        self, windows: np.ndarray, freq_order: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and start positions where every term occurs at its offset or up to ``slop`` words later."""
        rarest_terms = windows[np.arange(len(windows)), freq_order[:, 0]]
        rows = np.repeat(np.arange(len(windows)), self._lengths[rarest_terms])
        starts = (
            self._positions[
                concat_ranges(self._offsets[rarest_terms], self._lengths[rarest_terms])
            ]
            - freq_order[rows, 0]
        )
        rows = np.repeat(rows, slop + 1)
        starts = (starts[:, None] - np.arange(slop + 1)).ravel()
        # Recheck the rarest term last: if it is the window's first term, it must match with no slop.
        for rank in np.roll(np.arange(windows.shape[1]), -1):
            offsets = freq_order[rows, rank]
            term_ids = windows[rows, offsets]
            distances = self._next(term_ids, starts + offsets) - (starts + offsets)
            is_match = (term_ids == PADDING) | (
                distances <= np.where(offsets > 0, slop, 0)
            )
            rows, starts = rows[is_match], starts[is_match]
        return rows, starts

    def _follow(
        self, windows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily match each window's terms in order. Return the end positions and skipped word counts."""
        ends = starts
        for term_ids in windows.T:
            ends = np.where(
                term_ids == PADDING,
                ends,
                np.minimum(self._next(term_ids, ends) + 1, _TERM_STRIDE // 2),
            )
        return ends, ends - starts - (windows != PADDING).sum(axis=1)

    def _next(self, term_ids: np.ndarray, min_positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value past all positions if none."""
        base_keys = term_ids.astype(np.int64) * _TERM_STRIDE
        return (
            self._keys[np.searchsorted(self._keys, base_keys + min_positions)]
            - base_keys
        )
